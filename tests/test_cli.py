"""Tests for the CLI, covering scheduled and manual workflows."""

from __future__ import annotations

import shlex

import pytest

from tests.made_up_data import ORDER_COUNT, accounts_files, marketplace_files
from tests.support import assert_matches_sql, collect_sorted_rows, write_files
from tiergate import plain_sql
from tiergate.cli import LOG_REPORTS, main
from tiergate.entities import (
    COLLECTORS,
    MARKETPLACE,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    TRANSACTIONS,
)
from tiergate.sources.dataset import Dataset

SINGLE_ROW_FILES = {
    f"{entity.name}/a.json": [{entity.key: 1}] for entity in MARKETPLACE
}
CUSTOM_SUITE = 'tables.bronze_shops.checks = [{ kind = "unique", column = "shop_id" }]'


@pytest.fixture
def tiergate(spark, capsys, warehouse, tmp_path):
    """Provide a CLI runner that expands `{here}` to `tmp_path` and returns stdout and stderr."""

    def run(command: str, exit_code: int = 0) -> str:
        placeholders = {
            "here": tmp_path,
            "warehouse": f"--warehouse {warehouse.root}",
            "schema": warehouse.schema,
        }
        assert main(shlex.split(command.format(**placeholders))) == exit_code
        return "".join(capsys.readouterr())

    return run


def test_duplicate_load_is_detected_and_rolled_back(
    spark, tiergate, tmp_path, warehouse
):
    write_files(
        tmp_path / "landing", {"shops/a.json": [{"shop_id": 1}, {"shop_id": 2}]}
    )
    (tmp_path / "own.toml").write_text(CUSTOM_SUITE)
    check_command = "check {warehouse} --suite {here}/own.toml --keep-failures"
    for _ in range(2):
        tiergate("load shops --landing {here}/landing {warehouse} --keep-loads")

    assert "unique_bronze_shops_shop_id" in tiergate(check_command, exit_code=1)
    assert warehouse["failures_unique_bronze_shops_shop_id"].count() == 2
    tiergate("compact {warehouse}")
    assert "|4|4|2|1|" in tiergate("detail shops {warehouse}").replace(" ", "")
    assert tiergate("history shops {warehouse}").count("bronze_shops") == 2
    tiergate("read shops {warehouse} --as-of 0 --output {here}/first")
    tiergate("restore shops {warehouse} --version 0 --schema {schema}")
    restored_df = spark.table(warehouse.view_name("bronze_shops"))
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "first"))
    )
    assert "verdict: pass" in tiergate(check_command)
    assert "/bronze_shops/_retired/rows_" in tiergate(
        "unused {warehouse} --min-age-days 0"
    )


def test_failed_marketplace_run_exits_with_code_one_and_writes_logs(tiergate, tmp_path):
    write_files(tmp_path / "landing", SINGLE_ROW_FILES)
    tiergate("check-delivery --landing {here}/landing {warehouse}")
    output = tiergate(
        "marketplace-run --landing {here}/landing {warehouse} --schema {schema}",
        exit_code=1,
    )
    assert "ChecksFailed" in output and "row_count_between_silver_orders" in output
    assert "verdict: pass" in tiergate("reconcile {warehouse}")
    for report in LOG_REPORTS:
        expected_text = "gate" if report == "verdicts" else "silver_orders"
        assert expected_text in tiergate(f"log {report} {{warehouse}}")


@pytest.mark.parametrize(
    "line, reason",
    [
        ("check-delivery --landing {here}/none {warehouse}", "orders is missing"),
        ("clean orders {warehouse}", "there is no table"),
        ("check {warehouse} --stage sliver", "unknown stage"),
    ],
)
def test_failed_job_reports_reason_and_exits_with_code_one(
    tiergate, warehouse, line, reason
):
    assert reason in tiergate(line, exit_code=1)
    assert reason in warehouse["alerts"].first().message


def test_steps_run_individually_and_produce_queryable_tables(
    spark, tiergate, tmp_path, warehouse
):
    write_files(tmp_path / "landing", marketplace_files())
    for entity in MARKETPLACE:
        tiergate(
            f"load {entity.name} --landing {{here}}/landing {{warehouse}} --run-id monday"
        )
        tiergate(f"clean {entity.name} {{warehouse}}")
    for step in ("reconcile", "mart", "check", "publish --schema {schema}"):
        assert not warehouse.table("fct_daily_revenue").exists()
        tiergate(step + " {warehouse} --run-id monday")
    assert (
        spark.table(warehouse.view_name("fct_daily_revenue")).first().orders
        == ORDER_COUNT
    )
    assert warehouse["qc_log"].count() == 33

    assert "collector_id" in tiergate(f"query orphan_rows --data {warehouse.root}")
    assert "6 rows in all" in tiergate(f"query first_bad_load --data {warehouse.root}")
    assert "3 rows in all" in tiergate(f"query qc_not_clean --data {warehouse.root}")
    assert f"{ORDER_COUNT} rows in all" in tiergate(
        f"stream-clean orders --data {warehouse.root} {{warehouse}}"
    )


def test_accounts_job_publishes_and_steps_run_individually(
    spark, tiergate, tmp_path, warehouse, messy_dir
):
    write_files(tmp_path / "landing", accounts_files())
    common_args = f"{{warehouse}} --rates {messy_dir}/fx_rates.parquet --schema-prefix {{schema}}_"
    assert "verdict: pass" in tiergate(
        "accounts-run --landing {here}/landing " + common_args
    )
    assert spark.table(f"{warehouse.schema}_gold.user_activity").count() == 2
    for stage in ("silver", "intermediate", "gold", "singular", "gold"):
        tiergate(f"verify --stage {stage} --run-id staged " + common_args)
    assert (
        spark.table(f"{warehouse.schema}_silver.qc_log")
        .where("invocation_id = 'staged'")
        .count()
        == 15
    )
    tiergate("ingest transactions --landing {here}/landing {warehouse}/bronze")
    assert tiergate("build " + common_args).count(" ok|") == 8
    assert "raw total 70" in tiergate(
        "verify --stage singular " + common_args, exit_code=1
    )


def test_files_are_appended_cleaned_and_exported_as_new_delivery(
    tiergate, tmp_path, warehouse
):
    write_files(
        tmp_path / "landing",
        {"shops/good.json": [{"shop_id": 1}], "shops/bad.json": [{"id": 2}]},
    )
    assert "false" in tiergate("fields --landing {here}/landing")
    assert "undeclared field id" in tiergate(
        "append-files --landing {here}/landing {warehouse} --run-id a"
    )
    assert warehouse.table("bronze_shops").has("a")
    tiergate("clean shops {warehouse}")
    export_dir = tiergate("export shops {warehouse} --to {here}").strip()
    tiergate(f"catch-up --landing {export_dir} --warehouse {{here}}/copy")
    assert "|1|1|1|" in tiergate("detail shops --warehouse {here}/copy").replace(
        " ", ""
    )


@pytest.mark.parametrize(
    "command, entities, statement",
    [
        ("stream-clean order_items", [ORDER_ITEMS], "stream_silver_upsert"),
        ("stream-distinct payments", [PAYMENTS], "stream_replay_filter"),
        (
            "stream-revenue --rates {here}/fx_rates.parquet",
            [TRANSACTIONS],
            "stream_daily_revenue",
        ),
        ("stream-sessions", [TRANSACTIONS], "stream_user_sessions"),
        ("watch-payments", [PAYMENTS, ORDERS], "stream_orphan_payments"),
        ("watch-orders", [ORDERS, COLLECTORS], "stream_quality_monitor"),
    ],
)
def test_stream_processes_available_data_and_stops(
    spark, tiergate, tmp_path, messy_dir, command, entities, statement
):
    source = Dataset(spark, messy_dir)
    stream_input = Dataset(spark, str(tmp_path))
    for name, df in (
        source.raw_tables(entities) | {"fx_rates": source.rates()}
    ).items():
        df.write.parquet(stream_input.path(name))
    tiergate(command + " --data {here} {warehouse} --output {here}/result")
    result_df = spark.read.parquet(str(tmp_path / "result")).drop("first_loaded_at")
    assert_matches_sql(result_df, messy_dir, plain_sql.load_statement(statement))


def test_named_query_writes_full_result(spark, tiergate, tmp_path, messy_dir):
    tiergate(f"query qc_not_clean --data {messy_dir} --output {{here}}/result")
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result_df, messy_dir, plain_sql.load_statement("qc_not_clean"))
