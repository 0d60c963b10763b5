"""End-to-end tests for the marketplace and accounts pipelines, with clean deliveries and injected faults."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.made_up_data import ORDER_COUNT, RATES, accounts_files, marketplace_files
from tests.support import day, collect_sorted_rows
from tiergate.entities import SHOPS
from tiergate.errors import ChecksFailed, DeliveryRejected, RunStopped, WriteConflict
from tiergate.ingest.bronze import load_bronze
from tiergate.models.cleaned import rebuild_clean_table
from tiergate.models.revenue import MART
from tiergate.plans import queries
from tiergate.plans.accounts import AccountsRun, Layers
from tiergate.plans.marketplace import CANDIDATE_MART, MarketplaceRun
from tiergate.plans.model_build import DAILY_MART, build_models, select_model_checks
from tiergate.plans.publishing import ALERTS_TABLE
from tiergate.plans.recovery import diagnose_and_restore
from tiergate.quality.audit import LOG_TABLE
from tiergate.quality.suite import load_bundled_suite
from tiergate.sources.dataset import RATES_SCHEMA
from tiergate.sources.literals import literal_frame

CLEAN_MART = [(day(0).date(), ORDER_COUNT, 101, ORDER_COUNT * 2.5, 0)]
ORPHAN_REVIEW = {"review_id": 9, "user_id": 404, "rating": "1"}


@pytest.fixture
def layers(spark, warehouse) -> Layers:
    return Layers.create(spark, warehouse.root, warehouse.schema)


@pytest.fixture
def rates(spark):
    return literal_frame(spark, RATES, RATES_SCHEMA)


def names(results) -> list[str]:
    return sorted(result.check_name for result in results)


def read_view_rows(warehouse, view: str) -> list[tuple]:
    return collect_sorted_rows(warehouse.spark.table(warehouse.view_name(view)))


def test_known_quality_issues_only_warn_but_orphan_payments_block_publishing(
    deliver, warehouse
):
    monday_run = MarketplaceRun(deliver(marketplace_files()), warehouse, "monday")
    outcome = monday_run.run()
    assert outcome.published
    assert names(outcome.report.warned) == [
        "not_null_silver_collectors_email",
        "relationships_silver_order_items_card_id",
        "relationships_silver_orders_collector_id",
    ]
    assert len(read_view_rows(warehouse, "stg_orders")) == ORDER_COUNT

    orphan_payments = {
        "payments/stray.json": [
            {"payment_id": -n, "order_id": -n, "paid_amount": 1} for n in (1, 2)
        ]
    }
    valid_payment = {
        "payments/tip.json": [{"payment_id": -9, "order_id": 1, "paid_amount": 1}]
    }
    with pytest.raises(
        ChecksFailed,
        match="1 of 33 checks failed: relationships_silver_payments_order_id",
    ):
        MarketplaceRun(
            deliver(marketplace_files() | orphan_payments | valid_payment),
            warehouse,
            "tuesday",
        ).run()
    with pytest.raises(WriteConflict):
        monday_run.run()
    assert (
        read_view_rows(warehouse, MART)
        == CLEAN_MART
        != collect_sorted_rows(warehouse[CANDIDATE_MART])
    )
    assert collect_sorted_rows(
        warehouse[ALERTS_TABLE].select("run_id", "kind", "failures")
    ) == [
        ("monday", "WriteConflict", 0),
        ("tuesday", "relationships", 2),
    ]
    assert len(read_view_rows(warehouse, LOG_TABLE)) == 2 * 33


def test_checks_detect_duplicate_load_despite_silver_deduplication(deliver, warehouse):
    first_run = MarketplaceRun(
        deliver(marketplace_files()), warehouse, "first", keep_loads=True
    )
    ungated_outcome = replace(first_run, skip_gate=True).attempt()
    assert not ungated_outcome.published and len(ungated_outcome.report.results) == 6

    retry_outcome = replace(first_run, run_id="retry").attempt()
    assert collect_sorted_rows(retry_outcome.mart) == CLEAN_MART
    assert (
        names(retry_outcome.report.warned).count("bronze_silver_count_reconcile") == 6
    )
    assert [(r.check_name, r.failures) for r in retry_outcome.report.failed] == [
        ("unique_bronze_orders_order_id", ORDER_COUNT)
    ]
    assert not warehouse.table(MART).exists()


def test_resumed_run_does_not_duplicate_loads_or_log_entries(spark, deliver, warehouse):
    run = MarketplaceRun(
        deliver(marketplace_files()), warehouse, "monday", keep_loads=True
    )
    for stop_steps in (["bronze_orders", "silver_cards"], ["publish"]):
        with pytest.raises(RunStopped):
            replace(run, stop_before=stop_steps).attempt()
        assert not warehouse.table(MART).exists()
        # Simulate the uncommitted files left by an interrupted write.
        warehouse.table("bronze_orders").stage(spark.range(1).toDF("order_id"))

    assert run.attempt().published
    assert read_view_rows(warehouse, MART) == CLEAN_MART
    assert (
        warehouse["bronze_orders"].count()
        == warehouse["bronze_payments"].count()
        == ORDER_COUNT
    )
    assert warehouse[LOG_TABLE].count() == 33


def test_incomplete_delivery_is_rejected_before_loading(deliver, warehouse):
    files = {"collectors/a.json": [{"collector_id": 1}], "shops/a.json": []}
    with pytest.raises(DeliveryRejected, match="shops is empty; cards is missing"):
        MarketplaceRun(deliver(files), warehouse, "monday").run()
    assert not warehouse.table("bronze_collectors").exists()
    assert collect_sorted_rows(warehouse[ALERTS_TABLE].select("run_id", "kind")) == [
        ("monday", "DeliveryRejected")
    ]


def test_duplicate_load_is_diagnosed_and_rolled_back(deliver, warehouse):
    delivery = deliver(
        {"shops/a.json": [{"shop_id": 1}, {"shop_id": 1}, {"shop_id": 2}]}
    )
    for _ in range(2):
        rebuild_clean_table(
            load_bronze(delivery, SHOPS, warehouse, append=True), SHOPS, warehouse
        )
    assert collect_sorted_rows(
        diagnose_and_restore(warehouse, [SHOPS], 0, "monday")
    ) == [("shops", 6, 2, 2, "warn", "fail", 3, 1)]
    assert (warehouse[SHOPS.raw_table].count(), warehouse[LOG_TABLE].count()) == (3, 2)


def test_orphan_review_blocks_publishing_and_skips_downstream_models(
    deliver, rates, layers
):
    AccountsRun(deliver(accounts_files()), rates, layers, "monday").run()
    published_rows = [(day(0), 2, 30, 4.0), (day(2), 1, 5, None)]
    assert read_view_rows(layers.gold, DAILY_MART) == published_rows

    transaction = {
        "transaction_id": 9,
        "user_id": 1,
        "transacted_at": "2024-01-09 10:00:00",
        "currency": "USD",
    }
    delivery = deliver(
        {"reviews/b.json": [ORPHAN_REVIEW], "transactions/b.json": [transaction]}
    )
    with pytest.raises(ChecksFailed, match="1 of 15"):
        AccountsRun(delivery, rates, layers, "tuesday").run()
    assert read_view_rows(layers.gold, DAILY_MART) == published_rows
    assert collect_sorted_rows(layers.gold[ALERTS_TABLE].select("check_name")) == [
        ("relationships_stg_reviews_user_id",)
    ]

    previous_score_partitions = layers.silver.table("review_scores").partitions
    build = build_models(
        layers.sources(rates),
        layers.silver,
        select_model_checks(load_bundled_suite("accounts")),
    )
    assert {
        name: status for name, status in build.statuses.items() if status != "ok"
    } == {
        "stg_reviews": "failed",
        "review_scores": "skipped",
        DAILY_MART: "skipped",
    }
    assert layers.silver.table("review_scores").partitions == previous_score_partitions
    assert {r.table_name for r in build.report.results if r.status == "skipped"} == {
        DAILY_MART
    }


def test_revenue_reconciliation_detects_late_row_missed_by_incremental_run(
    deliver, rates, layers
):
    monday_run = AccountsRun(
        deliver(accounts_files()), rates, layers, "monday", lookback_days=0
    )
    assert monday_run.attempt().published

    late_transaction = accounts_files()["transactions/a.json"][0] | {
        "transaction_id": 9
    }
    tuesday_run = replace(
        monday_run,
        delivery=deliver({"transactions/late.json": [late_transaction]}),
        run_id="tuesday",
    )
    assert [result.kind for result in tuesday_run.attempt().report.failed] == [
        "revenue_conserved"
    ]
    assert replace(tuesday_run, lookback_days=2).attempt().published
    assert read_view_rows(layers.gold, DAILY_MART)[0] == (day(0), 3, 40, 4.0)
    assert layers.silver[LOG_TABLE].count() == 3 * 15


def test_verify_integrity_checks_only_requested_stage(spark, messy_dir):
    results_df = queries.verify_integrity(spark, messy_dir, stage="intermediate")
    assert collect_sorted_rows(results_df.select("stage", "kind")) == [
        ("intermediate", "accepted_range"),
        ("intermediate", "relationships"),
    ]
