"""Tests for ingesting delivered files into raw tables. All records and malformed lines are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import day, collect_sorted_rows
from tiergate.entities import CARDS, ORDERS, PAYMENTS, SHOPS, USERS
from tiergate.errors import DeliveryRejected
from tiergate.ingest import bronze, manifest, schemas
from tiergate.ingest.export import Export
from tiergate.operators.current import get_latest_records
from tiergate.sources.delivery import Delivery
from tiergate.sources.literals import literal_frame

PAYMENT = {"payment_id": 1, "order_id": 2, "method": "card", "paid_amount": 3.5}


def test_bronze_load_is_lossless(deliver, warehouse):
    truncated_line = '{"payment_id": 4, "ord'
    duplicate_key_line = '{"payment_id": 5, "method": "a", "method": "b"}'
    nonconforming_record = {
        "payment_id": "2",
        "paid_amount": "n/a",
        "Method": "cash",
        "origin": {"app": 7},
    }
    delivery = deliver(
        {
            "payments/day 1.json": [
                PAYMENT,
                PAYMENT,
                "",
                " ",
                nonconforming_record,
                truncated_line,
                duplicate_key_line,
            ]
        }
    )
    bronze_df = bronze.load_bronze(delivery, PAYMENTS, warehouse)

    assert bronze_df.drop("_loaded_at", "_source_file").orderBy(
        "payment_id"
    ).collect() == [
        (None, None, None, None, None, True, truncated_line),
        ("1", "2", "card", "3.5", None, False, None),
        ("1", "2", "card", "3.5", None, False, None),
        (
            "2",
            None,
            None,
            "n/a",
            {"Method": "cash", "origin": '{"app":7}'},
            False,
            None,
        ),
        ("5", None, "a", None, None, False, duplicate_key_line),
    ]
    ((_, source_file),) = collect_sorted_rows(
        bronze_df.select("_loaded_at", "_source_file").distinct()
    )
    assert source_file.endswith("/payments/day%201.json")


def test_raw_line_is_preserved_when_double_conversion_is_lossy(deliver, warehouse):
    lines = [
        f'{{"payment_id": 1, "paid_amount": {number}}}'
        for number in ("12345678901234567.89", "1e999", "[0, -1E-999]")
    ]
    bronze_df = bronze.load_bronze(
        deliver({"payments/a.json": [PAYMENT, *lines]}), PAYMENTS, warehouse
    )
    assert collect_sorted_rows(bronze_df.select("_line", "_malformed")) == [
        (line, False) for line in [None, *lines]
    ]


def test_line_with_duplicate_nested_key_is_not_malformed(deliver):
    line = r'{"order_id": 5, "status" : "7", "note": "\\\":", "amount": 1.5, "x": {"a":1,"a":2}, "y": ["b"], "z": null}'
    delivery = deliver({"orders/a.json": [line, line[:-1]]})
    assert collect_sorted_rows(
        schemas.infer_fields(delivery, [ORDERS]).select(
            "field_name", "inferred_type", "value_count"
        )
    ) == [
        ("amount", "double", 1),
        ("note", "string", 1),
        ("order_id", "bigint", 1),
        ("status", "string", 1),
        ("x", "struct", 1),
        ("y", "array", 1),
        ("z", "string", 0),
    ]


def test_delivery_is_rejected_if_spark_would_skip_data_file(deliver):
    manifest.require_delivered(
        deliver({"payments/a.json": [PAYMENT], "payments/_SUCCESS": []}), [PAYMENTS]
    )
    with pytest.raises(DeliveryRejected, match="_b.json"):
        manifest.require_delivered(
            deliver({"payments/a.json": [PAYMENT], "payments/_b.json": [PAYMENT]}),
            [PAYMENTS],
        )


def test_append_uses_existing_table_schema(deliver, warehouse):
    delivery = deliver({"payments/a.json": [PAYMENT]})
    bronze.load_bronze(delivery, PAYMENTS, warehouse)
    schemas.append_conforming_files(delivery, [PAYMENTS], warehouse, "monday")
    assert (
        collect_sorted_rows(
            warehouse[PAYMENTS.raw_table].select("paid_amount", "_malformed")
        )
        == [("3.5", False)] * 2
    )


def test_load_overwrites_table_unless_append_is_set(deliver, warehouse):
    delivery = deliver({"payments/a.json": [PAYMENT]})
    bronze_dfs = (
        bronze.load_bronze(delivery, PAYMENTS, warehouse, append)
        for append in (False, True, False)
    )
    assert [df.select("_loaded_at").distinct().count() for df in bronze_dfs] == [
        1,
        2,
        1,
    ]


def test_fixed_schema_ingest_converts_invalid_values_to_null(deliver, warehouse):
    users = [
        {"user_id": "7", "verified": True, "extra": 1},
        {"user_id": 1.5, "verified": "perhaps"},
        "oops",
    ]
    ingested_at = bronze.ingest_source(
        deliver({"users/a.json": users}), USERS, warehouse
    )
    assert collect_sorted_rows(
        warehouse["users_raw"].select("user_id", "verified", "_ingested_at", "_source")
    ) == [
        (None, None, ingested_at, "users"),
        (None, None, ingested_at, "users"),
        (7, True, ingested_at, "users"),
    ]


def test_rejected_delivery_reports_all_errors(deliver):
    delivery = deliver(
        {"payments/a.json": ["oops"], "shops/a.json": [], "shops/b.json": [" "]}
    )
    required_entities = [CARDS, PAYMENTS, SHOPS]
    assert collect_sorted_rows(
        manifest.delivery_status(delivery, required_entities)
    ) == [
        ("cards", 0, 0, "missing", False),
        ("payments", 1, 1, "ok", False),
        ("shops", 2, 0, "empty", False),
    ]
    with pytest.raises(DeliveryRejected, match="cards is missing; shops is empty"):
        manifest.require_delivered(delivery, required_entities)
    manifest.require_delivered(delivery, [PAYMENTS])


def test_manifest_mismatch_report_is_saved_before_delivery_is_rejected(
    deliver, warehouse
):
    manifest_entries = [
        {"folder": "payments", "file_name": name, "rows": 2}
        for name in ("full", "cut", "lost")
    ]
    delivery = deliver(
        {
            "manifest/list": manifest_entries,
            "payments/full": [PAYMENT] * 2,
            "payments/cut": [PAYMENT],
            "shops/new": [],
        }
    )
    with pytest.raises(DeliveryRejected, match="1 mismatch, 1 missing, 1 unlisted"):
        manifest.require_manifest_match(delivery, warehouse)
    assert collect_sorted_rows(warehouse[manifest.REPORT_TABLE].drop("folder")) == [
        ("cut", 2, 1, "mismatch"),
        ("full", 2, 2, "ok"),
        ("lost", 2, None, "missing"),
        ("new", None, 0, "unlisted"),
    ]


def test_file_with_any_invalid_row_is_rejected_with_reason(deliver, warehouse):
    delivery = deliver(
        {
            "payments/a_good": [PAYMENT, {"paid_amount": 4}],
            "payments/b_quoted": [PAYMENT, {"order_id": "2"}],
            "payments/c_wider": [PAYMENT | {"fee": None}],
            "payments/d_broken": ["oops"],
        }
    )
    for _ in range(2):
        validation_df = schemas.append_conforming_files(
            delivery, [PAYMENTS], warehouse, "monday"
        )
    assert [row.reason for row in validation_df.orderBy("source_file").collect()] == [
        None,
        "order_id is not a bigint",
        "undeclared field fee",
        "a line is not one JSON object",
    ]
    bronze_df = warehouse["bronze_payments"].select(*PAYMENTS.columns)
    assert collect_sorted_rows(bronze_df) == [
        (None, None, None, 4.0),
        (1, 2, "card", 3.5),
    ]


def test_export_round_trips_through_ingestion(spark, warehouse, tmp_path):
    orders = [
        (None, None, None, None, None, None),
        (1, 2, 3, day(69.1), Decimal("-0.10"), ""),
        (2**63 - 1, -(2**63), 3, day(0), Decimal("99999999.99"), ' "Ünï"\n🌟'),
    ]
    export = Export(spark, str(tmp_path))
    for rows in (orders * 2, orders):
        export.write(ORDERS, literal_frame(spark, rows, ORDERS.clean_schema))

    assert collect_sorted_rows(export.read(ORDERS)) == orders
    bronze_df = bronze.load_bronze(Delivery(spark, export.root), ORDERS, warehouse)
    assert collect_sorted_rows(get_latest_records(bronze_df, ORDERS)) == orders
    lines = "".join(
        path.read_text("utf-8") for path in Path(export.root).glob("orders/part*")
    ).splitlines()
    assert dict(zip(ORDERS.columns, [1, 2, 3, "2024-03-10 02:24:00", -0.1, ""])) in map(
        json.loads, lines
    )
