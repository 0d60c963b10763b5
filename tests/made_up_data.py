"""Generators for small, very dirty input tables. All names, addresses and malformed lines are synthetic.

Values are sampled from short lists to produce duplicate IDs, version ties within a load, and
the exact boundary values that the jobs depend on.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tiergate.entities import ENTITIES, TRANSACTIONS, Entity, Field
from tiergate.functions.dates import utc
from tiergate.quality.audit import LOG_SCHEMA
from tiergate.sources.dataset import LANDING_SCHEMA, RATES_SCHEMA

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,6)": pa.decimal128(12, 6),
}
SCHEMAS = {entity.raw_table: entity.raw_schema for entity in ENTITIES.values()} | {
    "fx_rates": RATES_SCHEMA,
    "landing_lines": LANDING_SCHEMA,
    "qc_log": LOG_SCHEMA,
}

RATES = [
    ("USD", Decimal("1")),
    ("EUR", Decimal("1.073400")),
    ("JPY", Decimal("0.006913")),
]
ID_COUNTS = {"collector_id": 40, "shop_id": 6, "card_id": 25, "user_id": 12}
DEFAULT_ID_COUNT = 150

# Minimum number of orders required to pass the marketplace quality gate.
ORDER_COUNT = 8000

# Several of these exactly match the cutoff timestamps that queries apply to the history.
LOAD_TIMES = [
    utc(text)
    for text in (
        "2024-02-23 06:00:00.000001",
        "2024-03-01",
        "2024-03-02",
        "2024-03-03 00:00:00.000001",
        "2024-03-08 23:59:59",
        "2024-03-18 12:00",
        "2024-03-22 06:00",
        "2024-05-01",
        "2024-06-01",
        "2024-06-07 06:00",
    )
]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2024-02-30 10:00:00",
    "2024-3-5 1:02:03",
    "2024-03-05T10:00:00",
    "2024-03-05 24:00:00",
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -3.5,
    -0.004,
    1.005,
    2.675,
    99999999.99,
    99999999.995,
    1e12,
    float("inf"),
    float("nan"),
]
TEXT_VALUES_BY_FIELD = {
    "handle": [
        "",
        "  ",
        "Ñandu",
        " ñandu ",
        "a3@example.test",
        *(f"handle{n}" for n in range(40)),
    ],
    "email": ["", "A1@Example.test ", *(f"a{n}@example.test" for n in range(40))],
    "signup_date": [
        "2024-01-05",
        " 2023-02-28 ",
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024-01-05\n",
        "",
    ],
    "rarity": ["plain", "foil", "Foil"],
    "status": [
        "completed",
        "completed",
        "shipped",
        "returned",
        "cancelled",
        "Returned",
        "shipped ",
        "",
    ],
    "condition": ["mint", "worn", "damaged", "MINT", ""],
    "method": ["card", "wallet", "voucher", "cash"],
    "rating": [
        "1",
        "2",
        "3",
        "4",
        "5",
        " 4 ",
        "+5",
        "007",
        "0",
        "-1",
        "4.5",
        "five",
        "\t3",
        "99999999999",
    ],
    "review_text": [
        "",
        "   ",
        "\t",
        " GREAT card ",
        "great card",
        "ÜBEL 残念",
        "bent 🌟\n",
    ],
    "currency": ["USD", "USD", "EUR", "JPY", "usd", " EUR", "XXX"],
}
DEFAULT_TEXT_VALUES = ["", "a", "A", "é", "\U0001f31f", "\uff5e", 'say "hi", ok']
MALFORMED_LINES = [
    '{"order_id": 1',
    "export stopped",
    "[1]",
    "null",
    '{"a": 1} x',
    "{}{}",
    "{'a': 1}",
    "{}",
]


def write_table(data_dir: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    fields = [column.split(" ") for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / f"{table_name}.parquet"
    )


def write_empty_tables(data_dir: Path) -> str:
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


def write_dirty_tables(data_dir: Path, seed: int) -> str:
    rng = Random(seed)
    for entity in ENTITIES.values():
        write_table(data_dir, entity.raw_table, _generate_raw_rows(rng, entity))
    write_table(data_dir, "fx_rates", RATES)
    write_table(data_dir, "landing_lines", _generate_landing_lines(rng))
    write_table(data_dir, "qc_log", _generate_log_rows(rng))
    return str(data_dir)


def marketplace_files() -> dict[str, list[dict]]:
    """Return landing files that pass the quality gate with one null email, one orphan order and one orphan item."""
    order_defaults = {
        "shop_id": 1,
        "order_ts": "2024-01-01 10:00:00",
        "amount": 2.5,
        "status": "completed",
    }
    collectors = [{"collector_id": n, "email": f"{n}@example.test"} for n in range(100)]
    orders = [
        {"order_id": n, "collector_id": n % 100} | order_defaults
        for n in range(ORDER_COUNT)
    ]
    order_items = [
        {"order_item_id": n, "order_id": n // 2, "card_id": 1}
        for n in range(2 * ORDER_COUNT)
    ]
    collectors[0]["email"], orders[0]["collector_id"], order_items[0]["card_id"] = (
        None,
        404,
        404,
    )
    return {
        "collectors/a.json": collectors,
        "shops/a.json": [{"shop_id": 1}],
        "cards/a.json": [{"card_id": 1}],
        "orders/a.json": orders,
        "order_items/a.json": order_items,
        "payments/a.json": [
            {"payment_id": n, "order_id": n, "paid_amount": 2.5}
            for n in range(ORDER_COUNT)
        ],
    }


def accounts_files() -> dict[str, list[dict]]:
    """Return valid landing files with two users, one review and three transactions."""
    transactions = [
        (1, 1, "2024-01-01 10:00:00", 10, "USD"),
        (2, 1, "2024-01-01 10:30:00", 20, "USD"),
        (3, 2, "2024-01-03 09:00:00", 5, "USD"),
    ]
    return {
        "users/a.json": [{"user_id": 1}, {"user_id": 2}],
        "reviews/a.json": [{"review_id": 1, "user_id": 1, "rating": "4"}],
        "transactions/a.json": [
            dict(zip(TRANSACTIONS.columns, row)) for row in transactions
        ],
    }


def _generate_raw_rows(rng: Random, entity: Entity) -> list[tuple]:
    n_rows = 2 * ID_COUNTS.get(entity.key, DEFAULT_ID_COUNT)
    rows = [
        (
            *_generate_business_row(rng, entity),
            rng.choice(LOAD_TIMES),
            rng.choice(["a.json", "b.json"]),
        )
        for _ in range(n_rows)
    ]
    first_file_rows = [
        row[:-2] for row in rows if row[-2:] == (LOAD_TIMES[0], "a.json")
    ]
    replayed_rows = [
        (*row, utc("2024-04-04"), name)
        for row in first_file_rows
        for name in ("a.json", "again.json")
    ]
    rows += replayed_rows + rng.sample(
        [row for row in rows if row[-2] != LOAD_TIMES[0]], n_rows // 10
    )
    rng.shuffle(rows)
    return rows


def _generate_business_row(rng: Random, entity: Entity) -> list:
    return [
        None if rng.random() < 0.07 else _generate_value(rng, entity, field)
        for field in entity.fields
    ]


def _generate_value(rng: Random, entity: Entity, field: Field):
    if field.name.endswith("_id"):
        if field.name != entity.key and rng.random() < 0.3:
            return 1
        return rng.choice(
            [
                -1,
                -(2**63),
                2**63 - 1,
                *range(ID_COUNTS.get(field.name, DEFAULT_ID_COUNT)),
            ]
        )
    if field.clean_type == "timestamp":
        start = rng.choice(
            [datetime(2024, 2, 28, 23), datetime(2024, 3, 17, 8), datetime(2024, 6, 2)]
        )
        seconds = rng.randrange(5) * 1800 + rng.choice([0, 0, 1, -1])
        text = str(start + timedelta(days=rng.randrange(4), seconds=seconds))
        return (
            rng.choice([*INVALID_TIMESTAMPS, f"  {text} "])
            if rng.random() < 0.1
            else text
        )
    if field.raw_type == "double":
        return rng.choice(
            EDGE_CASE_AMOUNTS
            if rng.random() < 0.2
            else [9.99, 10.0, 10.01, 10.02, 5.0, 42.5]
        )
    if field.name == "quantity":
        return rng.choice([1, 1, 2, 3, 0, -2, 2**31 - 1, 2**31, -(2**31)])
    if field.raw_type == "boolean":
        return rng.random() < 0.5
    return rng.choice(TEXT_VALUES_BY_FIELD.get(field.name, DEFAULT_TEXT_VALUES))


def _generate_landing_lines(rng: Random) -> list[tuple]:
    files = {
        ("Orders", "other case.json"): ["{}"],
        ("odd/na=me%41", "_hidden+é.json"): ["{}", "{}"],
    }
    for entity in ENTITIES.values():
        files[entity.name, "empty.json"] = [None]
        files[entity.name, "tidy.json"] = [
            json.dumps(_generate_landing_record(rng, entity)) for _ in range(20)
        ]
        files[entity.name, "100% dirty #1.json"] = [
            _generate_dirty_line(rng, entity) for _ in range(40)
        ]
    manifest_entries = [
        {
            "folder": folder,
            "file_name": name,
            "rows": rng.choice([0, 20, 20, 2, "20", 20.0, None]),
        }
        for folder, name in [
            *files,
            *files,
            ("orders", "never.json"),
            ("manifest", "list.json"),
        ]
    ]
    files["manifest", "list.json"] = [
        *map(json.dumps, manifest_entries),
        *MALFORMED_LINES,
    ]
    return [
        (*file, line_number, line)
        for file, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _generate_landing_record(rng: Random, entity: Entity) -> dict:
    record = dict(zip(entity.columns, _generate_business_row(rng, entity)))
    return {
        name: value
        for name, value in record.items()
        if str(value) not in ("nan", "inf")
    }


def _generate_dirty_line(rng: Random, entity: Entity) -> str | None:
    if rng.random() < 0.25:
        return rng.choice([*MALFORMED_LINES, None, "", " \t"])
    record = _generate_landing_record(rng, entity)
    for name, value in record.items():
        if type(value) in (int, float) and rng.random() < 0.2:
            record[name] = rng.choice([str(value), str(value), "n/a"])
    extra_fields = [
        {},
        {},
        {"fee": 1},
        {"fee": 0.5},
        {"tags": ["x"]},
        {entity.key.upper(): 7},
        {"big": 2**63},
    ]
    return json.dumps(
        record | rng.choice(extra_fields), ensure_ascii=rng.random() < 0.5
    )


def _generate_log_rows(rng: Random) -> list[tuple]:
    checks = [
        ("unique", "silver_orders", "order_id"),
        ("orphans", "silver_orders", "collector_id"),
        ("n", "t", ""),
    ]
    rows = []
    for _ in range(400):
        day_offset = rng.choice([*range(12), *range(24, 30)])
        rows.append(
            (
                utc("2024-01-01")
                + timedelta(days=day_offset, hours=rng.choice([0, 5, 23])),
                date(2024, 1, 1) + timedelta(days=day_offset),
                rng.choice(["manual", f"run{day_offset}"]),
                rng.choice(["gate", "reconcile"]),
                *rng.choice(checks),
                rng.choice(
                    ["pass", "pass", "warn", "fail", "fail", "error", "skipped", "PASS"]
                ),
                rng.choice([0, 0, 1, 7, 10**12, 10**12 + 1]),
                rng.choice([0.0, 0.25, 1.5, rng.random()]),
                "",
            )
        )
    return rows + rng.sample(rows, 40)
