"""Synthetic documents and helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tiergate.llm.text import WORD
from tiergate.sources.literals import literal_frame

SCHEMA = "doc_id bigint, text string, source string"


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows."""
    return literal_frame(spark, [(*row, "web")[:3] for row in rows], SCHEMA)


def read_stored_documents(data_dir: str) -> list[tuple]:
    """Read every document in `data_dir` as a `(doc_id, text, source)` tuple."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuvwéß", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c\n", "a"),
        (4, generate_text(4, 40), "b"),
        (4, generate_text(4, 40), "b"),
        (4, generate_text(5, 40), "b"),
        (None, generate_text(4, 40), None),
        (None, generate_text(6, 40), "a"),
        (None, None, None),
        (-7, "ÉCOLE İstanbul 漢字 🙂 x y \x00 <|endoftext|>", "é"),
        (8, generate_text(8, 70_000), "b"),
        (9, "x" * 100_000, "a"),
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
