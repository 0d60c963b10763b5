"""End-to-end tests for the corpus pipeline. All documents are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import documents, edge_case_rows, generate_text
from tiergate.llm.rows import checkpoint


def with_all_columns(docs):
    return docs.select(
        "doc_id",
        "text",
        F.lit("en").alias("lang"),
        "source",
        F.length("text").cast("long").alias("n_chars"),
    )


def run_stages(spark, docs):
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint(stage(spark, docs, ""), name)
        results[name] = docs.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark):
    long_text = generate_text(99, 3000)
    rows = [
        (100 + n, f"{generate_text(100 + n, 60)}\nPage {n} of the archive", "ab"[n % 2])
        for n in range(40)
    ]
    rows += [
        (200, long_text, "a"),
        (201, f"{long_text} more", "a"),
        (202, "spam " * 50, "a"),
        *edge_case_rows(),
    ]
    extra_columns_df = with_all_columns(documents(spark, rows)).withColumns(
        {name: F.lit(1) for name in ("key", "n_lines", "kept")}
    )
    filtered, cleaned, deduplicated, mixed, packed = run_stages(
        spark, extra_columns_df
    ).values()

    def get_doc_ids(result):
        return {row.doc_id for row in result}

    assert (
        get_doc_ids(filtered)
        == get_doc_ids(cleaned)
        == {*range(100, 140), 200, 201, 4, 8, None}
    )
    assert [row.doc_id for row in cleaned if "archive" in row.text] == [100]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert (
        get_doc_ids(deduplicated) == get_doc_ids(cleaned) - {201}
        and len(deduplicated) == len(cleaned) - 3
    )
    assert (
        set(mixed) <= set(deduplicated) and sum(row.doc_id == 200 for row in mixed) == 3
    )
    assert sorted(str(row.doc_id) for row in packed if row.piece == 0) == sorted(
        str(row.doc_id) for row in mixed
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_corpus_without_valid_documents_produces_no_sequences(spark, tmp_path, rows):
    with_all_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", str(tmp_path / "sequences")]
    )
    assert spark.read.parquet(str(tmp_path / "sequences")).isEmpty()
