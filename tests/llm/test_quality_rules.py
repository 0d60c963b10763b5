"""Tests for document quality metrics and host-level filtering."""

from __future__ import annotations

import random

import pytest

from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tiergate import plain_sql
from tiergate.llm.quality_rules import (
    judge_documents,
    evaluate_hosts,
    keep_good_documents,
)
from tiergate.llm.queries import document_verdicts
from tiergate.sources.literals import literal_frame

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_host_rows(source, n_good, n_bad):
    return [
        (n, generate_text(n, 20) if n < n_good else "buy now", source)
        for n in range(n_good + n_bad)
    ]


def test_sample_data_metrics_match_reference_sql(spark, sample_dir):
    quality_df = document_verdicts(spark, sample_dir)
    assert_matches_sql(
        quality_df.select(METRIC_COLUMNS),
        sample_dir,
        plain_sql.load_statement("document_measures"),
    )
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_edge_case_and_repetitive_row_metrics_match_reference_sql(spark, tmp_path):
    rng = random.Random(9)
    fragments = ["a ", "a ", "b ", "<🙂>\t", "\n", "a\r\n"]
    rows = [
        *edge_case_rows(),
        *[(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(300)],
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    quality_df = document_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        quality_df.select(METRIC_COLUMNS),
        str(tmp_path),
        plain_sql.load_statement("document_measures"),
    )


def test_each_rule_triggers_just_past_its_threshold(spark):
    phrase = generate_text(0, 5)
    cases = [
        (generate_text(1, 10), []),
        (generate_text(1, 9), ["too_short"]),
        (f"{phrase} {generate_text(1, 40)} {phrase}", []),
        (f"{phrase} {generate_text(1, 39)} {phrase}", ["repetitive"]),
        ("a b c d e f g h i #", []),
        ("a b c d e f g h i ##", ["symbols"]),
        (f"{generate_text(1, 9)}\nx\nx\nx", []),
        (f"{generate_text(1, 9)}\nx\nx\nx\nx", ["duplicate_lines"]),
        (f"a b c d e f g h i {'z' * 192}", ["long_words"]),
    ]
    quality_df = judge_documents(
        documents(spark, [(n, text, None) for n, (text, _) in enumerate(cases)])
    )
    assert collect_sorted_rows(quality_df.select("doc_id", "failed_rules", "kept")) == [
        (n, failed_rules, not failed_rules) for n, (_, failed_rules) in enumerate(cases)
    ]


def test_drops_all_documents_from_low_quality_host_unless_sample_is_small(spark):
    good_host_rows = [
        row for n in range(12) for row in make_host_rows(f"sound{n}", 36, 4)
    ]
    spam_rows = make_host_rows("https://WWW.spam.example/a", 2, 18) + make_host_rows(
        "http://spam.example:80/b?c", 2, 18
    )
    other_rows = (
        good_host_rows + make_host_rows("tiny", 1, 2) + make_host_rows(None, 1, 30)
    )
    docs = documents(spark, spam_rows + other_rows)
    assert collect_sorted_rows(
        judge_documents(docs).where("host_rejected").groupBy("host").count()
    ) == [("spam.example", 40)]
    assert_same_rows(
        collect_sorted_rows(keep_good_documents(docs)),
        [row for row in other_rows if row[1] != "buy now"],
    )


def test_fitted_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(2)
    failure_rates = [rng.betavariate(2, 8) for _ in range(600)]
    rows = [
        (str(n), ["rule"] * (rng.random() < rate))
        for n, rate in enumerate(failure_rates)
        for _ in range(5 + n % 40)
    ]
    hosts_df = evaluate_hosts(
        literal_frame(
            spark, [*rows, ("new", ["rule"])], "host string, failed_rules array<string>"
        ),
        0.5,
    )
    assert hosts_df.where("host = 'new'").first().host_failure_rate == pytest.approx(
        (1 + 2) / (1 + 10), abs=0.02
    )
