"""Tests for template-based line deduplication. All lines defined here are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_documents,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tiergate.errors import InvalidRequest
from tiergate.llm.line_templates import TemplateTree, drop_recurring_lines
from tiergate.llm.queries import without_boilerplate


def brute_force_line_dedup(rows, tree=TemplateTree()):
    """Yield each document's ID, remaining text, line count and dropped line indices. IDs must be unique."""

    def mask_tokens(line):
        return tuple(
            "<*>" if re.search("[0-9@]", word) else word for word in split_words(line)
        )

    def get_leaf_key(tokens):
        return len(tokens), tokens[: tree.leading_tokens]

    doc_ids_by_line = defaultdict(set)
    token_counts = Counter()
    for doc_id, text, *_ in rows:
        for line in filter(None, map(mask_tokens, text.split("\n"))):
            doc_ids_by_line[line].add(doc_id)
            token_counts.update(
                (get_leaf_key(line), *token) for token in enumerate(line)
            )

    def extract_template(line):
        counts = [token_counts[get_leaf_key(line), *token] for token in enumerate(line)]
        n_leading = min(len(line), tree.leading_tokens)
        min_count = sorted(counts)[
            -n_leading - math.ceil(tree.similarity * (len(line) - n_leading))
        ]
        return tuple(
            token if count >= min_count else None for token, count in zip(line, counts)
        )

    doc_ids_by_template = defaultdict(set)
    for line, ids in doc_ids_by_line.items():
        doc_ids_by_template[extract_template(line)] |= ids
    for doc_id, text, *_ in rows:
        lines = text.split("\n")
        matching_ids = [
            (
                doc_ids_by_template[extract_template(mask_tokens(line))]
                if mask_tokens(line)
                else ()
            )
            for line in lines
        ]
        dropped = [
            i
            for i, ids in enumerate(matching_ids)
            if len(ids) >= tree.min_documents and doc_id > min(ids)
        ]
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in dropped
        ), len(lines), dropped


def test_templates_generalise_numbers_and_words(spark):
    def make_page(n):
        return f"Posted by {generate_text(100 + n, 1)} on 2024-03-{n:02} in the news\n\n{generate_text(n, 12)}\n Page  {n}\tof 9\r"

    result = drop_recurring_lines(
        documents(spark, [(n, make_page(n)) for n in range(5)]), keep_first=False
    )
    assert collect_sorted_rows(result.select("doc_id", "text", "dropped_lines")) == [
        (n, f"\n{generate_text(n, 12)}", [0, 3]) for n in range(5)
    ]


def test_keeps_lines_that_only_share_a_prefix(spark):
    rows = [(n, f"In the {generate_text(n, 8)}") for n in range(30)]
    assert (
        collect_sorted_rows(
            drop_recurring_lines(documents(spark, rows)).select("doc_id", "text")
        )
        == rows
    )


def test_dedup_requires_min_documents_and_keeps_line_in_first_document(spark):
    rare_rows = [
        (n, f"Seen in four\nSeen in four\n{generate_text(n, 3)}")
        for n in (1, 2, 3, 4, 4, 4)
    ]
    common_rows = [(n, "Seen in five places") for n in (None, 7, 7, 8, 9, 10)]
    deduplicated_rows = [(n, text if n == 7 else "") for n, text in common_rows]
    result = drop_recurring_lines(documents(spark, rare_rows + common_rows))
    assert_same_rows(
        collect_sorted_rows(result.select("doc_id", "text")),
        rare_rows + deduplicated_rows,
    )


def test_edge_case_rows_pass_through_unchanged(spark):
    assert_same_rows(
        collect_sorted_rows(
            drop_recurring_lines(documents(spark, edge_case_rows()), report=False)
        ),
        edge_case_rows(),
    )


@pytest.mark.parametrize(
    "tree",
    [TemplateTree(), TemplateTree(leading_tokens=1, similarity=0.75, min_documents=3)],
)
def test_small_vocabulary_lines_match_brute_force(spark, tree):
    rng = random.Random(1)

    def make_line():
        return " ".join(rng.choices([*"aaaabbcdefgh", "7", "x@y"], k=rng.randint(0, 8)))

    rows = [(n, "\n".join(make_line() for _ in range(6))) for n in range(150)]
    result = drop_recurring_lines(documents(spark, rows).drop("source"), tree)
    assert_same_rows(collect_sorted_rows(result), brute_force_line_dedup(rows, tree))


def test_sample_data_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        collect_sorted_rows(without_boilerplate(spark, sample_dir)),
        brute_force_line_dedup(read_stored_documents(sample_dir)),
    )


def test_rejects_min_documents_of_one():
    with pytest.raises(InvalidRequest):
        TemplateTree(min_documents=1)
