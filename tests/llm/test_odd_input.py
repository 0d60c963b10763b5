"""Contract tests for how all document operators handle empty input and extra columns."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, edge_case_rows, generate_text
from tiergate.llm.line_templates import drop_recurring_lines
from tiergate.llm.minhash import OnePermutationMinHash
from tiergate.llm.mixing import mix_documents, plan_mix
from tiergate.llm.packing import pack_documents
from tiergate.llm.quality_rules import judge_documents, keep_good_documents
from tiergate.llm.queries import tokenizer_file
from tiergate.llm.repeated_passages import remove_repeated_passages
from tiergate.llm.secret_scan import find_secrets
from tiergate.llm.simhash import drop_near_duplicates, group_near_duplicates
from tiergate.llm.surrogates import replace_personal_data


def packed(docs):
    return pack_documents(docs, tokenizer_file())


def fingerprinted(docs):
    return docs.withColumn("fingerprint", OnePermutationMinHash().fingerprint("text"))


OPERATORS = [
    drop_recurring_lines,
    replace_personal_data,
    find_secrets,
    packed,
    remove_repeated_passages,
    fingerprinted,
    group_near_duplicates,
    drop_near_duplicates,
    judge_documents,
    keep_good_documents,
    plan_mix,
    mix_documents,
]

CONFLICTING_COLUMNS = (
    "key facts size count row line number numbers host kept n_words fingerprint keeper stays ticket target block "
    "start length offset pattern mentions replaced secrets n_lines a.b"
).split()


@pytest.fixture(scope="module")
def results(spark):
    """Yield futures of each operator's dtypes and rows on three inputs. Runs are concurrent as they mostly wait."""
    # The email address is synthetic.
    email_rows = [
        (10 + n, f"{generate_text(n, 30)}\nwrite to sales@shop.example")
        for n in range(6)
    ]
    baseline_df = documents(spark, [*edge_case_rows()[:-2], *email_rows])
    inputs = {
        "plain": baseline_df,
        "cluttered": baseline_df.withColumns(
            {name: F.create_map(F.lit(1), F.lit(name)) for name in CONFLICTING_COLUMNS}
        ),
        "empty": documents(spark, []),
    }

    def run_operator(operator, docs):
        result = operator(docs)
        return result.dtypes, [row.asDict() for row in result.collect()]

    with ThreadPoolExecutor(6) as pool:
        yield {
            (op, name): pool.submit(run_operator, op, docs)
            for op in OPERATORS
            for name, docs in inputs.items()
        }


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_no_rows_with_expected_schema(results, operator):
    assert results[operator, "empty"].result() == (
        results[operator, "plain"].result()[0],
        [],
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_extra_columns_with_conflicting_names_do_not_affect_results(results, operator):
    dtypes, baseline_rows = results[operator, "plain"].result()
    _, actual_rows = results[operator, "cluttered"].result()
    assert baseline_rows
    assert sorted(
        repr({name: row[name] for name, _ in dtypes}) for row in actual_rows
    ) == sorted(map(repr, baseline_rows))
    assert all(
        value == {1: name}
        for row in actual_rows
        for name, value in row.items()
        if name not in dict(dtypes)
    )
