"""The corpus operators with their production settings, over `documents.parquet` in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.errors import InvalidRequest
from tiergate.llm.line_templates import drop_recurring_lines
from tiergate.llm.mixing import plan_mix
from tiergate.llm.packing import Capacity, pack_pieces
from tiergate.llm.quality_rules import judge_documents
from tiergate.llm.repeated_passages import remove_repeated_passages
from tiergate.llm.secret_scan import KINDS, PATTERN_KINDS, find_secrets
from tiergate.llm.simhash import group_near_duplicates
from tiergate.llm.surrogates import replace_personal_data
from tiergate.llm.tokens import tokenize_documents
from tiergate.sources.dataset import Dataset

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SURROGATE_KEY_SETTING = "spark.tiergate.surrogates.secret"
TOKENIZER_NAME = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("documents", DOCUMENTS_SCHEMA)


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("conversations", CONVERSATIONS_SCHEMA)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InvalidRequest(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(tokenizer_dir, TOKENIZER_NAME)


def without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template from each document and report which were dropped."""
    return drop_recurring_lines(read_documents(spark, sf_dir).select("doc_id", "text"))


def with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document with surrogate values, keyed by the secret in `SURROGATE_KEY_SETTING`."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    pseudonymized = replace_personal_data(
        docs, spark.conf.get(SURROGATE_KEY_SETTING, None)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        "replaced",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document secret counts, a digest of the fixed-pattern matches, and all `spans` as kind:start:end.

    A pattern's span covers the full match, so an assignment's span runs from the name to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def to_full_match(span: Column) -> Column:
        start = F.coalesce(span["name_start"], span["start"]).alias("start")
        rank = F.array_position(F.lit(list(KINDS)), span["kind"]).alias("rank")
        return F.struct(
            start, rank, span["kind"].alias("kind"), span["end"].alias("end")
        )

    def format_spans(spans: Column) -> Column:
        matches = F.sort_array(F.transform(spans, to_full_match))
        return F.array_join(
            F.transform(
                matches,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *map(count_findings, PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings("novel"),
    )


def packing_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its token ids."""
    docs = read_documents(spark, sf_dir)
    capacity = Capacity()
    pieces = tokenize_documents(docs, tokenizer_file(), capacity.longest_piece)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity,
        docs.count(),
    )


def passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining content."""
    return remove_repeated_passages(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its group, linking at Hamming distance <= 4."""
    return group_near_duplicates(read_documents(spark, sf_dir))


def document_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, `kept` flag, failed rules and host evaluation."""
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return judge_documents(read_documents(spark, sf_dir)).select(
        *leading_cols,
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights 5, 2, 1 assigned round-robin."""
    return plan_mix(read_documents(spark, sf_dir))
