"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage except the last preserves the document schema.

    python corpus_pipeline.py --data /data/corpus --output /data/sequences
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.llm.line_templates import drop_recurring_lines
from tiergate.llm.mixing import mix_documents
from tiergate.llm.packing import assemble_sequences, pack_documents
from tiergate.llm.quality_rules import keep_good_documents
from tiergate.llm.queries import read_documents, tokenizer_file
from tiergate.llm.rows import checkpoint
from tiergate.llm.simhash import drop_near_duplicates
from tiergate.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return keep_good_documents(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and recompute `n_chars`."""
    return drop_recurring_lines(docs, report=False).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs, their checksum, and its sequence position."""
    return pack_documents(docs, tokenizer_file()).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Prepare a corpus, and write one Parquet row per training sequence."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(
        run(SparkSession.getActiveSession() or build_session(), args.data)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
