"""Backfill streaming jobs from existing tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.entities import Entity
from tiergate.session import run_concurrently
from tiergate.sources.dataset import Dataset
from tiergate.sources.filesystem import FileSystem
from tiergate.sources.scratch import scratch_folder
from tiergate.streaming.job import StreamJob

BACKFILL_BATCHES = 3


def backfill(
    job: StreamJob,
    raw_dfs: Mapping[Entity, DataFrame],
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Run a streaming job over all rows of existing raw tables and return its result.

    Rows are hash-partitioned evenly into batches, regardless of load order. The stream is stopped
    after each batch and resumed from its checkpoint for the next.
    """
    spark = job.table.spark
    root = scratch_folder(spark, "backfill")
    fs = FileSystem(spark, root)
    stream_source = Dataset(spark, f"{root}/arrived")

    def prepare_input_stream(entity: Entity) -> DataFrame:
        raw_df = raw_dfs[entity]
        batched_df = raw_df.withColumn(
            "batch", F.pmod(F.xxhash64(*raw_df.columns), F.lit(num_batches))
        )
        batched_df.write.partitionBy("batch").parquet(f"{root}/{entity.name}")
        fs.make_folder(stream_source.path(entity.raw_table))
        return stream_source.stream(entity)

    streams = run_concurrently(spark, prepare_input_stream, raw_dfs)
    for batch_dir in (f"batch={batch_id}" for batch_id in range(num_batches)):
        for entity in raw_dfs:
            if fs.exists(staged_path := f"{root}/{entity.name}/{batch_dir}"):
                fs.move(
                    staged_path, f"{stream_source.path(entity.raw_table)}/{batch_dir}"
                )
        job.start(*streams).awaitTermination()
    return job.read()
