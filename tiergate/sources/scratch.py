"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tiergate.errors import InvalidRequest

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def unique_name(label: str) -> str:
    """Return `label` with a random suffix, suitable for a directory name, schema name or run ID."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A path below `spark.checkpoint.dir` that nothing has used yet."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{unique_name(label)}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage and give Spark size statistics."""
    path = scratch_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema.toDDL()).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise InvalidRequest(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiergate-"))
    return sc.getCheckpointDir()
