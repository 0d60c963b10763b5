"""Convert small datasets, such as one row per check, between Python values and Spark DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiergate.functions.sql_text import quoted


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(empty_query(to_struct_type(schema)))


def empty_query(schema: StructType) -> str:
    """Build a SQL query that returns zero rows with the given schema."""
    null_exprs = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]
    return f"SELECT {', '.join(null_exprs)} LIMIT 0"


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid running a job on Python workers."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_single_row(df: DataFrame) -> list:
    """Collect the values of a single-row DataFrame, with timezone-aware timestamps.

    A `Row` would hold naive local times, which are ambiguous when daylight saving time ends.
    """
    return [column[0].as_py() for column in df.toArrow().columns]


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a `StructType`, parsing it if given as a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
