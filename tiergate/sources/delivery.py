"""Vendor deliveries of JSON Lines files, with one folder per entity.

A delivered file is either `<root>/<folder>/<file>` or a directory of part files at that path. Spark
writes part files so that no task has to hold a whole file, and uses the Hive-style partition names
`folder=<folder>` and `file=<file>`. Both plain and Hive-style paths can be read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.functions.json_lines import is_row
from tiergate.sources.filesystem import FileSystem
from tiergate.sources.literals import empty_frame, literal_frame

LINES_PER_PART = 250_000

# By default, a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_MARKER_FILES = ("_SUCCESS", "_metadata", "_spark_metadata", ".DS_Store")
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Delivery:
    """The delivered files under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._root_segments = len(self.root.rstrip("/").split("/"))

    @classmethod
    def unpack(cls, lines_df: DataFrame, root: str) -> Delivery:
        """Rebuild files from archived (folder, file_name, line_no, line_text) rows and append them to `root`."""
        (
            lines_df.select(
                "folder", F.col("file_name").alias("file"), "line_no", "line_text"
            )
            .repartition("folder", "file", F.floor(F.col("line_no") / LINES_PER_PART))
            .sortWithinPartitions("folder", "file", "line_no")
            .drop("line_no")
            .write.mode("append")
            .partitionBy("folder", "file")
            .text(root)
        )
        return cls(lines_df.sparkSession, root)

    def folder_path(self, folder: str) -> str:
        """Return the folder's Hive-style partition path if it exists, otherwise its plain path."""
        partition_path = f"{self.root}/folder={folder}"
        return (
            partition_path
            if self._files.exists(partition_path)
            else f"{self.root}/{folder}"
        )

    def rows(self, folder: str) -> DataFrame:
        """Read non-blank lines as `source_file` and `line`. A missing folder yields an empty DataFrame."""
        return self._rows([self.folder_path(folder)])

    def stream(self, folder: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming version of `rows` that processes each file once, regardless of when it arrives."""
        path = self.folder_path(folder)
        self._files.make_folder(path)
        reader = self.spark.readStream.options(
            **_TEXT_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return self._non_blank(reader.text(path))

    def files(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Return `folder`, `file_name` and `row_count` for every file, including empty files."""
        paths = (
            [self.root]
            if folders is None
            else [self.folder_path(name) for name in folders]
        )
        lines_df = self._rows(paths)
        counts_df = lines_df.groupBy("source_file").agg(F.count("*").alias("row_count"))
        all_files_df = self.listing(lines_df).withColumn("row_count", F.lit(0))
        folder = _decode_path_segment(
            F.split("source_file", "/")[self._root_segments], "folder="
        )
        return (
            counts_df.unionByName(all_files_df)
            .groupBy(
                folder.alias("folder"), file_name("source_file").alias("file_name")
            )
            .agg(F.sum("row_count").alias("row_count"))
        )

    def hidden_files(self, folder: str) -> list[str]:
        """List the names in a folder that Spark ignores due to a leading `_` or `.`, excluding marker files."""
        names = [
            path.rpartition("/")[2]
            for path in self._files.matches(f"{self.folder_path(folder)}/[_.]*")
        ]
        return [
            name
            for name in names
            if name not in _MARKER_FILES and not name.endswith(".crc")
        ]

    def listing(self, df: DataFrame) -> DataFrame:
        """Return the `source_file` for each input file of `df`, including files with no rows."""
        input_files_df = literal_frame(
            self.spark, [(path,) for path in df.inputFiles()], "path string"
        )
        return input_files_df.select(
            self._source_file(F.regexp_replace("path", ":///", ":/"))
        )

    def _rows(self, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if self._files.exists(path)]
        if not existing_paths:
            return empty_frame(self.spark, "source_file string, line string")
        return self._non_blank(
            self.spark.read.options(**_TEXT_OPTIONS).text(existing_paths)
        )

    def _non_blank(self, text_df: DataFrame) -> DataFrame:
        lines_df = text_df.select(
            self._source_file(F.col("_metadata.file_path")),
            F.col("value").alias("line"),
        )
        return lines_df.where(is_row("line"))

    def _source_file(self, path: Column) -> Column:
        """Return the delivered file's URI, or the parent directory's URI for a part file."""
        return F.substring_index(path, "/", self._root_segments + 2).alias(
            "source_file"
        )


def file_name(source_file: Column | str) -> Column:
    """Extract a delivered file's original base name from its URI."""
    return _decode_path_segment(F.substring_index(source_file, "/", -1), "file=")


def _decode_path_segment(segment: Column, prefix: str) -> Column:
    """Percent-decode a URI segment, decoding twice if Spark escaped it as a partition value."""
    decoded = _percent_decode(segment)
    partition_value = _percent_decode(F.substr(decoded, F.lit(len(prefix) + 1)))
    return (
        F.when(~decoded.startswith(prefix), decoded)
        .when(decoded == prefix + _EMPTY_PARTITION_VALUE, "")
        .otherwise(partition_value)
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
