"""Dropped text files of ad events (backfill input).

A file holds one event per line in the wire format; some start with a header
line, some end lines with a carriage return.  ``read_dropped_files`` reads the
files with an explicit text schema and numbers the lines of each file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.schema import FILE_LINE_SCHEMA
from clickwise.sources.lake import table_path

FILES_TABLE = "ad_log_files"


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ad_log_files`` table: file_name, line_no, line."""
    return spark.read.schema(FILE_LINE_SCHEMA).parquet(table_path(data_dir, FILES_TABLE))


def read_dropped_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files into (file_name, line_no, line) rows.

    Each file is read whole (one task per file, so a file is never split
    across tasks and line numbers stay exact) and split at newlines.
    """
    whole = spark.read.schema("value string").text(list(paths), wholetext=True)
    lines = whole.select(
        F.input_file_name().alias("file_name"),
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
    )
    # A final newline leaves one empty element after it; like other empty
    # lines it is dropped when lines are cleaned for loading.
    return lines.select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )
