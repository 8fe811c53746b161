"""The lake: parsed ad events stored as Parquet, partitioned by event day.

Older files were written before the schema gained ``time_log``, ``pgl`` and
``dl``; those columns read as NULL for them.  A lake may be a directory tree of
``year=/month=/day=`` folders or plain Parquet files that carry the three
columns; both read the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.dates import event_date
from clickwise.schema import LAKE_COLUMNS, LAKE_SCHEMA, PARTITION_COLUMNS

# Table names of a lake snapshot folder: current files and the older writer's.
LAKE_TABLE = "ad_lake"
LEGACY_TABLE = "ad_lake_legacy"

# Columns the four daily reports need from a lake row.
REPORT_COLUMNS = ["campaign", "cov", "location", "guid", "date"]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def lake_paths(data_dir: str, include_legacy: bool = True) -> list[str]:
    names = [LAKE_TABLE, LEGACY_TABLE] if include_legacy else [LAKE_TABLE]
    return [table_path(data_dir, n) for n in names]


def read_lake(
    spark: SparkSession, paths: Sequence[str], merge_schema: bool = False, row_id: bool = False
) -> DataFrame:
    """Read lake files as one table with the 28 lake columns, in lake order.

    ``row_id`` adds a column of that name with each row's file and its place in
    it, which tells all rows apart however Spark splits the files.

    With ``merge_schema`` the file footers are merged (Spark's ``mergeSchema``);
    otherwise the declared lake schema is applied, which gives the same rows
    without a footer-reading job, and absent columns read as NULL either way.
    """

    def read(some: Sequence[str]) -> DataFrame:
        if merge_schema:
            df = spark.read.option("mergeSchema", "true").parquet(*some)
        else:
            df = spark.read.schema(LAKE_SCHEMA).parquet(*some)
        present = set(df.columns)
        place = [F.struct("_metadata.file_path", "_metadata.row_index").alias("row_id")] if row_id else []
        return df.select(
            place
            + [
                (F.col(c) if c in present else F.lit(None)).cast(LAKE_SCHEMA[c].dataType).alias(c)
                for c in LAKE_COLUMNS
            ]
        )

    # Plain files are read together in one scan.  A table in day folders is read
    # by itself: two of them have no common root to read the partition columns from.
    by_day = [path for path in paths if _has_day_folders(spark, path)]
    plain = [path for path in paths if path not in by_day]
    return reduce(DataFrame.unionByName, map(read, [*([plain] if plain else []), *([path] for path in by_day)]))


def _has_day_folders(spark: SparkSession, path: str) -> bool:
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{PARTITION_COLUMNS[0]}=*")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as the file stream source takes it: folders as they are, a
    single file as a pattern that matches just this file."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    status = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target)
    return path if status.isDirectory() else f"{path[:-1]}[{path[-1]}]"


def with_date(lake: DataFrame) -> DataFrame:
    """Add ``date``: the day year-month-day, NULL when it is no valid day."""
    return lake.withColumn("date", event_date(F.col("year"), F.col("month"), F.col("day")))


def lake_events(
    spark: SparkSession, data_dir: str, include_legacy: bool = True, merge_schema: bool = False
) -> DataFrame:
    """All lake rows of a snapshot folder with ``date`` added."""
    return with_date(read_lake(spark, lake_paths(data_dir, include_legacy), merge_schema))


def on_days(lake: DataFrame, days: DataFrame) -> DataFrame:
    """Lake rows whose ``date`` is one of those in ``days`` (NULL matches NULL).

    The list has one entry per calendar day.  It becomes a filter on the
    partition columns, so the folders of other days are not read.
    """
    listed = [r[0] for r in days.select("date").distinct().collect()]
    known = F.col("date").isin([d for d in listed if d is not None])
    return lake.where(known | F.col("date").isNull() if None in listed else known)


def report_input(lake: DataFrame) -> DataFrame:
    """The narrow projection the daily reports work on."""
    if "date" not in lake.columns:
        lake = with_date(lake)
    return lake.select(*REPORT_COLUMNS)
