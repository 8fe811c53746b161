"""Whole versions of a lake, for rewrites that readers must never see half done.

A rewrite goes into a new folder of ``root``, named after its time; readers open the
newest complete one.
A rewrite that stops halfway leaves a folder without the mark of a finished write,
which no reader takes.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.schema import LAKE_COLUMNS, PARTITION_COLUMNS
from clickwise.session import complete_folders, scratch_dir
from clickwise.sources.lake import lake_paths, read_lake

ROWS_PER_FILE = 2_000_000
_RANGES = 256
_SAMPLE = 50_000


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The lake as of its newest complete version."""
    versions = complete_folders(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version of a lake in {root}")
    return read_lake(spark, [versions[max(versions, key=int)]])


def _publish(rows: DataFrame, root: str) -> None:
    rows.write.partitionBy(*PARTITION_COLUMNS).parquet(f"{root}/{time.time_ns()}")


def compact_to_version(lake: DataFrame, root: str) -> None:
    """Publish ``lake`` with one file for each day, rows unchanged."""
    _publish(lake.select(*LAKE_COLUMNS).repartition(*PARTITION_COLUMNS), root)


def _range_of(rows: DataFrame, name: str, fraction: float) -> Column:
    """Number of the range, of ``_RANGES`` with about equal rows, that a text
    falls into; the limits come from a sample of about ``_SAMPLE`` values."""
    values = sorted(r[0] for r in rows.select(name).where(F.col(name).isNotNull()).sample(fraction, seed=1).collect())
    limits = sorted({values[i * len(values) // _RANGES] for i in range(1, _RANGES)}) if values else []
    if not limits:
        return F.lit(0)
    place = F.size(F.filter(F.array(*map(F.lit, limits)), lambda limit: limit <= F.col(name)))
    return F.when(F.col(name).isNull(), 0).otherwise(F.floor(place * _RANGES / (len(limits) + 1))).cast("int")


def cluster_to_version(lake: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Publish ``lake`` laid out so that a filter on one campaign or one user
    opens few of a day's files.

    A day of many rows is cut into a square grid, by campaign ranges one way and by
    user ranges the other, with one file for each cell.  A campaign is then in one
    column of the grid and a user in one row, and the smallest and largest values in
    the file footers let Spark skip the others.
    """
    rows = lake.select(*LAKE_COLUMNS)
    day = F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PARTITION_COLUMNS])
    days = rows.groupBy(day.alias("grid_day")).agg(F.count("*").alias("n")).orderBy("grid_day").collect()
    plan, files = [], 0
    for r in days:
        side = max(1, round((r.n / rows_per_file) ** 0.5 + 0.499))
        plan.append((r.grid_day, side, files))
        files += side * side
    fraction = min(1.0, _SAMPLE / max(1, sum(r.n for r in days)))
    # One row for each calendar day.
    grid = F.broadcast(rows.sparkSession.createDataFrame(plan, "grid_day string, side int, first int"))
    campaign, user = (_range_of(rows, name, fraction) for name in ("campaign", "guid"))
    cell = lambda number: F.floor(number * F.col("side") / _RANGES)
    placed = rows.withColumn("grid_day", day).join(grid, "grid_day").withColumn("file", (F.col("first") + cell(campaign) * F.col("side") + cell(user)).cast("int"))
    dealt = placed.repartitionById(max(1, files), F.col("file"))
    _publish(dealt.sortWithinPartitions(*PARTITION_COLUMNS, "campaign", "guid").select(*LAKE_COLUMNS), root)


def run_lake_clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lake tables as one lake laid out by campaign and user, read back."""
    root = scratch_dir(spark, "clustered-lake")
    cluster_to_version(read_lake(spark, lake_paths(data_dir)), root)
    return latest_version(spark, root)
