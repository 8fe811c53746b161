"""Idempotent micro-batch sinks.

Results of stateful streams are kept in Parquet tables partitioned by one
column.  Each micro-batch merges its changed rows into the partitions it
touches: the touched partitions are rebuilt (existing rows not superseded,
plus the changed rows), staged, and swapped in with a dynamic partition
overwrite.  Replaying a micro-batch rebuilds the same partitions with the same
rows, so a restart after a failure never double counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.session import remove_own, scratch_dir


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def read_or_empty(spark, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def merge_changed_rows(
    changed: DataFrame,
    path: str,
    part_col: str,
    keys: list[str],
    superseded: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    """Upsert ``changed`` into the table at ``path`` partitioned by ``part_col``.

    By default an existing row is superseded by a changed row with equal
    ``keys`` (NULLs equal); ``superseded`` may instead return the existing rows
    to keep.
    """
    spark = changed.sparkSession
    stage_in = scratch_dir(spark, "changed")
    changed.write.parquet(stage_in)
    schema = changed.schema
    fresh = spark.read.schema(schema).parquet(stage_in)
    current = read_or_empty(spark, path, schema)
    touched = fresh.select(part_col).distinct()
    existing = current.join(touched, _null_safe_on(current, touched, [part_col]), "left_semi")
    if superseded is None:
        kept = existing.join(fresh, _null_safe_on(existing, fresh, keys), "left_anti")
    else:
        kept = superseded(existing, fresh)
    merged = kept.select(*schema.names).unionByName(fresh.select(*schema.names))
    stage_out = scratch_dir(spark, "merged")
    merged.write.parquet(stage_out)
    (
        spark.read.schema(schema).parquet(stage_out)
        .repartition(part_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(path)
    )
    remove_own(spark, stage_in)
    remove_own(spark, stage_out)


def bucket_of(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")
