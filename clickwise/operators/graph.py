"""Connected components of a graph held in a DataFrame, and stored steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a step to the shared folder and read it back: later steps don't
    compute it again, and a lost executor costs no more than its own tasks."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Nodes of ``links`` (columns a, b) with the smallest node they reach:
    columns ``node`` and ``component``; the smallest node itself has no row.

    Alternates two steps that hang nodes on smaller neighbours, until each
    component is a star around its smallest node.  The rounds grow with the
    logarithm of a component's size, not with its diameter.  All steps are
    aggregations and joins; no neighbourhood is gathered into one value.
    ``folder`` is a new shared folder for the steps.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), f"{folder}/0")
    mark, turn = _mark(edges), 0
    while True:
        turn += 1
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
            .unionByName(least.withColumnRenamed("least", "b")).where("a != b").distinct()
        )
        edges = stored(small, f"{folder}/{turn}")
        before, mark = mark, _mark(edges)
        if before == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _mark(edges: DataFrame) -> tuple:
    """Count and checksum: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
