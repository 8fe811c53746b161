"""Top-k per group without putting a whole group into one task.

Rows are first ranked inside (group, spread) slices, where ``spread`` hashes
the row key into ``slices`` parts; only each slice's first ``k`` rows go on
to the final ranking of the group.  The top k of the slices' top k is the
exact top k, and no window ever holds more than one slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    tie_key: Sequence[str],
    slices: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (ties broken by the
    order itself, which must be total), numbered 1..k in ``rank_col``."""
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in tie_key]), F.lit(slices))
    local = Window.partitionBy(*group, spread).orderBy(*order)
    first = df.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k).drop("__r")
    final = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
