"""Sizes of audience combinations from small stored summaries.

Each campaign's users are kept as a theta sketch, a fixed-size summary that can be
united, intersected and subtracted.  Any combination such as "saw A and B but not C"
is then answered from the stored summaries alone.  With the default size an estimate is
off by about 1 % of the users of all campaigns involved.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_ENTRIES = 14
"""log2 of the entries in a sketch."""


def audience_sketches(events: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """One summary of users per ``campaign``, with the ``events`` behind it."""
    rows = events.where(F.col("campaign").isNotNull() & (F.col("guid") != ""))
    return rows.groupBy("campaign").agg(F.theta_sketch_agg("guid", F.lit(lg_entries)).alias("sketch"), F.count("*").alias("events"))


@dataclass
class Audience:
    """A set of users: ``a & b``, ``a | b`` and ``a - b`` are sets again."""

    sketch: Column

    def __and__(self, other: Audience) -> Audience:
        return Audience(F.theta_intersection(self.sketch, other.sketch))

    def __or__(self, other: Audience) -> Audience:
        return Audience(F.theta_union(self.sketch, other.sketch, F.lit(LG_ENTRIES)))

    def __sub__(self, other: Audience) -> Audience:
        return Audience(F.theta_difference(self.sketch, other.sketch))

    def size(self) -> Column:
        return F.theta_sketch_estimate(self.sketch).cast("double")


def audience_size(sketches: DataFrame, campaigns: list[str], combine: Callable[..., Audience]) -> float:
    """Users of a combination, e.g. ``audience_size(sketches, ["7", "8", "9"],
    lambda a, b, c: (a | b) - c)``.  A campaign that isn't stored has no users."""
    nobody = F.theta_difference(F.max("sketch"), F.max("sketch"))
    columns = [F.coalesce(F.max(F.when(F.col("campaign") == name, F.col("sketch"))), nobody).alias(f"c{i}") for i, name in enumerate(campaigns)]
    row = sketches.agg(*columns)
    return row.select(combine(*(Audience(F.col(f"c{i}")) for i in range(len(campaigns)))).size()).first()[0] or 0.0


def compared_with_largest(sketches: DataFrame) -> DataFrame:
    """The campaign with the most events against every other: users of ``both``,
    of one alone and of ``either``.  Of equals the first campaign counts."""
    base = sketches.orderBy(F.desc("events"), "campaign").limit(1).select(F.col("campaign").alias("base"), F.col("sketch").alias("base_sketch"))
    # The base is a single row.
    pairs = sketches.join(F.broadcast(base), F.col("campaign") != F.col("base"))
    one, other = Audience(F.col("base_sketch")), Audience(F.col("sketch"))
    return pairs.select("base", "campaign", (one & other).size().alias("both"), (one - other).size().alias("only_base"),
                        (other - one).size().alias("only_campaign"), (one | other).size().alias("either"))
