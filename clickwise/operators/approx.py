"""Approximate audience measures built on mergeable sketches.

Distinct users use HyperLogLog sketches (``hll_sketch_agg``): a sketch per
group is small and fixed in size, and sketches of finer groups union into
coarser ones, so the whole-lake estimate comes from the daily sketches in
the same pass.  Quantiles use ``percentile_approx``, whose answers are values
that occur in the data with a bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.reports import CAMPAIGN_KEYS

# log2 of the HLL sketch size; 12 gives about 1.6 % relative standard error.
HLL_LG_K = 12


def sketch_key(guid):
    """The value fed to a sketch for a guid: the sketch library skips empty
    strings, so every guid gets a one-letter prefix ('' stays a user, NULL
    stays NULL and is skipped)."""
    return F.concat(F.lit("g"), guid)


def user_sketches(events: DataFrame, keys, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of the non-NULL guids per group."""
    return events.groupBy(*keys).agg(F.hll_sketch_agg(sketch_key(F.col("guid")), lg_k).alias("sketch"))


def estimate(sketch_col: str = "sketch"):
    return F.hll_sketch_estimate(F.col(sketch_col)).cast("double")


def approx_campaign_reach(events: DataFrame) -> DataFrame:
    sk = user_sketches(events, CAMPAIGN_KEYS)
    return sk.select(*CAMPAIGN_KEYS, estimate().alias("users"))


def approx_daily_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users per day, plus the whole lake from the union of
    the daily sketches."""
    daily = user_sketches(events, ["date"])
    overall = daily.agg(F.hll_union_agg("sketch", True).alias("sketch"))
    per_day = daily.select(F.lit("day").alias("scope"), "date", estimate().alias("users"))
    whole = overall.select(
        F.lit("all").alias("scope"), F.lit(None).cast("date").alias("date"), estimate().alias("users")
    )
    return per_day.unionByName(whole)


def approx_user_activity_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: exact user count and approximate p50, p90 and p99 of events per user."""
    per_user = (
        events.where(F.col("guid").isNotNull())
        .groupBy("date", "guid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    out = per_user.groupBy("date").agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
    return out.select(
        "date",
        "users",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Per day, users with at least ``share`` of the day's events.

    Per-user counts are partially aggregated before the shuffle; the day
    totals (one row per day) are summed from those counts and joined back, so
    the result is exact and no task holds a whole day.
    """
    per_user = events.groupBy("date", "guid").agg(F.count(F.lit(1)).alias("events"))
    totals = per_user.groupBy("date").agg(F.sum("events").alias("day_events"))
    # One row per calendar day (at most 3.65 million for years 1..9999, a few
    # hundred in practice), so the totals are broadcast and the per-user side
    # is never shuffled by day.
    u, t = per_user.alias("u"), F.broadcast(totals).alias("t")
    joined = u.join(t, F.col("u.date").eqNullSafe(F.col("t.date")))
    return joined.where(
        F.col("u.guid").isNotNull() & (F.col("u.events") >= F.lit(share) * F.col("t.day_events"))
    ).select(F.col("u.date").alias("date"), F.col("u.guid").alias("guid"), F.col("u.events").alias("events"))


def store_daily_sketches(events: DataFrame, path: str) -> None:
    """Store one user sketch per campaign for each day in ``events``.  ``events``
    holds whole days: their stored sketches are replaced, other days' stay."""
    daily = user_sketches(events.where(F.col("date").isNotNull()), CAMPAIGN_KEYS)
    (
        daily.repartition("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def monthly_reach(daily: DataFrame) -> DataFrame:
    """Estimated distinct users per month and campaign from daily sketches; a
    user seen on several days counts once."""
    month = F.trunc("date", "month").alias("month")
    months = daily.groupBy(month, "campaign").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return months.select("month", "campaign", estimate().alias("users"))
