"""Engagement broken down by site, slot, banner, referrer, hour and code.

All are single-pass aggregations over lake rows with ``date``; views are
``cov = 0`` and clicks are the rest of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.dates import SECONDS_PER_DAY, event_hour_start, local_hour, valid_epoch
from clickwise.functions.text import referer_host, site_name


def _events():
    return F.count(F.lit(1))


def _views():
    return F.count_if(F.col("cov") == 0)


def _engagement(events: DataFrame, keys: Sequence, users: bool = False, campaigns: bool = False) -> DataFrame:
    aggs = [_events().alias("events"), _views().alias("views")]
    if users:
        aggs.append(F.count_distinct("guid").alias("users"))
    if campaigns:
        aggs.append(F.count_distinct("campaign").alias("campaigns"))
    out = events.groupBy(*keys).agg(*aggs)
    return out.withColumn("clicks", F.col("events") - F.col("views"))


def domain_engagement(events: DataFrame) -> DataFrame:
    keyed = events.withColumn("domain", site_name(F.col("domain")))
    out = _engagement(keyed, ["date", "domain"], users=True)
    return out.select("date", "domain", "events", "views", "clicks", "users")


def zone_engagement(events: DataFrame) -> DataFrame:
    out = _engagement(events, ["date", "zone_id"], campaigns=True)
    return out.select("date", "zone_id", "events", "views", "clicks", "campaigns")


def banner_engagement(events: DataFrame) -> DataFrame:
    out = _engagement(events, ["date", "campaign", "banner_id"], users=True)
    return out.select("date", "campaign", "banner_id", "events", "views", "clicks", "users")


def referer_host_traffic(events: DataFrame) -> DataFrame:
    keyed = events.withColumn("referer_host", referer_host(F.col("referer")))
    return keyed.groupBy("date", "referer_host").agg(
        _events().alias("events"), F.count_distinct("guid").alias("users")
    )


def hourly_traffic_profile(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Events and views per location and local hour of day in ``tz``."""
    rows = events.where(valid_epoch(F.col("time_log")))
    return rows.groupBy("location", local_hour(F.col("time_log"), tz).alias("hour")).agg(
        _events().alias("events"), _views().alias("views")
    )


def hourly_campaign_engagement(events: DataFrame) -> DataFrame:
    """Events, views and clicks per campaign in each UTC hour of event time."""
    rows = events.where(valid_epoch(F.col("time_log")))
    out = _engagement(rows, [event_hour_start(F.col("time_log")).alias("window_start"), "campaign"])
    return out.select("window_start", "campaign", "events", "views", "clicks")


# Event-kind codes that get a column of their own in the pivot.
PIVOT_CODES = [0, 1, 2]


def cov_code_pivot(events: DataFrame) -> DataFrame:
    """Per day and campaign, counts per event-kind code, one column per code."""
    cov = F.col("cov")
    aggs = [F.count_if(cov == c).alias(f"cov_{c}") for c in PIVOT_CODES]
    aggs.append(F.count_if(cov.isNotNull() & ~cov.isin(*PIVOT_CODES)).alias("cov_other"))
    aggs.append(F.count_if(cov.isNull()).alias("cov_null"))
    return events.groupBy("date", "campaign").agg(*aggs)


ROLLUP_LEVELS = {
    "date_location_campaign": ["date", "location", "campaign"],
    "date_campaign": ["date", "campaign"],
    "date": ["date"],
    "all": [],
}


def engagement_rollup(events: DataFrame) -> DataFrame:
    """Events and views by (day, location, campaign), (day, campaign), day and overall.

    Events are counted once, at the finest level; a grouping-sets aggregation
    sums these counts.  ``grouping_id`` tells a rolled-up column from a NULL
    key, which stays a group of its own.
    """
    cols = ["date", "location", "campaign"]
    sets = [[F.col(c) for c in keys] for keys in ROLLUP_LEVELS.values()]
    finest = events.groupBy(*cols).agg(_events().alias("events"), _views().alias("views"))
    agg = finest.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        F.grouping_id(*[F.col(c) for c in cols]).alias("gid"),
        F.sum("events").alias("events"),
        F.sum("views").alias("views"),
    )
    # grouping_id bit order: date (4), location (2), campaign (1); 1 = rolled up.
    level = (
        F.when(F.col("gid") == 0, "date_location_campaign")
        .when(F.col("gid") == 2, "date_campaign")
        .when(F.col("gid") == 3, "date")
        .otherwise("all")
    )
    return agg.select(level.alias("level"), *cols, "events", "views")


def zone_fill_rate(events: DataFrame) -> DataFrame:
    """Per day and ad slot: events, distinct users and hours with events, and
    events per user and per such hour.  Rows without a valid time count as
    events but in no hour."""
    hour = F.when(valid_epoch(F.col("time_log")), F.floor(F.col("time_log") / 3600))
    counts = events.withColumn("hour", hour).groupBy("date", "zone_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("guid").alias("users"),
        F.countDistinct("hour").alias("active_hours"),
        F.count("hour").alias("timed"),
    )
    return counts.select(
        "date", "zone_id", "events", "users", "active_hours",
        F.try_divide("events", "users").alias("events_per_user"),
        F.try_divide("timed", "active_hours").alias("events_per_hour"),
    )


def campaign_hourly_pacing(events: DataFrame, band: float = 0.5) -> DataFrame:
    """Per campaign and UTC hour, events against those expected from the
    campaign's mean share of its day in that hour; more than ``band`` off is
    ``over`` or ``under`` delivery.  Each day with events has all 24 hours."""
    rows = events.where(F.col("campaign").isNotNull() & valid_epoch(F.col("time_log"))).select(
        "campaign",
        F.floor(F.col("time_log") / SECONDS_PER_DAY).alias("day"),
        local_hour(F.col("time_log"), "UTC").alias("hour"),
    )
    days = rows.groupBy("campaign", "day").agg(
        _events().alias("day_events"), F.array(*[F.count_if(F.col("hour") == h) for h in range(24)]).alias("hours")
    )
    hours = days.select("campaign", "day", "day_events", F.posexplode("hours").alias("hour", "events"))
    share = F.avg(F.col("events") / F.col("day_events")).over(Window.partitionBy("campaign", "hour"))
    expected = hours.withColumn("expected_events", F.col("day_events") * share)
    paced = expected.withColumn("pacing", F.try_divide("events", "expected_events"))
    # Rounding in the shares must not flag an hour that is exactly on the edge.
    edge = band + 1e-9
    return paced.select(
        "campaign",
        F.timestamp_seconds(F.col("day") * SECONDS_PER_DAY + F.col("hour") * 3600).alias("window_start"),
        "events", "expected_events", "pacing",
        F.when(F.col("pacing") > 1 + edge, "over").when(F.col("pacing") < 1 - edge, "under").otherwise("even")
        .alias("delivery"),
    )
