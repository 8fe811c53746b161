"""Click attribution and traffic anomalies over event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.dates import event_hour_start, utc_day, valid_epoch

LOOKBACK_SECONDS = 86400


def click_view_attribution(
    events: DataFrame,
    view_code: int = 0,
    click_code: int = 1,
    lookback: int = LOOKBACK_SECONDS,
    slice_seconds: int = 3600,
) -> DataFrame:
    """Per click day and campaign: clicks, clicks preceded by a view of the same
    campaign by the same user within ``lookback`` seconds, and the mean gap to
    the latest such view.

    An as-of join without a range join.  Events of a (user, campaign) are cut
    into time slices; a click's latest earlier view is either in its own slice
    (a running max over the slice, views ordered before clicks at equal
    times) or is the latest view of the slices covering the look-back, taken
    from one summary row per slice with a range window over slice numbers.
    No window holds more than one slice of one user's campaign, or more than
    one summary row per slice.
    """
    ok = (
        F.col("campaign").isNotNull()
        & F.col("guid").isNotNull()
        & (F.col("guid") != "")
        & valid_epoch(F.col("time_log"))
    )
    rows = events.where(ok & F.col("cov").isin(view_code, click_code)).select(
        "guid",
        "campaign",
        F.col("time_log").alias("t"),
        (F.col("cov") == click_code).alias("is_click"),
        F.floor(F.col("time_log") / slice_seconds).alias("slice"),
    )
    view_t = F.when(~F.col("is_click"), F.col("t"))
    w = (
        Window.partitionBy("guid", "campaign", "slice")
        .orderBy("t", "is_click")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    marked = rows.withColumn("last_view_here", F.max(view_t).over(w))
    span = -(-lookback // slice_seconds)  # slices that can hold a view in the look-back
    per_slice = rows.groupBy("guid", "campaign", "slice").agg(F.max(view_t).alias("last_view"))
    before = Window.partitionBy("guid", "campaign").orderBy("slice").rangeBetween(-span, -1)
    prior = per_slice.select(
        "guid", "campaign", "slice", F.max("last_view").over(before).alias("last_view_before")
    )
    clicks = marked.where(F.col("is_click")).join(prior, ["guid", "campaign", "slice"], "left")
    latest = F.coalesce(F.col("last_view_here"), F.col("last_view_before"))
    gap = F.col("t") - latest
    attributed = latest.isNotNull() & (gap <= lookback)
    scored = clicks.select(
        utc_day(F.col("t")).alias("date"),
        "campaign",
        F.when(attributed, gap).alias("gap"),
    )
    return scored.groupBy("date", "campaign").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count("gap").alias("attributed_clicks"),
        F.avg("gap").cast("double").alias("mean_seconds"),
    )


def traffic_anomalies(events: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Campaign hours whose event count exceeds the campaign's hourly mean by
    more than ``sigmas`` population standard deviations (over its hours with
    events)."""
    rows = events.where(F.col("campaign").isNotNull() & valid_epoch(F.col("time_log")))
    hourly = rows.groupBy(
        "campaign", event_hour_start(F.col("time_log")).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("events"))
    stats = hourly.groupBy("campaign").agg(
        F.avg("events").alias("mean_events"), F.stddev_pop("events").alias("std_events")
    )
    joined = hourly.join(stats, "campaign")
    return joined.where(
        F.col("events") > F.col("mean_events") + F.lit(sigmas) * F.col("std_events")
    ).select("campaign", "window_start", "events", "mean_events", "std_events")
