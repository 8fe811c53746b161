"""Clicks matched to earlier views while both are still streaming in.

The views and clicks of each user, campaign and week are stream state, one copy of
each record.  When a record adds to them, the clicks of that week are matched anew, so
clicks without a view are there at once and the stored result is right at any time,
whatever the order of arrival.

An event's own time lies within fixed bounds of its record's broker time, which tells
the oldest event that can still arrive, and with it the weeks that no later record can
touch.  These leave the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.dates import event_time
from clickwise.operators.parse import parse_records
from clickwise.schema import MESSAGE_ID
from clickwise.session import read_if_present, scratch_dir
from clickwise.sources.messages import stream_archived_messages
from clickwise.streaming.sinks import merge_changed_rows
from clickwise.streaming.triggers import AVAILABLE_NOW, HOURLY, with_trigger

LOOKBACK = 86_400
WEEK = 7 * 86_400
OLDEST = 7 * 86_400
"""Seconds by which an event may be older than its record's broker time."""
NEWEST = 86_400
"""Seconds by which it may be newer."""
ARRIVAL_DELAY = "7 days"
"""Records may arrive so much later than others of a newer broker time."""

CLICKS = ("topic string, kafka_partition int, kafka_offset bigint, guid string, campaign string, click_time timestamp, "
          "views bigint, last_view_time timestamp, day date")


def events_by_week(records: DataFrame, arrival_delay: str = ARRIVAL_DELAY) -> DataFrame:
    """``events`` of a record stream per user, campaign and ``period``: a week and the
    ``LOOKBACK`` before it.  A period with clicks comes again whenever it gains an event."""
    rows = parse_records(records, keep=[*MESSAGE_ID, "broker_time"])
    time = event_time(F.col("time_log"))
    oldest = F.col("broker_time") - F.make_dt_interval(secs=F.lit(OLDEST))
    newest = F.col("broker_time") + F.make_dt_interval(secs=F.lit(NEWEST))
    # Times out of bounds are moved to the bound, so that they can't push the watermark.
    timed = rows.withColumn("bounded_time", F.least(F.greatest(time, oldest), newest))
    timed = timed.withWatermark("bounded_time", f"{arrival_delay} {OLDEST + NEWEST} seconds")
    known = F.col("campaign").isNotNull() & (F.col("guid") != "") & F.col("cov").isin(0, 1)
    period = F.window("bounded_time", f"{WEEK + LOOKBACK} seconds", f"{WEEK} seconds").alias("period")
    groups = timed.where(known & (F.col("bounded_time") == time)).groupBy("guid", "campaign", period)
    events = groups.agg(F.collect_set(F.struct("time_log", "cov", *MESSAGE_ID)).alias("events"))
    return events.where(F.exists("events", lambda event: event["cov"] == 1))


def attributed_clicks(periods: DataFrame) -> DataFrame:
    """Clicks of ``events_by_week`` with their ``views`` in the day before and the
    ``last_view_time``."""
    events = periods.select("guid", "campaign", "period", F.inline("events"))
    view = F.when(F.col("cov") == 0, F.col("time_log"))
    by_time = Window.partitionBy("guid", "campaign", "period").orderBy("time_log")
    so_far = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    too_old = by_time.rangeBetween(Window.unboundedPreceding, -LOOKBACK - 1)
    matched = events.withColumns({"views": F.count(view).over(so_far) - F.count(view).over(too_old), "last_view": F.max(view).over(so_far)})
    # A click in the first day of a period belongs to the week before.
    own = F.col("time_log") >= F.unix_seconds("period.start") + LOOKBACK
    click_time = F.timestamp_seconds("time_log")
    return matched.where((F.col("cov") == 1) & own).select(
        *MESSAGE_ID, "guid", "campaign", click_time.alias("click_time"), "views",
        F.when(F.col("views") > 0, F.timestamp_seconds("last_view")).alias("last_view_time"), F.to_date(click_time).alias("day"))


def start_click_attribution(records: DataFrame, out_path: str, checkpoint: str, trigger: str = HOURLY, arrival_delay: str = ARRIVAL_DELAY) -> StreamingQuery:
    """Keep the table of attributed clicks at ``out_path``, by click day."""
    writer = events_by_week(records, arrival_delay).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return with_trigger(writer.foreachBatch(lambda df, _: merge_changed_rows(attributed_clicks(df), out_path, "day", MESSAGE_ID)), trigger).start()


def run_live_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click of the record stream with the views that may have led to it."""
    base = scratch_dir(spark, "click-attribution")
    start_click_attribution(stream_archived_messages(spark, data_dir), f"{base}/clicks", f"{base}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return read_if_present(spark, f"{base}/clicks", CLICKS).drop("day")
