"""Stateful views over the raw event stream.

Each stream keeps one copy of each Kafka record, parses it as the lake ingest
does, and maintains its result as Structured Streaming state: running
engagement totals per day and campaign, hourly event-time windows, user
sessions, and HyperLogLog sketches of reach.  No watermark is put on event time, so late events still count in their own day, hour or
session.  Changed rows are merged into a Parquet result table after every
trigger (``sinks.merge_changed_rows``); a replayed trigger merges the same
rows again and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.dates import event_date, event_time, valid_epoch
from clickwise.operators.approx import sketch_key
from clickwise.session import scratch_dir
from clickwise.sources.messages import stream_archived_messages
from clickwise.streaming.ingest import lake_rows
from clickwise.streaming.sinks import merge_changed_rows, read_or_empty
from clickwise.streaming.triggers import AVAILABLE_NOW, HOURLY, with_trigger

SESSION_BUCKETS = 64


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date", event_date(F.col("year"), F.col("month"), F.col("day")))


def engagement_totals(rows: DataFrame) -> DataFrame:
    """Running views and clicks per day and campaign (stored event coding)."""
    known = F.col("date").isNotNull() & F.col("campaign").isNotNull()
    agg = _dated(rows).groupBy("date", "campaign").agg(
        F.count(F.lit(1)).alias("total"), F.count_if((F.col("cov") == 0) & known).alias("views")
    )
    return agg.select("date", "campaign", "views", (F.col("total") - F.col("views")).alias("clicks"))


def hourly_engagement(rows: DataFrame) -> DataFrame:
    """Events, views and clicks per campaign in tumbling one-hour event-time windows."""
    timed = rows.where(valid_epoch(F.col("time_log"))).withColumn("event_time", event_time(F.col("time_log")))
    agg = timed.groupBy(F.window("event_time", "1 hour"), "campaign").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("cov") == 0).alias("views")
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        "campaign",
        "events",
        "views",
        (F.col("events") - F.col("views")).alias("clicks"),
    ).withColumn("day", F.to_date(F.col("window_start")))


def reach_sketches(rows: DataFrame, lg_k: int = 12) -> DataFrame:
    """A HyperLogLog sketch of users per day and campaign, kept as state."""
    agg = _dated(rows).groupBy("date", "campaign").agg(
        F.hll_sketch_agg(sketch_key(F.col("guid")), lg_k).alias("sketch")
    )
    return agg.select(
        "date", "campaign", F.hll_sketch_estimate("sketch").cast("double").alias("users")
    )


SESSION_GAP_SECONDS = 1800


def session_updates(rows: DataFrame) -> DataFrame:
    """The user sessions that a trigger changed, with every session kept as state.

    Spark merges new events into the stored sessions, late events included.
    Without a watermark it can only return all sessions (output mode
    "complete"); those without an event of the current trigger are left out.
    """
    ok = F.col("guid").isNotNull() & (F.col("guid") != "") & valid_epoch(F.col("time_log"))
    events = rows.where(ok).select(
        "guid", event_time(F.col("time_log")).alias("time"), "campaign", F.current_timestamp().alias("trigger")
    )
    # An event exactly one gap after the last would still join Spark's session; times are whole seconds.
    session = F.session_window("time", f"{SESSION_GAP_SECONDS - 1} seconds")
    sessions = events.groupBy("guid", session).agg(
        F.max("time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set("campaign")).cast("long").alias("campaigns"),
        F.max("trigger").alias("trigger"),
    )
    # Later than now if the clock was set back.
    changed = sessions.where(F.col("trigger") >= F.current_timestamp())
    bucket = F.pmod(F.crc32("guid"), F.lit(SESSION_BUCKETS)).cast("int")
    return changed.select(
        "guid", F.col("session_window.start").alias("session_start"), "session_end", "events", "campaigns",
        bucket.alias("bucket"),
    )


def _sessions_superseded(existing: DataFrame, changed: DataFrame) -> DataFrame:
    """Existing sessions of a user that a changed session covers were merged into it."""
    e, c = existing.alias("e"), changed.alias("c")
    overlap = (
        (F.col("e.guid") == F.col("c.guid"))
        & (F.col("e.session_start") <= F.col("c.session_end"))
        & (F.col("e.session_end") >= F.col("c.session_start"))
    )
    return e.join(c, overlap, "left_anti")


VIEWS = {
    "engagement_totals": (engagement_totals, "date", ["date", "campaign"], None, "update"),
    "hourly_engagement": (hourly_engagement, "day", ["window_start", "campaign"], None, "update"),
    "user_sessions": (session_updates, "bucket", ["guid", "session_start"], _sessions_superseded, "complete"),
    "reach": (reach_sketches, "date", ["date", "campaign"], None, "update"),
}


def start_stateful_view(
    records: DataFrame, view: str, out_path: str, checkpoint: str, trigger: str = HOURLY
) -> StreamingQuery:
    """Start one stateful view of a record stream, merging changes into ``out_path``."""
    build, part_col, keys, superseded, mode = VIEWS[view]
    result = build(lake_rows(records))
    writer = (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _id: merge_changed_rows(df, out_path, part_col, keys, superseded))
    )
    return with_trigger(writer, trigger).start()


def run_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    base, records = scratch_dir(spark, view), stream_archived_messages(spark, data_dir)
    query = start_stateful_view(records, view, f"{base}/result", f"{base}/checkpoint", AVAILABLE_NOW)
    query.awaitTermination()
    return read_or_empty(spark, f"{base}/result", VIEWS[view][0](lake_rows(records)).schema)


def run_stream_engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running views and clicks per day and campaign kept as stream state."""
    return run_view(spark, data_dir, "engagement_totals").select("date", "campaign", "views", "clicks")


def run_stream_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time windows of engagement kept as stream state."""
    return run_view(spark, data_dir, "hourly_engagement").select(
        "window_start", "campaign", "events", "views", "clicks"
    )


def run_stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sessions kept as stream state; late events merge sessions."""
    return run_view(spark, data_dir, "user_sessions").select(
        "guid", "session_start", "session_end", "events", "campaigns"
    )


def run_stream_approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog reach per day and campaign kept as stream state."""
    return run_view(spark, data_dir, "reach").select("date", "campaign", "users")
