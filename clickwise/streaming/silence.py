"""Alerts for campaigns whose event stream falls silent.

What the stream remembers of a campaign is its stretches of activity: times with no
longer pause than the allowed silence.  Each micro-batch is first reduced to one row for
every campaign and minute, then joined with the known stretches, so late records
close or split silences as if they had come in time.  The end of a stretch is an alert
as soon as the stream's own time has moved on far enough, without waiting for the
campaign's next record.

Every batch writes the next version of the stretches and reads the one before it;
a repeated batch writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators.parse import parse_records
from clickwise.session import complete_folders, read_if_present, scratch_dir
from clickwise.sources.messages import stream_archived_messages
from clickwise.streaming.triggers import AVAILABLE_NOW, MINUTELY, with_trigger

SILENCE_MINUTES = 60
ACTIVITY = "campaign string, first timestamp, last timestamp"


def active_minutes(rows: DataFrame) -> DataFrame:
    """First and last record of each campaign and minute.  Records without a
    campaign share the campaign NULL; they only tell how far the stream is."""
    campaign = F.when(F.col("campaign") != "", F.col("campaign")).alias("campaign")
    return rows.groupBy(campaign, F.date_trunc("minute", "broker_time").alias("minute")).agg(F.min("broker_time").alias("first"), F.max("broker_time").alias("last")).drop("minute")


def stretches(activity: DataFrame, silence_minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Merge stretches of a campaign that are no more than the silence apart."""
    in_order = Window.partitionBy("campaign").orderBy("first", "last")
    so_far = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > so_far + F.make_dt_interval(mins=F.lit(silence_minutes)), F.lit(True))
    numbered = activity.withColumn("begins", begins.cast("int")).withColumn("stretch", F.sum("begins").over(in_order))
    return numbered.groupBy("campaign", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch")


def alerts(activity: DataFrame, silence_minutes: int = SILENCE_MINUTES) -> DataFrame:
    """One row for each silence: ``last_seen``, ``alert_time`` and ``resumed_at``,
    which is NULL while it lasts."""
    now = activity.agg(F.max("last")).first()[0]
    alert_time = F.col("last") + F.make_dt_interval(mins=F.lit(silence_minutes))
    resumed = F.lead("first").over(Window.partitionBy("campaign").orderBy("first"))
    ended = activity.where("campaign IS NOT NULL").select("campaign", F.col("last").alias("last_seen"), alert_time.alias("alert_time"), resumed.alias("resumed_at"))
    return ended.where(F.coalesce("resumed_at", F.lit(now)) > F.col("alert_time"))


def start_silence_alerts(records: DataFrame, out_path: str, checkpoint: str, trigger: str = MINUTELY, silence_minutes: int = SILENCE_MINUTES) -> StreamingQuery:
    """Watch a record stream.  ``out_path`` gets a folder ``activity/N`` and
    ``alerts/N`` for each batch N; ``latest`` reads the newest complete one."""

    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = read_if_present(spark, f"{out_path}/activity/{number - 1}", ACTIVITY)
        now = f"{out_path}/activity/{number}"
        stretches(before.unionByName(active_minutes(batch)), silence_minutes).write.mode("overwrite").parquet(now)
        alerts(spark.read.schema(ACTIVITY).parquet(now), silence_minutes).write.mode("overwrite").parquet(f"{out_path}/alerts/{number}")

    # Copies of a record change nothing here, so none are removed.
    rows = parse_records(records, keep=["broker_time"]).select("campaign", "broker_time")
    return with_trigger(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update), trigger).start()


def latest_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts as of the last complete batch."""
    schema = "campaign string, last_seen timestamp, alert_time timestamp, resumed_at timestamp"
    versions = complete_folders(spark, f"{out_path}/alerts")
    return read_if_present(spark, versions[max(versions, key=int)], schema) if versions else spark.createDataFrame([], schema)


def run_silent_campaign_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time a campaign of the record stream fell silent for over an hour."""
    base = scratch_dir(spark, "silence")
    start_silence_alerts(stream_archived_messages(spark, data_dir), f"{base}/watch", f"{base}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return latest_alerts(spark, f"{base}/watch")
