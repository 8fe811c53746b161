"""Stream ingest: Kafka records to the day-partitioned Parquet lake.

The stream keeps one copy of each record, parses the value into the 25 event
columns plus ``year/month/day`` and appends to the lake through the file
sink, whose commit log and the checkpoint make each trigger atomic: a restart
resumes after the last committed trigger and never rewrites earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators.parse import parse_records
from clickwise.schema import LAKE_COLUMNS, LAKE_SCHEMA, PARTITION_COLUMNS
from clickwise.session import scratch_dir
from clickwise.sources.messages import distinct_records_stream, stream_archived_messages
from clickwise.streaming.triggers import AVAILABLE_NOW, HOURLY, MINUTELY, with_trigger


def lake_rows(records: DataFrame, tz: str = "UTC", may_repeat: bool = True) -> DataFrame:
    """Records of a stream parsed into lake rows.  ``may_repeat`` removes copies
    of a record; a live Kafka source has none and saves that state."""
    return parse_records(distinct_records_stream(records) if may_repeat else records, tz)


def start_lake_ingest(
    records: DataFrame,
    lake_path: str,
    checkpoint: str,
    trigger: str = HOURLY,
    tz: str = "UTC",
    files_per_day: int | None = 1,
    may_repeat: bool = True,
) -> StreamingQuery:
    """Start appending a record stream to the lake.

    ``files_per_day`` bounds the files each trigger writes into one day
    folder (rows of a day are hashed into that many writers); None leaves
    one writer per upstream task.
    """
    rows = lake_rows(records, tz, may_repeat)
    if files_per_day == 1:
        rows = rows.repartition(*PARTITION_COLUMNS)
    elif files_per_day:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(files_per_day))
        rows = rows.repartition(*PARTITION_COLUMNS, spread).select(*LAKE_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start(lake_path)


def start_minutely_ingest(records: DataFrame, lake_path: str, checkpoint: str, **options) -> StreamingQuery:
    """Append a record stream to its own lake every 60 seconds, with as many
    files per day folder as there are tasks."""
    return start_lake_ingest(records, lake_path, checkpoint, trigger=MINUTELY, files_per_day=None, **options)


def read_lake_folder(spark: SparkSession, lake_path: str) -> DataFrame:
    """A lake folder written by the ingest, read back in lake column order."""
    return spark.read.schema(LAKE_SCHEMA).parquet(lake_path).select(*LAKE_COLUMNS)


def ingest_archive(
    spark: SparkSession,
    data_dir: str,
    trigger: str,
    files_per_day: int | None,
    tz: str = "UTC",
) -> DataFrame:
    """Ingest the archived records of ``data_dir`` into a new lake folder and
    return that lake read back."""
    base = scratch_dir(spark, "ingest")
    lake, checkpoint = f"{base}/lake", f"{base}/checkpoint"
    query = start_lake_ingest(
        stream_archived_messages(spark, data_dir), lake, checkpoint,
        trigger=trigger, tz=tz, files_per_day=files_per_day,
    )
    query.awaitTermination()
    return read_lake_folder(spark, lake)


def run_kafka_ingest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ingest (one file per day folder per trigger), run over the archive."""
    return ingest_archive(spark, data_dir, AVAILABLE_NOW, files_per_day=1)


def run_kafka_ingest_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutely ingest into its own lake path, files per day folder unbounded."""
    return ingest_archive(spark, data_dir, AVAILABLE_NOW, files_per_day=None)


def start_campaign_store(
    records: DataFrame,
    table: str,
    checkpoint: str,
    path: str | None = None,
    trigger: str = HOURLY,
    writers_per_campaign: int = 4,
    may_repeat: bool = True,
) -> StreamingQuery:
    """Store parsed events in a catalog table partitioned by campaign.

    A partition value cannot tell ``''`` from NULL, so the table is partitioned
    on ``campaign_key``, a digest of the campaign that also fits a folder name
    however long the campaign is, and the ``campaign`` column keeps the text.  A hot campaign is written by several writers.
    """
    rows = lake_rows(records, "UTC", may_repeat).withColumn("campaign_key", F.sha1("campaign"))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in LAKE_COLUMNS]), F.lit(writers_per_campaign))
    rows = rows.repartition(F.col("campaign_key"), spread)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("campaign_key")
        .option("checkpointLocation", checkpoint)
    )
    if path:
        writer = writer.option("path", path)
    return with_trigger(writer, trigger).toTable(table)


def run_campaign_store_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archived records in a new campaign-partitioned table; read it back."""
    base = scratch_dir(spark, "campaign_store")
    table = "campaign_store_" + base.rsplit("-", 1)[-1]
    query = start_campaign_store(
        stream_archived_messages(spark, data_dir), table, f"{base}/checkpoint",
        path=f"{base}/table", trigger=AVAILABLE_NOW,
    )
    query.awaitTermination()
    return spark.read.table(table).select(*LAKE_COLUMNS)


__all__ = [
    "lake_rows",
    "start_lake_ingest",
    "start_minutely_ingest",
    "read_lake_folder",
    "run_kafka_ingest_hourly",
    "run_kafka_ingest_minutely",
    "start_campaign_store",
    "run_campaign_store_hourly",
]
