"""Raw ad event records: the Kafka topic, or an archive of its records.

Records carry ``topic``, ``kafka_partition``, ``kafka_offset``,
``broker_time``, ``msg_key`` and ``msg_value``; the first three identify a
record.  An archive may hold a record more than once (a delivery repeated
after a failure); every copy is identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.schema import MESSAGE_ID, MESSAGE_SCHEMA
from clickwise.sources.lake import stream_path, table_path

MESSAGES_TABLE = "ad_messages"


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived records of a snapshot folder, as a batch table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, MESSAGES_TABLE))


def stream_messages(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Archived records as a stream: ``path`` is a Parquet file or a folder
    whose files are picked up as they appear."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


def stream_archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ad_messages`` table of a snapshot folder read as a stream."""
    return stream_messages(spark, table_path(data_dir, MESSAGES_TABLE))


def kafka_options(brokers: str | list[str], topic: str, starting_offsets: str = "latest", **extra: str) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic on a broker list."""
    servers = brokers if isinstance(brokers, str) else ",".join(brokers)
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    opts.update(extra)
    return opts


def kafka_records(raw: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the record layout used here."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def stream_kafka(spark: SparkSession, brokers: str | list[str], topic: str, **options: str) -> DataFrame:
    """Subscribe to ``topic`` (needs Spark's Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").options(**kafka_options(brokers, topic, **options)).load()
    return kafka_records(raw)


def distinct_records(records: DataFrame) -> DataFrame:
    """One copy of each record (batch)."""
    return records.dropDuplicates(MESSAGE_ID)


def distinct_records_stream(records: DataFrame) -> DataFrame:
    """One copy of each record in a stream, however late a copy arrives.

    Every record's id stays in the stream's state, so no record is taken for
    late and dropped.  A live Kafka source reads each offset once per
    checkpoint and needs none of this; it is for archives.
    """
    return records.dropDuplicates(MESSAGE_ID)
