"""Tables stored as folders of part files or day folders, late and odd values."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F
from clickwise.plans import daily_reports, maintenance
from clickwise.session import scratch_dir
from clickwise.sources.messages import kafka_options
from clickwise.streaming import ingest


@pytest.fixture(scope="module")
def folders(spark, sf_small) -> str:
    """The sample tables as folders: lakes by day, records in several files."""
    out = scratch_dir(spark, "layouts")
    for name in ("ad_lake", "ad_lake_legacy"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(2).write.partitionBy("year", "month", "day").parquet(f"{out}/{name}.parquet")
    spark.read.parquet(f"{sf_small}/ad_messages.parquet").repartition(3).write.parquet(f"{out}/ad_messages.parquet")
    return out


@pytest.mark.parametrize("job", [
    daily_reports.run_campaign_engagement, maintenance.run_lake_merge_schema,
    ingest.run_kafka_ingest_hourly,
])
def test_folders_give_the_rows_of_single_files(spark, sf_small, folders, job):
    assert_same_rows(job(spark, folders).collect(), job(spark, sf_small).collect(), job.__name__)


def _records(spark, rows):
    return spark.createDataFrame(
        [("t", 0, i, when, None, value.encode()) for i, when, value in rows],
        "topic string, kafka_partition int, kafka_offset bigint, broker_time timestamp, msg_key binary, msg_value binary")


def test_lost_offsets_stop_a_topic_stream():
    assert kafka_options("broker", "topic")["failOnDataLoss"] == "true"
