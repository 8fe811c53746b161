"""Stream jobs agree with the batch computations over the same input."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from clickwise.operators import audience as A
from clickwise.operators import breakdowns as B
from clickwise.operators import reports as R
from clickwise.operators.parse import parse_events, parse_records
from clickwise.plans.daily_reports import run_batch_reports
from clickwise.schema import LAKE_COLUMNS
from clickwise.sources.lake import with_date
from clickwise.sources.messages import distinct_records, read_messages, stream_messages
from clickwise.streaming import ingest, stateful
from tests import golden
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def parsed(spark, sf_small):
    return parse_records(distinct_records(read_messages(spark, sf_small)), "UTC").cache()


def test_ingest_equals_batch_parse(spark, sf_small, parsed):
    lake = ingest.run_kafka_ingest_hourly(spark, sf_small)
    assert_same_rows(lake.collect(), parsed.select(*LAKE_COLUMNS).collect(), "ingest")


def test_ingest_writes_one_file_per_day_folder_per_trigger(spark, sf_small):
    lake = ingest.run_kafka_ingest_hourly(spark, sf_small)
    files = lake.select(F.input_file_name().alias("f")).distinct().collect()
    folders = [os.path.dirname(r.f) for r in files]
    assert len(folders) == len(set(folders))


def test_minutely_ingest_equals_hourly(spark, sf_small):
    a = ingest.run_kafka_ingest_minutely(spark, sf_small).collect()
    b = ingest.run_kafka_ingest_hourly(spark, sf_small).collect()
    assert_same_rows(a, b, "minutely")


def test_campaign_store_keeps_campaign_text(spark, sf_small, parsed):
    stored = ingest.run_campaign_store_hourly(spark, sf_small)
    assert_same_rows(stored.collect(), parsed.select(*LAKE_COLUMNS).collect(), "store")


def test_engagement_totals_state(spark, sf_small, parsed):
    got = stateful.run_stream_engagement_totals(spark, sf_small).collect()
    expected = R.campaign_engagement(with_date(parsed)).collect()
    assert_same_rows(got, expected, "totals")


def test_hourly_windows_state(spark, sf_small, parsed):
    got = stateful.run_stream_hourly_engagement(spark, sf_small).collect()
    expected = B.hourly_campaign_engagement(parsed).collect()
    assert_same_rows(got, expected, "hourly")


def test_session_windows_state(spark, sf_small, parsed):
    got = stateful.run_stream_user_sessions(spark, sf_small).collect()
    expected = A.user_sessions(parsed).collect()
    assert_same_rows(got, expected, "sessions")


def test_sketch_reach_state_within_tolerance(spark, sf_small, parsed):
    got = {(r.date, r.campaign): r.users for r in stateful.run_stream_approx_reach(spark, sf_small).collect()}
    exact = {(r.date, r.campaign): r.users for r in R.campaign_reach(with_date(parsed)).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.15 * v


def _write_batch(spark, folder, batches):
    rows = parse_events(spark.createDataFrame(golden.lines(batches), "line string"), "line", tz="UTC")
    rows.select(*LAKE_COLUMNS).coalesce(1).write.mode("append").parquet(folder)


def test_kafka_source_options_and_columns(spark):
    from clickwise.sources.messages import kafka_options, kafka_records

    opts = kafka_options(["b1:9092", "b2:9092"], "adlog.events")
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "adlog.events" and opts["startingOffsets"] == "latest"
    # A made-up frame with the Kafka source's column layout.
    raw = spark.createDataFrame(
        [(b"k", b"v", "adlog.events", 3, 42, None, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    assert kafka_records(raw).columns == ["topic", "kafka_partition", "kafka_offset", "broker_time", "msg_key", "msg_value"]


def _plain_sessions(events):
    """(guid, first, last, events, campaigns) of each session, from (guid, time, campaign)."""
    found = []
    for guid, time, campaign in sorted((e for e in events if e[0] and e[1] is not None), key=lambda e: e[:2]):
        if not -62135596800 <= time <= 253402300799:
            continue
        if not found or found[-1][0] != guid or time - found[-1][2] >= 1800:
            found.append([guid, time, time, 0, set()])
        found[-1][2] = time
        found[-1][3] += 1
        found[-1][4] |= {campaign} - {None}
    return [(*session[:4], len(session[4])) for session in found]


def test_sessions_are_merged_without_python(spark, sf_small):
    rows = stateful.lake_rows(stream_messages(spark, f"{sf_small}/ad_messages.parquet"))
    assert "Pandas" not in stateful.session_updates(rows)._jdf.queryExecution().analyzed().toString()
