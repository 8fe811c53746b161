"""Click attribution and silence alerts on streams, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clickwise.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from clickwise.session import scratch_dir
from clickwise.sources.messages import stream_messages
from clickwise.streaming import attribution, silence

START = dt.datetime(2026, 11, 28, tzinfo=dt.timezone.utc)
POSITIONS = {name: i for i, (name, _) in enumerate(EVENT_FIELDS)}


@pytest.fixture(scope="module")
def records():
    """Made-up records: few users and campaigns, late and repeated events."""
    rng, rows = random.Random(8), []
    for offset in range(700):
        broker = START + dt.timedelta(seconds=rng.randrange(3 * 86_400), microseconds=rng.randrange(9))
        fields = [""] * 25
        event = int(broker.timestamp()) + rng.choice([0, -5, -40_000, -6 * 86_400, -8 * 86_400, 3600, 2 * 86_400])
        for name, value in (("time_log", event), ("guid", rng.choice(["u", "v", ""])), ("cov", rng.choice([0, 0, 1, 2])), ("campaign", rng.choice(["1", "2", ""]))):
            fields[POSITIONS[name]] = str(value)
        rows.append(("t", offset % 3, offset, broker, None, "\t".join(fields).encode()))
    return [*rows, *rows[:40], ("t", 0, 9999, START, None, None)]


def streamed(spark, records, files: int):
    """The records as a stream of so many micro-batches, in mixed order."""
    folder, mixed = scratch_dir(spark, "records"), random.Random(files).sample(records, len(records))
    for i in range(files):
        spark.createDataFrame(mixed[i::files], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return stream_messages(spark, folder, max_files=1)


def events(records) -> list[tuple]:
    for topic, partition, offset, broker, _, value in {r[:3]: r for r in records}.values():
        fields = value.decode().split("\t") if value else [None] * 25
        yield (topic, partition, offset), broker, *(fields[POSITIONS[n]] for n in ("time_log", "guid", "cov", "campaign"))


def test_empty_streams(spark, tmp_path):
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/ad_messages.parquet")
    assert attribution.run_live_click_attribution(spark, str(tmp_path)).count() == silence.run_silent_campaign_alerts(spark, str(tmp_path)).count() == 0
