"""Checks over raw Kafka records: shape validation, offset gaps, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions.dates import utc_day, valid_epoch
from clickwise.functions.numbers import lenient_number
from clickwise.functions.text import utf8_text
from clickwise.operators.parse import split_fields
from clickwise.schema import EVENT_FIELDS, NUMERIC_POSITIONS

EXPECTED_FIELDS = len(EVENT_FIELDS)

# Problem codes, in the order they are listed.
PROBLEM_CODES = ["null_value", "bad_utf8", "field_count", "bad_time", "bad_number"]


def _first_field(line: Column) -> Column:
    return F.substring_index(line, "\t", 1)


def record_time(records: DataFrame) -> Column:
    """Event time (epoch seconds) read from the first field of a record."""
    return lenient_number(_first_field(utf8_text(F.col("msg_value"))), T.LongType())


def validate_records(records: DataFrame) -> DataFrame:
    """Shape and parse problems of each record.

    ``field_count`` is the number of tab-separated fields; ``problems`` lists
    the codes that apply in ``PROBLEM_CODES`` order; ``valid`` is true when
    there are none.  Empty numeric fields are no problem.
    """
    line = utf8_text(F.col("msg_value"))
    staged = records.select(
        "*", line.alias("__line"), split_fields(line).alias("__f")
    )
    f = F.col("__f")
    is_null = F.col("msg_value").isNull()
    count = F.size(f)
    time = lenient_number(F.get(f, 0), T.LongType())
    bad_number = F.lit(False)
    for pos in NUMERIC_POSITIONS:
        if pos == 0:
            continue
        raw = F.get(f, pos)
        bad_number = bad_number | (
            raw.isNotNull() & (raw != "") & lenient_number(raw, EVENT_FIELDS[pos][1]).isNull()
        )
    flags = [
        F.when(is_null, F.lit("null_value")),
        F.when(~is_null & ~F.is_valid_utf8(F.col("__line")), F.lit("bad_utf8")),
        F.when(~is_null & (count != EXPECTED_FIELDS), F.lit("field_count")),
        F.when(~is_null & ~F.coalesce(valid_epoch(time), F.lit(False)), F.lit("bad_time")),
        F.when(~is_null & bad_number, F.lit("bad_number")),
    ]
    problems = F.array_compact(F.array(*flags))
    out = staged.select(
        *[c for c in records.columns],
        F.when(~is_null, count).cast("int").alias("field_count"),
        problems.alias("problems"),
    )
    return out.withColumn("valid", F.size("problems") == 0)


def offset_gaps(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Runs of missing offsets per topic partition, between its smallest and
    largest present offset.

    Offsets are grouped into fixed ranges of ``bucket_size`` so that a window
    never holds more than one range, however large a partition is: gaps inside
    a range come from a window over the range, gaps between ranges from a
    window over one summary row per non-empty range.
    """
    part = ["topic", "kafka_partition"]
    offsets = (
        records.select(*part, "kafka_offset")
        .where(F.col("kafka_offset").isNotNull())
        .distinct()
        .withColumn("bucket", F.floor(F.col("kafka_offset") / bucket_size))
    )
    within = Window.partitionBy(*part, "bucket").orderBy("kafka_offset")
    inner = (
        offsets.withColumn("next", F.lead("kafka_offset").over(within))
        .where(F.col("next") > F.col("kafka_offset") + 1)
        .select(
            *part,
            (F.col("kafka_offset") + 1).alias("gap_start"),
            (F.col("next") - 1).alias("gap_end"),
        )
    )
    ranges = offsets.groupBy(*part, "bucket").agg(
        F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi")
    )
    across = Window.partitionBy(*part).orderBy("bucket")
    between = (
        ranges.withColumn("next_lo", F.lead("lo").over(across))
        .where(F.col("next_lo") > F.col("hi") + 1)
        .select(
            *part,
            (F.col("hi") + 1).alias("gap_start"),
            (F.col("next_lo") - 1).alias("gap_end"),
        )
    )
    gaps = inner.unionByName(between)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def _timed_records(records: DataFrame) -> DataFrame:
    """Records whose first field is an event time in years 1..9999, with delay."""
    timed = records.select(
        "broker_time", record_time(records).alias("time_log")
    ).where(valid_epoch(F.col("time_log")))
    broker_seconds = F.unix_seconds(F.col("broker_time"))
    return timed.select(
        "time_log",
        "broker_time",
        broker_seconds.alias("broker_seconds"),
        (broker_seconds - F.col("time_log")).alias("delay"),
    )


def late_events_by_day(records: DataFrame) -> DataFrame:
    """Per UTC event day: events, those arriving on a later UTC day, longest delay."""
    timed = _timed_records(records)
    event_date = utc_day(F.col("time_log"))
    arrival_date = utc_day(F.col("broker_seconds"))
    return timed.groupBy(event_date.alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(arrival_date > event_date).alias("late_events"),
        F.max("delay").alias("max_delay_seconds"),
    )


def event_lag_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC arrival hour: events and approximate p50, p95 and p99 of the delay.

    ``percentile_approx`` returns values that occur in the data with a rank
    error of at most ``1 / accuracy`` of the hour's count.
    """
    timed = _timed_records(records)
    hour = F.timestamp_seconds(F.floor(F.col("broker_seconds") / 3600) * 3600)
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    out = timed.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), q.alias("q")
    )
    return out.select(
        "hour_start",
        "events",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"),
        F.col("q")[2].cast("double").alias("p99"),
    )
