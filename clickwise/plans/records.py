"""Batch jobs over raw records and dropped files: decode, de-duplicate,
validate, find offset gaps, measure lateness, parse and backfill."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.operators import records as REC
from clickwise.operators.parse import clean_file_lines, decode_records, parse_events, parse_records
from clickwise.schema import EVENT_COLUMNS, EVENT_FIELDS, LAKE_SCHEMA, MESSAGE_ID, PARTITION_COLUMNS
from clickwise.session import read_if_present, remove_own, scratch_dir
from clickwise.sources.files import read_file_lines
from clickwise.sources.messages import distinct_records, read_messages


def run_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text line per distinct record, metadata other than the id dropped."""
    return decode_records(distinct_records(read_messages(spark, data_dir)), keep=MESSAGE_ID)


def run_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each record, columns unchanged."""
    return distinct_records(read_messages(spark, data_dir))


def validate_and_route(records: DataFrame, out_dir: str, tz: str = "UTC") -> DataFrame:
    """Validate distinct records, quarantine the bad ones and pass the good ones on.

    The checked records are written once to a new folder in ``out_dir/checked``; the
    quarantine (``out_dir/quarantine``: the record with its problems) and the
    lake (``out_dir/lake``, day-partitioned) are then written from that table,
    so the validation runs once and a lost executor recomputes from files.
    Returns the check results read back.
    """
    spark = records.sparkSession
    checked = REC.validate_records(distinct_records(records))
    path = f"{out_dir}/checked/{uuid.uuid4().hex}"
    checked.write.parquet(path)
    stored = spark.read.parquet(path)
    stored.where(~F.col("valid")).write.mode("append").parquet(f"{out_dir}/quarantine")
    good = parse_records(stored.where(F.col("valid")), tz)
    good.hint("rebalance", *PARTITION_COLUMNS).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(f"{out_dir}/lake")
    return stored.select(*MESSAGE_ID, "field_count", "problems", "valid")


def run_validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate records, quarantine the bad ones and load the good ones; return the checks."""
    return validate_and_route(read_messages(spark, data_dir), scratch_dir(spark, "validate"))


def run_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing offsets per topic partition."""
    return REC.offset_gaps(read_messages(spark, data_dir))


def run_late_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, events arriving after the day ended and the longest delay."""
    return REC.late_events_by_day(distinct_records(read_messages(spark, data_dir)))


def run_event_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour, approximate quantiles of the delay from event to broker."""
    return REC.event_lag_quantiles(distinct_records(read_messages(spark, data_dir)))


def run_parse_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file line parsed as it is: repeats, headers and empty lines kept."""
    return parse_events(read_file_lines(spark, data_dir), "line", keep=["file_name", "line_no"])


def backfill_lines(lines: DataFrame, lake_path: str, ledger_path: str, tz: str = "UTC") -> None:
    """Append file lines to a lake, loading each file at most once.

    Each (file_name, line_no) counts once; headers and blank lines are dropped.
    The ledger lists files as ``started`` before the lake changes and as
    ``loaded`` after it.  Loaded files are skipped.  Files that were started
    only belong to a load that stopped halfway: of these, the lines that the
    lake holds already are left out.
    """
    spark = lines.sparkSession
    started, loaded = f"{ledger_path}/started", f"{ledger_path}/loaded"
    finished = read_if_present(spark, loaded, "file_name string")
    fresh = lines.dropDuplicates(["file_name", "line_no"]).join(finished, "file_name", "left_anti")
    halfway = read_if_present(spark, started, "file_name string").join(finished, "file_name", "left_anti")
    if not halfway.isEmpty():
        line_id = lines.select("file_name", "line_no").schema
        there = read_if_present(spark, lake_path, line_id).join(halfway, "file_name", "left_semi")
        fresh = fresh.join(there, ["file_name", "line_no"], "left_anti")
    staged = scratch_dir(spark, "pending_lines")
    fresh.write.parquet(staged)
    pending = spark.read.parquet(staged)
    files = lines.select("file_name").distinct().join(finished, "file_name", "left_anti")
    names = scratch_dir(spark, "pending_files")
    files.write.parquet(names)
    files = spark.read.parquet(names)
    files.write.mode("append").parquet(started)
    rows = parse_events(clean_file_lines(pending), "line", keep=["file_name", "line_no"], tz=tz)
    rows.hint("rebalance", *PARTITION_COLUMNS).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(lake_path)
    files.write.mode("append").parquet(loaded)
    remove_own(spark, staged)
    remove_own(spark, names)


def run_file_backfill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dropped-file lines into a new lake; return it read back."""
    base = scratch_dir(spark, "backfill")
    lake, ledger = f"{base}/lake", f"{base}/loaded_files"
    lines = read_file_lines(spark, data_dir)
    backfill_lines(lines, lake, ledger)
    # A second delivery of the same files adds nothing.
    backfill_lines(lines, lake, ledger)
    schema = T.StructType([*lines.select("file_name", "line_no").schema.fields, *LAKE_SCHEMA.fields])
    return read_if_present(spark, lake, schema).select(*schema.names)


# Reference SQL (DuckDB dialect) for the jobs above.  Numeric fields follow
# the lenient rule: trim code points up to U+0020, then an optional sign and
# ASCII digits with at most one decimal point, truncated toward zero.
def _number_sql(field: str, sql_type: str) -> str:
    trimmed = f"regexp_replace({field}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({trimmed}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN TRY_CAST(regexp_replace({trimmed}, '^([+-]?)([0-9]*).*$', '\\10\\2') AS {sql_type}) END"
    )


def _event_columns_sql(fields: str) -> str:
    cols = []
    for i, (name, dtype) in enumerate(EVENT_FIELDS):
        raw = f"{fields}[{i + 1}]"
        if isinstance(dtype, T.StringType):
            cols.append(f"{raw} AS {name}")
        else:
            sql_type = "INTEGER" if isinstance(dtype, T.IntegerType) else "BIGINT"
            cols.append(f"{_number_sql(raw, sql_type)} AS {name}")
    return ",\n  ".join(cols)


_HEADER_SQL = " || chr(9) || ".join(f"'{c}'" for c in EVENT_COLUMNS)

PARSE_AD_LOG_SQL = f"""
SELECT file_name, line_no,
  {_event_columns_sql('f')}
FROM (SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM ad_log_files)
"""

FILE_BACKFILL_INGEST_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line
  FROM (SELECT DISTINCT file_name, line_no, line FROM ad_log_files)
), parsed AS (
  SELECT file_name, line_no,
    {_event_columns_sql('f')}
  FROM (SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM lines
        WHERE line <> '' AND line <> ({_HEADER_SQL}))
), dated AS (
  SELECT *, CASE WHEN time_log BETWEEN -62135596800 AND 253402300799
    THEN CAST(make_timestamp(time_log * 1000000) AS DATE) END AS d
  FROM parsed
)
SELECT * EXCLUDE (d), year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day
FROM dated
"""

REDELIVERY_DEDUP_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_time, msg_key, msg_value FROM ad_messages
"""

OFFSET_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset FROM ad_messages WHERE kafka_offset IS NOT NULL
), n AS (
  SELECT *, lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS nxt
  FROM o
)
SELECT topic, kafka_partition, kafka_offset + 1 AS gap_start, nxt - 1 AS gap_end,
  nxt - kafka_offset - 1 AS missing
FROM n WHERE nxt > kafka_offset + 1
"""

LATE_EVENTS_BY_DAY_SQL = f"""
WITH r AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_time,
    coalesce(try(decode(msg_value)), replace(msg_value::VARCHAR, '\\x09', chr(9))) AS line
  FROM ad_messages
), t AS (
  SELECT broker_time, {_number_sql("split_part(line, chr(9), 1)", "BIGINT")} AS time_log FROM r
), v AS (
  SELECT *, epoch(broker_time)::DOUBLE AS bs FROM t
  WHERE time_log BETWEEN -62135596800 AND 253402300799
)
SELECT CAST(make_timestamp(time_log * 1000000) AS DATE) AS event_date, count(*) AS events,
  count(*) FILTER (WHERE CAST(make_timestamp(floor(bs)::BIGINT * 1000000) AS DATE)
                   > CAST(make_timestamp(time_log * 1000000) AS DATE)) AS late_events,
  max(floor(bs)::BIGINT - time_log) AS max_delay_seconds
FROM v GROUP BY 1
"""
