"""Lake maintenance: schema merge, de-duplication, compaction, erasure of
users, per-user profiles, quality profile, sampling and report export.

Jobs that change a lake work on a lake folder in place (``year=/month=/day=``
partition folders).  New partition contents are first written to a staging
folder beside the job's other files and then swapped in with a dynamic
partition overwrite, so only the partitions concerned are replaced, each as a
whole, and the staged copy (not the folder being replaced) feeds the write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions.dates import epoch_day_parts, valid_epoch
from clickwise.operators import reports as R
from clickwise.operators.parse import parse_records
from clickwise.plans.export import read_report_csv, write_report_csv
from clickwise.schema import LAKE_COLUMNS, LAKE_SCHEMA, MESSAGE_ID, PARTITION_COLUMNS
from clickwise.session import complete_folders, read_if_present, remove_own, scratch_dir
from clickwise.sources.lake import lake_paths, read_lake, report_input, table_path, with_date
from clickwise.sources.messages import distinct_records, read_messages

ERASURE_TABLE = "erasure_requests"
ERASURE_LOG = "request_id bigint, guid string, matched_id string, rows_deleted bigint"


def read_lake_folder(spark: SparkSession, lake_path: str, merge_schema: bool = True) -> DataFrame:
    """A partitioned lake folder with the 28 lake columns in lake order."""
    return read_lake(spark, [lake_path], merge_schema=merge_schema)


def replace_partitions(
    spark: SparkSession,
    rows: DataFrame,
    lake_path: str,
    max_records_per_file: int | None = None,
    one_file_per_day: bool = False,
) -> None:
    """Replace the day partitions present in ``rows`` with exactly ``rows``.

    ``rows`` is staged first, so it may be derived from the lake itself;
    partitions absent from ``rows`` are left as they are.  With
    ``one_file_per_day`` each partition is written by one task (one file,
    unless ``max_records_per_file`` caps files); otherwise rows are
    rebalanced by day, so adaptive execution splits a very large day over
    several writers and merges small ones.
    """
    staged = scratch_dir(spark, "staged")
    rows.select(*LAKE_COLUMNS).write.parquet(staged)
    fresh = spark.read.schema(LAKE_SCHEMA).parquet(staged)
    if one_file_per_day:
        fresh = fresh.repartition(*PARTITION_COLUMNS)
    else:
        fresh = fresh.hint("rebalance", *PARTITION_COLUMNS)
    writer = fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(*PARTITION_COLUMNS).parquet(lake_path)
    remove_own(spark, staged)


def run_lake_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lake tables as one, file schemas merged, day columns kept."""
    return read_lake(spark, lake_paths(data_dir), merge_schema=True)


def distinct_rows(lake: DataFrame) -> DataFrame:
    """One row per distinct row over all lake columns (NULLs equal)."""
    return lake.select(*LAKE_COLUMNS).distinct()


def _in_partitions(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Rows whose (year, month, day) is listed in ``partitions`` (NULLs equal).

    The list has one entry per day.  It becomes a filter on the partition
    columns, so the folders of other days are not read and no row is shuffled.
    """
    day = F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in PARTITION_COLUMNS])
    return rows.where(day.isin([r[0] for r in partitions.select(day).distinct().collect()]))


def dedup_lake(spark: SparkSession, lake_path: str) -> None:
    """Rewrite the partitions of a lake folder that hold exact repeated rows,
    without the repeats; partitions without repeats are not touched.

    Partitions with repeats are found from row fingerprints (two hashes and
    the NULL mask, shuffled instead of whole rows); only their rows go
    through the exact whole-row de-duplication and the rewrite.
    """
    lake = read_lake_folder(spark, lake_path)
    fp = lake.select(*PARTITION_COLUMNS, *row_fingerprint(LAKE_COLUMNS))
    repeats = (
        fp.groupBy(*PARTITION_COLUMNS, "h1", "h2", "null_mask")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*PARTITION_COLUMNS)
        .distinct()
    )
    affected = _in_partitions(lake, repeats)
    replace_partitions(spark, distinct_rows(affected), lake_path)


def compact_lake(spark: SparkSession, lake_path: str, max_records_per_file: int | None = None) -> None:
    """Rewrite every day partition of a lake folder that has more than one
    file as a single file (rows unchanged); compact partitions are not touched.
    For times without readers: they could meet a day that is being replaced.
    ``versions.compact_to_version`` compacts a lake that is in use."""
    lake = read_lake_folder(spark, lake_path)
    files = lake.select(*PARTITION_COLUMNS, F.input_file_name().alias("file")).distinct()
    scattered = (
        files.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("files"))
        .where(F.col("files") > 1)
        .select(*PARTITION_COLUMNS)
    )
    replace_partitions(
        spark, _in_partitions(lake, scattered), lake_path, max_records_per_file, one_file_per_day=True
    )


def redated(lake: DataFrame, tz: str) -> DataFrame:
    """Lake rows with ``year``, ``month`` and ``day`` as the calendar day of their
    event time in ``tz``.  A time that only makes sense in milliseconds becomes
    seconds; rows without event time keep the day they have."""
    time = F.col("time_log")
    seconds = F.floor(time / 1000)
    rows = lake.withColumn("time_log", F.when(~valid_epoch(time) & valid_epoch(seconds), seconds).otherwise(time))
    parts = dict(zip(PARTITION_COLUMNS, epoch_day_parts(time, tz)))
    return rows.withColumns({c: F.when(time.isNull(), F.col(c)).otherwise(part) for c, part in parts.items()})


def redate_lake(spark: SparkSession, lake: DataFrame, new_lake_path: str, tz: str = "+07:00") -> DataFrame:
    """Write ``lake`` to a new lake folder by local calendar day and read it back."""
    rows = redated(lake, tz).select(*LAKE_COLUMNS).hint("rebalance", *PARTITION_COLUMNS)
    rows.write.partitionBy(*PARTITION_COLUMNS).parquet(new_lake_path)
    return read_lake_folder(spark, new_lake_path, merge_schema=False)


def run_lake_redate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lake tables rewritten to calendar days seven hours ahead of UTC."""
    return redate_lake(spark, read_lake(spark, lake_paths(data_dir)), scratch_dir(spark, "redated_lake"))


def erasure_ids(requests: DataFrame) -> DataFrame:
    """Requests with ``matched_id``: the guid with surrounding white space
    removed and lower-cased (an id that is empty matches nothing)."""
    ident = F.lower(F.regexp_replace(F.col("guid"), r"(?U)^\s+|\s+$", ""))
    return requests.withColumn("matched_id", ident)


def _partition_folder(lake_path: str, part) -> str:
    names = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if part[c] is None else part[c]}" for c in PARTITION_COLUMNS]
    return f"{lake_path.rstrip('/')}/" + "/".join(names)


def erase_users(spark: SparkSession, lake_path: str, requests: DataFrame, log_path: str) -> DataFrame:
    """Delete every lake row of the requested users and report rows removed.

    A lake row matches a request when its guid, lower-cased, equals the
    request's id (the submitted guid trimmed of white space and lower-cased;
    an empty id matches nothing).  Only the partitions holding a match are
    rewritten without the matched rows, and a partition left with no rows is
    replaced by an empty file.

    The report (one row per request) is written to ``log_path/planned`` before
    the first row goes and to ``log_path/done``, the record of requests carried
    out, after the last one.  A request that is planned but not done was
    interrupted: running it again finishes it and reports the planned count if
    fewer rows are left by then.  Returns the report of this run.
    """
    reqs = erasure_ids(requests).select("request_id", "guid", "matched_id")
    ids = reqs.where(F.col("matched_id") != "").select("matched_id").distinct()
    keyed = read_lake_folder(spark, lake_path).withColumn("matched_id", F.lower(F.col("guid")))
    staged = scratch_dir(spark, "erasure_matches")
    # Rows per user and day; those of all users who stay have no ``erased_id``.
    keyed.join(ids.withColumn("erased_id", F.col("matched_id")), "matched_id", "left").groupBy(
        "erased_id", *PARTITION_COLUMNS
    ).agg(F.count(F.lit(1)).alias("n")).write.parquet(staged)
    per_day = spark.read.parquet(staged)
    matches, staying = per_day.where("erased_id IS NOT NULL"), per_day.where("erased_id IS NULL")

    planned, done = f"{log_path}/planned", f"{log_path}/done"
    request = ["request_id", "matched_id"]
    interrupted = (
        read_if_present(spark, planned, ERASURE_LOG)
        .join(read_if_present(spark, done, ERASURE_LOG), request, "left_anti")
        .groupBy(*request).agg(F.max("rows_deleted").alias("before"))
    )
    counts = matches.groupBy(F.col("erased_id").alias("matched_id")).agg(F.sum("n").alias("now"))
    report_path = scratch_dir(spark, "erasure_report")
    reqs.join(counts, "matched_id", "left").join(interrupted, request, "left").select(
        "request_id", "guid", "matched_id",
        F.coalesce(F.greatest("now", "before"), F.lit(0)).cast("long").alias("rows_deleted"),
    ).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    report.write.mode("append").parquet(planned)

    kept = _in_partitions(keyed, matches).join(ids, "matched_id", "left_anti").select(*LAKE_COLUMNS)
    # Day folders: one entry per day.
    days = [{tuple(r) for r in df.select(*PARTITION_COLUMNS).distinct().collect()} for df in (matches, staying)]
    replace_partitions(spark, kept, lake_path)
    data_schema = T.StructType([f for f in LAKE_SCHEMA.fields if f.name not in PARTITION_COLUMNS])
    for part in days[0] - days[1]:
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(
            _partition_folder(lake_path, dict(zip(PARTITION_COLUMNS, part)))
        )
    report.write.mode("append").parquet(done)
    remove_own(spark, staged)
    return report


def row_fingerprint(columns: list[str]) -> list:
    """Columns that identify a row's content: two 64-bit hashes over all values
    and a mask of which values are NULL (hashing skips NULLs, so the mask
    keeps rows that differ only in where their NULLs are apart)."""
    cols = [F.col(c) for c in columns]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return [
        F.xxhash64(*cols).alias("h1"),
        F.xxhash64(F.lit("second"), *reversed(cols)).alias("h2"),
        mask.alias("null_mask"),
    ]


def lake_quality_profile(lake: DataFrame) -> DataFrame:
    """Per day: rows, repeated rows, missing and empty users and campaigns, and
    unknown event kinds.

    Repeats are found exactly without shuffling whole rows: rows are grouped
    by a fingerprint (two hashes and the NULL mask), which only equal rows are
    guaranteed to share.  A fingerprint held by one row is a unique row; only
    rows whose fingerprint occurs more than once (the repeats, plus any hash
    collision) are compared on all columns.
    """
    rows = with_date(lake.select(*LAKE_COLUMNS))
    fp = ["h1", "h2", "null_mask"]
    cov = F.col("cov")
    flags = {
        "null_guid": F.col("guid").isNull(),
        "empty_guid": F.col("guid") == "",
        "null_campaign": F.col("campaign").isNull(),
        "empty_campaign": F.col("campaign") == "",
        "unknown_cov": cov.isNull() | ~cov.isin(0, 1),
    }
    marked = rows.select(
        "*", *row_fingerprint(LAKE_COLUMNS),
        *[F.coalesce(c, F.lit(False)).cast("long").alias(n) for n, c in flags.items()],
    )
    groups = marked.groupBy("date", *fp).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in flags]
    )
    per_day = groups.groupBy("date").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("in_shared"),
        *[F.sum(n).alias(n) for n in flags],
    )
    shared = groups.where(F.col("n") > 1).select("date", *fp).alias("s")
    m = marked.alias("m")
    same = F.col("m.date").eqNullSafe(F.col("s.date"))
    for c in fp:
        same = same & (F.col(f"m.{c}") == F.col(f"s.{c}"))
    candidates = m.join(shared, same, "left_semi").select("date", *LAKE_COLUMNS)
    distinct_shared = candidates.distinct().groupBy("date").agg(F.count(F.lit(1)).alias("distinct_shared"))
    p, d = per_day.alias("p"), distinct_shared.alias("d")
    joined = p.join(d, F.col("p.date").eqNullSafe(F.col("d.date")), "left")
    return joined.select(
        F.col("p.date").alias("date"),
        F.col("rows").cast("long"),
        (F.col("in_shared") - F.coalesce(F.col("distinct_shared"), F.lit(0))).cast("long").alias("repeated_rows"),
        *[F.col(n).cast("long").alias(n) for n in flags],
    )


def run_lake_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, rows, repeated rows, missing users and campaigns, unknown event kinds."""
    return lake_quality_profile(read_lake(spark, lake_paths(data_dir)))


def stratified_sample(
    rows: DataFrame,
    stratum: str,
    fraction: float = 0.01,
    fractions: dict[str, float] | None = None,
    seed: int = 17,
    row_id: str | None = None,
) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` maps stratum values to their own probability; other strata
    (NULL included) use ``fraction``.  With ``row_id``, a column that tells all
    rows apart, the same rows and seed always give the same sample; without it
    the sample also depends on how Spark splits the input.
    """
    p = F.lit(fraction)
    if fractions:
        lookup = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(v))])
        p = F.coalesce(lookup[F.col(stratum)], p)
    if row_id is None:
        return rows.where(F.rand(seed) < p)
    steps = 1 << 53
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(row_id)), F.lit(steps)) / steps < p)


def run_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent sample drawn independently within each campaign."""
    lake = read_lake(spark, lake_paths(data_dir), row_id=True)
    return stratified_sample(lake, "campaign", 0.01, row_id="row_id").select(*LAKE_COLUMNS)


def export_report(report: DataFrame, keys: list[str], out_dir: str) -> DataFrame:
    """Write a report as ';'-separated files (replacing earlier output) and as
    ','-separated files appended in date folders; return the first read back."""
    ordered = R.report_order(report, keys)
    write_report_csv(ordered, f"{out_dir}/semicolon", sep=";", mode="overwrite")
    write_report_csv(ordered, f"{out_dir}/by_date", sep=",", mode="append", partition_by=["date"])
    return read_report_csv(report.sparkSession, f"{out_dir}/semicolon", report.schema, sep=";")


def run_report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export campaign engagement as delimited text and read it back."""
    report = R.campaign_engagement(report_input(read_lake(spark, lake_paths(data_dir))))
    return export_report(report, R.CAMPAIGN_KEYS, scratch_dir(spark, "report_export"))


# Per-user profile table: one row per guid.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("guid", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("events", T.LongType()),
        T.StructField("active_days", T.LongType()),
        T.StructField("days", T.ArrayType(T.DateType())),
    ]
)
PROFILE_COLUMNS = ["guid", "first_date", "last_date", "events", "active_days"]


def _profile_delta(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("guid").isNotNull() & (F.col("guid") != ""))
    return rows.groupBy("guid").agg(
        F.count(F.lit(1)).alias("events"),
        F.array_sort(F.collect_set("date")).alias("days"),
    )


def merge_profiles(spark: SparkSession, events: DataFrame, profile_path: str, attempt: str | None = None) -> str:
    """Upsert per-user profiles with new events; returns the new version's path.

    Profiles keep their sorted set of active days, so a day seen in both the
    old profile and the new events counts once.  Each merge writes a new
    version folder, whose name ends in ``attempt`` (unique by default); readers
    use the latest complete one.
    """
    delta = _profile_delta(events)
    current = latest_profile_version(spark, profile_path)
    if current is None:
        merged = delta.select("guid", "events", "days")
        version = 1
    else:
        old = spark.read.schema(PROFILE_SCHEMA).parquet(current[1])
        j = old.alias("o").join(delta.alias("d"), "guid", "full")
        merged = j.select(
            "guid",
            (F.coalesce(F.col("o.events"), F.lit(0)) + F.coalesce(F.col("d.events"), F.lit(0))).alias("events"),
            F.array_sort(
                F.array_union(
                    F.coalesce(F.col("o.days"), F.array().cast("array<date>")),
                    F.coalesce(F.col("d.days"), F.array().cast("array<date>")),
                )
            ).alias("days"),
        )
        version = current[0] + 1
    out = merged.select(
        "guid",
        F.array_min("days").alias("first_date"),
        F.array_max("days").alias("last_date"),
        F.col("events").cast("long").alias("events"),
        F.size(F.filter("days", lambda d: d.isNotNull())).cast("long").alias("active_days"),
        F.filter("days", lambda d: d.isNotNull()).alias("days"),
    )
    path = f"{profile_path}/version={version:08d}-{attempt or uuid.uuid4().hex}"
    out.write.parquet(path)
    return path


def latest_profile_version(spark: SparkSession, profile_path: str) -> tuple[int, str] | None:
    versions = complete_folders(spark, profile_path).items()
    return max(((int(name.split("=")[1].split("-")[0]), path) for name, path in versions), default=None)


def merge_messages_into_profiles(
    spark: SparkSession, records: DataFrame, profile_path: str, ledger_path: str
) -> str | None:
    """Merge parsed records not merged before into the profiles.

    The ledger keeps the ids of merged records, so merging the same records
    again changes nothing.  Each merge writes its ids first, in a folder of its
    own that only counts once the profile version of the same attempt is
    complete: a merge that stops halfway leaves both as they were.
    """
    fresh = distinct_records(records)
    merged = {name.rsplit("-", 1)[-1] for name in complete_folders(spark, profile_path)}
    seen = [path for attempt, path in complete_folders(spark, ledger_path).items() if attempt in merged]
    if seen:
        fresh = fresh.join(spark.read.parquet(*seen), MESSAGE_ID, "left_anti")
    staged = scratch_dir(spark, "profile_input")
    fresh.write.parquet(staged)
    batch = spark.read.parquet(staged)
    path = None
    if not batch.isEmpty():
        parsed = with_date(parse_records(batch, "UTC"))
        attempt = uuid.uuid4().hex
        batch.select(*MESSAGE_ID).write.parquet(f"{ledger_path}/{attempt}")
        path = merge_profiles(spark, parsed, profile_path, attempt)
    remove_own(spark, staged)
    return path


def read_profiles(spark: SparkSession, profile_path: str) -> DataFrame:
    current = latest_profile_version(spark, profile_path)
    if current is None:
        return spark.createDataFrame([], PROFILE_SCHEMA).select(*PROFILE_COLUMNS)
    return spark.read.schema(PROFILE_SCHEMA).parquet(current[1]).select(*PROFILE_COLUMNS)


def run_user_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles from the lake, then from the archived records (merged twice to
    show the second merge is a no-op)."""
    base = scratch_dir(spark, "profiles")
    profiles, ledger = f"{base}/profiles", f"{base}/merged_records"
    merge_profiles(spark, with_date(read_lake(spark, lake_paths(data_dir))), profiles)
    records = read_messages(spark, data_dir)
    merge_messages_into_profiles(spark, records, profiles, ledger)
    merge_messages_into_profiles(spark, records, profiles, ledger)
    return read_profiles(spark, profiles)


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, ERASURE_TABLE))


# Reference SQL (DuckDB dialect) for the read-only jobs above.
_LAKE_UNION_SQL = """
WITH lake AS (
  SELECT * FROM ad_lake UNION ALL BY NAME SELECT * FROM ad_lake_legacy
)
"""

LAKE_MERGE_SCHEMA_SQL = _LAKE_UNION_SQL + "SELECT " + ", ".join(LAKE_COLUMNS) + " FROM lake"

LAKE_QUALITY_PROFILE_SQL = _LAKE_UNION_SQL + """
, g AS (SELECT *, count(*) AS n FROM lake GROUP BY ALL)
, d AS (
  SELECT *, CASE WHEN year BETWEEN 1 AND 9999
    THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS date
  FROM g
)
SELECT date, sum(n) AS rows, sum(n - 1) AS repeated_rows,
  coalesce(sum(n) FILTER (WHERE guid IS NULL), 0) AS null_guid,
  coalesce(sum(n) FILTER (WHERE guid = ''), 0) AS empty_guid,
  coalesce(sum(n) FILTER (WHERE campaign IS NULL), 0) AS null_campaign,
  coalesce(sum(n) FILTER (WHERE campaign = ''), 0) AS empty_campaign,
  coalesce(sum(n) FILTER (WHERE cov IS NULL OR cov NOT IN (0, 1)), 0) AS unknown_cov
FROM d GROUP BY date
"""

REPORT_CSV_EXPORT_SQL = _LAKE_UNION_SQL + """
, ev AS (
  SELECT *, CASE WHEN year BETWEEN 1 AND 9999
    THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS date
  FROM lake
)
SELECT date, campaign,
  count(*) FILTER (WHERE cov = 0 AND date IS NOT NULL AND campaign IS NOT NULL) AS views,
  count(*) - count(*) FILTER (WHERE cov = 0 AND date IS NOT NULL AND campaign IS NOT NULL) AS clicks
FROM ev GROUP BY date, campaign
"""

LAKE_REDATE_SQL = _LAKE_UNION_SQL + """
, t AS (
  SELECT * REPLACE (CASE WHEN time_log NOT BETWEEN -62135596800 AND 253402300799
      AND time_log BETWEEN -62135596800000 AND 253402300799999
    THEN floor(time_log / 1000)::BIGINT ELSE time_log END AS time_log) FROM lake
), d AS (
  SELECT *, CASE WHEN time_log + 25200 BETWEEN -62135596800 AND 253402300799
    THEN make_timestamp((time_log + 25200) * 1000000) END AS local_time FROM t
)
SELECT """ + ", ".join(LAKE_COLUMNS[:-3]) + """,
  CASE WHEN time_log IS NULL THEN year ELSE year(local_time) END::INT AS year,
  CASE WHEN time_log IS NULL THEN month ELSE month(local_time) END::INT AS month,
  CASE WHEN time_log IS NULL THEN day ELSE day(local_time) END::INT AS day
FROM d
"""
