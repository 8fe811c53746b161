"""Lake maintenance jobs keep their laws on lakes the tests build."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickwise.operators import reports as R
from clickwise.plans import maintenance as M
from clickwise.schema import LAKE_COLUMNS, PARTITION_COLUMNS
from clickwise.sources.lake import lake_paths, read_lake
from tests.helpers import assert_same_rows


def _lake_copy(spark, data_dir, include_legacy=True):
    path = tempfile.mkdtemp(prefix="lake-") + "/lake"
    read_lake(spark, lake_paths(data_dir, include_legacy)).write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    return path


def test_merge_schema_keeps_every_row(spark, sf_small):
    merged = M.run_lake_merge_schema(spark, sf_small)
    assert merged.columns == LAKE_COLUMNS
    n_lake = spark.read.parquet(f"{sf_small}/ad_lake.parquet").count()
    n_legacy = spark.read.parquet(f"{sf_small}/ad_lake_legacy.parquet").count()
    assert merged.count() == n_lake + n_legacy
    assert merged.where(F.col("time_log").isNull()).count() >= n_legacy


def test_dedup_removes_only_repeats(spark, sf_small):
    before = read_lake(spark, lake_paths(sf_small)).collect()
    path = _lake_copy(spark, sf_small)
    M.dedup_lake(spark, path)
    after = M.read_lake_folder(spark, path).collect()
    assert_same_rows(after, set(tuple(r) for r in before), "dedup")


def test_compaction_one_file_per_partition(spark, sf_small):
    before = read_lake(spark, lake_paths(sf_small, False)).collect()
    path = _lake_copy(spark, sf_small, include_legacy=False)
    M.compact_lake(spark, path)
    after = M.read_lake_folder(spark, path).collect()
    assert_same_rows(after, before, "compaction")
    folders = {}
    for f in glob.glob(f"{path}/year=*/month=*/day=*/*.parquet"):
        folders.setdefault(os.path.dirname(f), []).append(f)
    assert folders and all(len(v) == 1 for v in folders.values())


def test_erasure_removes_exactly_matched_rows(spark, sf_medium):
    before = read_lake(spark, lake_paths(sf_medium)).collect()
    path = _lake_copy(spark, sf_medium)
    requests = M.read_erasure_requests(spark, sf_medium)
    report = M.erase_users(spark, path, requests, tempfile.mkdtemp(prefix="erasure-") + "/log").collect()
    ids = {r.matched_id for r in report if r.matched_id}
    gi = LAKE_COLUMNS.index("guid")
    keep = [r for r in before if not (r[gi] is not None and r[gi].lower() in ids)]
    after = M.read_lake_folder(spark, path).collect()
    assert_same_rows(after, keep, "erasure")
    for r in report:
        n = sum(1 for x in before if r.matched_id and x[gi] is not None and x[gi].lower() == r.matched_id)
        assert r.rows_deleted == n


def test_profile_merge_is_idempotent_and_order_free(spark, sf_small):
    merged = {r.guid: tuple(r) for r in M.run_user_profile_merge(spark, sf_small).collect()}
    from clickwise.operators.parse import parse_records
    from clickwise.sources.lake import with_date
    from clickwise.sources.messages import distinct_records, read_messages

    lake = with_date(read_lake(spark, lake_paths(sf_small)))
    msgs = with_date(parse_records(distinct_records(read_messages(spark, sf_small)), "UTC"))
    allrows = lake.select("guid", "date").unionByName(msgs.select("guid", "date"))
    allrows = allrows.where(F.col("guid").isNotNull() & (F.col("guid") != ""))
    expected = allrows.groupBy("guid").agg(
        F.min("date"), F.max("date"), F.count(F.lit(1)), F.count_distinct("date")
    ).collect()
    assert merged == {r[0]: tuple(r) for r in expected}


class Stopped(Exception):
    """Stands for a job that dies at a chosen point."""


def _stop(*args, **kwargs):
    raise Stopped


def test_profile_merge_stopped_halfway_counts_records_once(spark, sf_small, tmp_path, monkeypatch):
    from clickwise.sources.messages import read_messages

    records = read_messages(spark, sf_small)
    whole, cut = str(tmp_path / "whole"), str(tmp_path / "cut")
    M.merge_messages_into_profiles(spark, records, whole, f"{whole}-ledger")
    with monkeypatch.context() as patch:
        patch.setattr(M, "merge_profiles", _stop)
        with pytest.raises(Stopped):
            M.merge_messages_into_profiles(spark, records, cut, f"{cut}-ledger")
    with monkeypatch.context() as patch:
        patch.setattr(M, "remove_own", _stop)
        with pytest.raises(Stopped):
            M.merge_messages_into_profiles(spark, records, cut, f"{cut}-ledger")
    assert M.merge_messages_into_profiles(spark, records, cut, f"{cut}-ledger") is None
    assert_same_rows(M.read_profiles(spark, cut).collect(), M.read_profiles(spark, whole).collect(), "profiles")


def test_erasure_stopped_after_the_rewrite_keeps_its_counts(spark, sf_medium, tmp_path, monkeypatch):
    requests = M.read_erasure_requests(spark, sf_medium)
    log, other = str(tmp_path / "log"), str(tmp_path / "other")
    expected = M.erase_users(spark, _lake_copy(spark, sf_medium), requests, other).collect()
    assert sum(r.rows_deleted for r in expected) > 0
    path, replace = _lake_copy(spark, sf_medium), M.replace_partitions

    def replace_and_stop(*args):
        replace(*args)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(M, "replace_partitions", replace_and_stop)
        with pytest.raises(Stopped):
            M.erase_users(spark, path, requests, log)
    assert_same_rows(M.erase_users(spark, path, requests, log).collect(), expected, "rerun")
    # Carried out before: nothing is left to delete.
    assert {r.rows_deleted for r in M.erase_users(spark, path, requests, log).collect()} == {0}


def test_sample_does_not_depend_on_file_splits(spark, sf_medium):
    setting = "spark.sql.files.maxPartitionBytes"
    before, first = spark.conf.get(setting), M.run_stratified_sample(spark, sf_medium).collect()
    spark.conf.set(setting, "65536")
    try:
        assert_same_rows(M.run_stratified_sample(spark, sf_medium).collect(), first, "sample")
    finally:
        spark.conf.set(setting, before)


def test_quality_profile_counts_repeats(spark, sf_small):
    rows = M.run_lake_quality_profile(spark, sf_small).collect()
    lake = read_lake(spark, lake_paths(sf_small))
    assert sum(r.rows for r in rows) == lake.count()
    assert sum(r.repeated_rows for r in rows) == lake.count() - lake.distinct().count()


def test_sample_bounds_and_repeatability(spark, sf_medium):
    lake = read_lake(spark, lake_paths(sf_medium))
    sizes = {r.campaign: r["count"] for r in lake.groupBy("campaign").count().collect()}
    a = M.run_stratified_sample(spark, sf_medium).collect()
    b = M.run_stratified_sample(spark, sf_medium).collect()
    assert_same_rows(a, b, "same seed")
    kept = {}
    for r in a:
        kept[r.campaign] = kept.get(r.campaign, 0) + 1
    for c, n in sizes.items():
        k = kept.get(c, 0)
        assert abs(k - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up campaign ids that delimited text tends to damage.
    rows = [
        (dt.date(2026, 1, 1), "", 1, 0), (dt.date(2026, 1, 1), None, 0, 2),
        (dt.date(2026, 1, 2), " padded ", 3, 1), (dt.date(2026, 1, 2), "a;b,c", 1, 1),
        (dt.date(2026, 1, 3), 'q"uote', 2, 0), (None, "\\N-ish", 1, 1), (None, "line\nbreak", 0, 1),
    ]
    report = spark.createDataFrame(rows, "date date, campaign string, views bigint, clicks bigint")
    back = M.export_report(report, R.CAMPAIGN_KEYS, tempfile.mkdtemp(prefix="export-")).collect()
    assert_same_rows(back, rows, "csv")


def test_csv_export_of_the_lake_report(spark, sf_small):
    from clickwise.sources.lake import report_input

    back = M.run_report_csv_export(spark, sf_small).collect()
    direct = R.campaign_engagement(report_input(read_lake(spark, lake_paths(sf_small)))).collect()
    assert_same_rows(back, direct, "export")


@pytest.mark.parametrize("tz", ["UTC", "Asia/Ho_Chi_Minh", "America/New_York"])
def test_hourly_profile_counts_every_timed_row(spark, sf_small, tz):
    from clickwise.plans.audience import run_hourly_traffic_profile

    rows = run_hourly_traffic_profile(spark, sf_small, tz).collect()
    timed = spark.read.parquet(f"{sf_small}/ad_lake.parquet").where(
        F.col("time_log").between(-62135596800, 253402300799)
    ).count()
    assert sum(r.events for r in rows) == timed
    assert all(0 <= r.hour <= 23 for r in rows)


def test_quality_profile_tells_null_positions_apart(spark):
    from clickwise.schema import LAKE_SCHEMA

    base = {c: None for c in LAKE_COLUMNS}
    base.update(year=2026, month=1, day=2, cov=0)
    # Made-up rows: the same text in different columns, NULL elsewhere, plus one exact repeat.
    a = dict(base, guid=None, campaign="x")
    b = dict(base, guid="x", campaign=None)
    rows = [tuple(r[c] for c in LAKE_COLUMNS) for r in (a, b, b)]
    lake = spark.createDataFrame(rows, LAKE_SCHEMA)
    out = M.lake_quality_profile(lake).collect()
    assert [(r.rows, r.repeated_rows, r.null_guid, r.null_campaign) for r in out] == [(3, 1, 1, 2)]


def test_second_dedup_and_compaction_touch_nothing(spark, sf_small):
    path = _lake_copy(spark, sf_small)
    M.dedup_lake(spark, path)
    M.compact_lake(spark, path)
    before = sorted(glob.glob(f"{path}/year=*/month=*/day=*/*.parquet"))
    M.dedup_lake(spark, path)
    M.compact_lake(spark, path)
    assert sorted(glob.glob(f"{path}/year=*/month=*/day=*/*.parquet")) == before


def test_erasure_empties_a_partition_of_only_erased_rows(spark, tmp_path):
    from clickwise.schema import LAKE_SCHEMA

    base = {c: None for c in LAKE_COLUMNS}
    # Made-up lake: day 1 holds only the erased user, day 2 holds both users.
    rows = [
        dict(base, guid="GONE", campaign="a", year=2026, month=1, day=1),
        dict(base, guid="gone", campaign="b", year=2026, month=1, day=2),
        dict(base, guid="stays", campaign="c", year=2026, month=1, day=2),
    ]
    lake = str(tmp_path / "lake")
    spark.createDataFrame([tuple(r[c] for c in LAKE_COLUMNS) for r in rows], LAKE_SCHEMA).write.partitionBy(
        *PARTITION_COLUMNS
    ).parquet(lake)
    # Made-up request with surrounding white space.
    requests = spark.createDataFrame([(1, " Gone\t")], "request_id long, guid string")
    report = M.erase_users(spark, lake, requests, str(tmp_path / "log")).collect()
    assert [(r.matched_id, r.rows_deleted) for r in report] == [("gone", 2)]
    left = M.read_lake_folder(spark, lake).collect()
    assert [(r.guid, r.day) for r in left] == [("stays", 2)]


def test_erasure_reads_each_lake_row_twice(spark, tmp_path, monkeypatch):
    """Once to count the rows of each user and day, once to rewrite the days."""
    from clickwise.schema import LAKE_SCHEMA

    # Made-up lake: users in other letter case, missing and blank ones, repeated rows, and a day without a date.
    users = [("GONE", 1), ("gone", 1), (None, 2), ("", 2), ("Gone", 2), ("Gone", 2), ("stays", 3), ("gone", None), (None, None)]
    base = {c: None for c in LAKE_COLUMNS} | {"year": 2026, "month": 1}
    lake, read, seen = str(tmp_path / "lake"), M.read_lake_folder, spark.sparkContext.accumulator(0)
    spark.createDataFrame([tuple((base | {"guid": g, "day": d})[c] for c in LAKE_COLUMNS) for g, d in users], LAKE_SCHEMA).write.partitionBy(
        *PARTITION_COLUMNS
    ).parquet(lake)

    @F.udf("boolean")
    def count(_):
        seen.add(1)
        return True

    monkeypatch.setattr(M, "read_lake_folder", lambda *args: read(*args).where(count("guid")))
    requests = spark.createDataFrame([(1, " Gone\t"), (2, "gone"), (3, " "), (4, "nobody")], "request_id long, guid string")
    report = M.erase_users(spark, lake, requests, str(tmp_path / "log")).collect()
    assert sorted((r.request_id, r.rows_deleted) for r in report) == [(1, 5), (2, 5), (3, 0), (4, 0)]
    left = [(r.guid, r.day) for r in read(spark, lake).collect()]
    assert sorted(left, key=str) == sorted([(None, 2), ("", 2), ("stays", 3), (None, None)], key=str)
    # Day 3 holds no match and is left alone.
    assert seen.value == len(users) + len(users) - 1


def test_batch_report_files_are_sorted_semicolon_csv(spark, sf_small, tmp_path):
    from clickwise.plans.daily_reports import run_batch_reports

    out = str(tmp_path / "reports")
    run_batch_reports(spark, sf_small, output_dir=out, preview_rows=0).count()
    parts = sorted(glob.glob(f"{out}/campaign_engagement/part-*.csv"))
    lines = []
    for p in parts:
        with open(p, encoding="utf-8") as fh:
            body = fh.read().splitlines()
        assert body[0] == "date;campaign;views;clicks"
        lines += body[1:]
    dates = [line.split(";", 1)[0] for line in lines]
    known = [d for d in dates if d != "\\N"]
    assert known == sorted(known, reverse=True)
    assert dates[len(known):] == ["\\N"] * (len(dates) - len(known))


def test_export_appends_comma_files_in_date_folders(spark, tmp_path):
    # Made-up report rows, one of them without a date.
    rows = [(dt.date(2026, 1, 1), "a,b", 1, 0), (None, "", 0, 1)]
    report = spark.createDataFrame(rows, "date date, campaign string, views bigint, clicks bigint")
    out = str(tmp_path / "export")
    M.export_report(report, R.CAMPAIGN_KEYS, out)
    M.export_report(report, R.CAMPAIGN_KEYS, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{out}/by_date/date=*"))
    assert folders == ["date=2026-01-01", "date=__HIVE_DEFAULT_PARTITION__"]
    texts = []
    for p in glob.glob(f"{out}/by_date/date=2026-01-01/*.csv"):
        with open(p, encoding="utf-8") as fh:
            texts.append(fh.read().splitlines())
    assert len(texts) == 2 and all(t == ["campaign,views,clicks", '"a,b",1,0'] for t in texts)
