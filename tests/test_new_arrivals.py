"""Jobs that combine stored events with new ones, or store summaries by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickwise.operators import approx as AP
from clickwise.operators import reports as R
from clickwise.operators.parse import parse_records
from clickwise.plans.daily_reports import run_report_restatement
from clickwise.plans.insights import run_monthly_reach_from_daily
from clickwise.plans.maintenance import redate_lake, run_lake_redate
from clickwise.session import scratch_dir
from clickwise.sources.lake import lake_events, report_input, with_date
from clickwise.sources.messages import distinct_records, read_messages
from clickwise.streaming.ingest_reports import run_ingest_and_report
from tests.helpers import assert_same_rows

EVENT = "date date, campaign string, guid string, cov bigint"
DAY, NEXT_DAY, UNPUBLISHED = dt.date(2026, 11, 1), dt.date(2026, 11, 2), dt.date(2026, 11, 3)


def _arrived(spark, data_dir):
    return with_date(parse_records(distinct_records(read_messages(spark, data_dir)), "UTC"))


def test_restatement_lists_changed_groups(spark):
    published = spark.createDataFrame(
        [(DAY, "a", "u1", 0), (DAY, "a", "u1", 1), (DAY, "b", "u1", 0), (NEXT_DAY, "a", "u1", 0), (None, "a", "u1", 0)], EVENT)
    arrived = spark.createDataFrame(
        [(DAY, "a", "u1", 0), (DAY, "a", "u2", None), (DAY, None, None, 0), (None, "a", "u2", 0), (UNPUBLISHED, "a", "u1", 0)], EVENT)
    assert_same_rows(R.restatement(published, arrived).collect(), [
        (DAY, "a", 1, 2, 1, 2, 1, 2), (DAY, None, 0, 0, 0, 1, 0, 0), (None, "a", 0, 0, 1, 2, 1, 2),
    ])


def test_restatement_equals_reports_before_and_after(spark, sf_medium):
    published, arrived = report_input(lake_events(spark, sf_medium)), report_input(_arrived(spark, sf_medium))

    def figures(events):
        views = {(r.date, r.campaign): (r.views, r.clicks) for r in R.campaign_engagement(events).collect()}
        return {(r.date, r.campaign): (*views[r.date, r.campaign], r.users) for r in R.campaign_reach(events).collect()}

    old, new = figures(published), figures(published.unionByName(arrived))
    days = {day for day, _ in old}
    expected = []
    for day, campaign in {(r.date, r.campaign) for r in arrived.select("date", "campaign").distinct().collect()}:
        if day in days:
            before, after = old.get((day, campaign), (0, 0, 0)), new[day, campaign]
            expected.append((day, campaign, *[x for pair in zip(before, after) for x in pair]))
    assert expected
    assert_same_rows(run_report_restatement(spark, sf_medium).collect(), expected)


def test_monthly_reach_is_near_the_exact_count(spark, sf_medium):
    events = lake_events(spark, sf_medium).where("date IS NOT NULL")
    exact = events.groupBy(F.trunc("date", "month").alias("month"), "campaign").agg(F.count_distinct("guid").alias("n"))
    expected = {(r.month, r.campaign): r.n for r in exact.collect()}
    got = {(r.month, r.campaign): r.users for r in run_monthly_reach_from_daily(spark, sf_medium).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - n) <= 0.15 * n for k, n in expected.items())


def test_storing_a_day_again_replaces_only_that_day(spark):
    path = scratch_dir(spark, "sketches")
    stored = spark.read.schema("campaign string, sketch binary, date date")
    AP.store_daily_sketches(spark.createDataFrame([(DAY, "a", "u1", 0), (DAY, "a", "u2", 0), (NEXT_DAY, "a", "u1", 0)], EVENT), path)
    assert [round(r.users) for r in AP.monthly_reach(stored.parquet(path)).collect()] == [2]
    AP.store_daily_sketches(spark.createDataFrame([(DAY, "a", "u3", 0), (DAY, "b", None, 0)], EVENT), path)
    assert {(r.campaign, round(r.users)) for r in AP.monthly_reach(stored.parquet(path)).collect()} == {("a", 2), ("b", 0)}


def test_redating_twice_changes_nothing(spark, sf_small):
    once = run_lake_redate(spark, sf_small)
    again = redate_lake(spark, once, scratch_dir(spark, "redated_again"))
    assert_same_rows(again.collect(), once.collect())


def test_reports_follow_the_ingest(spark, sf_medium):
    expected = R.stack_reports(R.daily_reports(report_input(_arrived(spark, sf_medium))))
    assert_same_rows(run_ingest_and_report(spark, sf_medium).collect(), expected.collect())
