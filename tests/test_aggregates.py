"""Reports computed from daily aggregates, and slot inventory."""

from __future__ import annotations

import datetime as dt

from helpers import assert_same_rows

from clickwise.operators.breakdowns import zone_fill_rate
from clickwise.plans import daily_reports as D


def test_totals_from_counts_equal_direct_totals(spark, sf_small):
    rows = D.run_totals_from_counts(spark, sf_small).collect()
    assert_same_rows([(r.date, r.campaign, r.total) for r in rows if r.level == "campaign"], D.run_campaign_totals(spark, sf_small).collect())
    assert_same_rows([(r.date, r.location, r.campaign, r.total) for r in rows if r.level == "location"], D.run_location_totals(spark, sf_small).collect())


def test_sql_over_aggregates(spark, sf_small):
    assert_same_rows(D.run_sql_over_aggregates(spark, sf_small).collect(), D.run_campaign_engagement(spark, sf_small).collect())
    events = D._events(spark, sf_small)
    assert D.sql_over_aggregates(events, "SELECT sum(total) FROM {location_totals}").first()[0] == events.count()


def test_zone_fill_rate(spark):
    day = dt.date(2026, 10, 1)
    rows = [(day, 1, "a", 3600), (day, 1, "a", 3601), (day, 1, "b", 7200), (day, 1, None, None), (day, None, None, 10**15)]
    found = zone_fill_rate(spark.createDataFrame(rows, "date date, zone_id bigint, guid string, time_log bigint")).collect()
    assert_same_rows(found, [(day, 1, 4, 2, 2, 2.0, 1.5), (day, None, 1, 0, 0, None, None)])
