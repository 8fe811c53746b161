"""Audience and breakdown measures on a few rows small enough to count by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clickwise.operators import audience as A
from clickwise.operators import breakdowns as B
from tests.helpers import assert_same_rows

D1, D2, D3, D9 = (dt.date(2026, 11, day) for day in (1, 2, 3, 9))
MIDNIGHT = 1793491200  # 2026-11-01 00:00 UTC


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (D1, "a", "u1", 0), (D1, "a", "u1", 0), (D1, "a", "u1", 1), (D1, "b", "u1", 0), (D1, "a", "u2", 0),
        (D1, "b", "u2", None), (D1, None, "u2", 0), (D1, "a", None, 0), (D1, "a", "", 0),
        (D2, "b", "u1", 0), (D3, "a", "u3", 1), (D9, "a", "u2", 0), (None, "a", "u4", 0),
    ]
    return spark.createDataFrame(rows, "date date, campaign string, guid string, cov bigint")


def test_frequency(events):
    assert_same_rows(A.frequency_cap_breaches(events, 2).collect(), [(D1, "a", 1, 1, 3)])
    histogram = A.campaign_frequency_histogram(events).where("date = '2026-11-01'").collect()
    assert_same_rows(histogram, [(D1, "a", 1, 2), (D1, "a", 3, 1), (D1, "b", 1, 2), (D1, None, 1, 1)])


def test_retention_looks_at_any_campaign_and_seven_days(events):
    assert_same_rows(A.campaign_retention(events).collect(), [
        (D1, "a", 2, 1, 1), (D1, "b", 2, 1, 1), (D1, None, 1, 0, 0),
        (D2, "b", 1, 0, 0), (D3, "a", 1, 0, 0), (D9, "a", 1, 0, 0),
    ])


def test_rolling_reach_counts_a_user_once(events):
    assert_same_rows(A.rolling_reach(events, 7).collect(), [
        (D1, "a", 3), (D1, "b", 2), (D1, None, 1), (D2, "b", 2), (D3, "a", 4), (D9, "a", 2),
    ])


def test_rolling_reach_holds_no_row_for_each_day_of_the_window(events):
    """A window longer than any list of its days could be: all users so far."""
    assert_same_rows(A.rolling_reach(events, 2_000_000_000).collect(), [
        (D1, "a", 3), (D1, "b", 2), (D1, None, 1), (D2, "b", 2), (D3, "a", 4), (D9, "a", 4),
    ])


def test_overlap_counts_shared_users(events):
    assert_same_rows(A.campaign_overlap(events).collect(), [(D1, "a", "b", 2)])


def test_reach_curve_adds_only_new_users(events):
    assert_same_rows(A.campaign_reach_curve(events).where("campaign = 'a'").collect(), [
        (D1, "a", 3, 3, 6), (D3, "a", 1, 4, 7), (D9, "a", 0, 4, 8),
    ])


def test_daily_rank_needs_the_day_before(events):
    assert_same_rows(A.campaign_daily_rank(events).collect(), [
        (D1, "a", 5, 1, None), (D1, "b", 1, 2, None), (D2, "b", 1, 1, 2), (D3, "a", 0, 1, None), (D9, "a", 1, 1, None),
    ])


def test_automated_traffic_counts_an_event_once(spark):
    rows = [(D1, "1.1.1.1", "SomeBOT/1"), (D1, "1.1.1.1", "plain"), (D1, "2.2.2.2", "a spider"), (D1, "2.2.2.2", None),
            (D1, None, "plain"), (D1, "", "plain"), (D2, None, None), (None, "1.1.1.1", "bot")]
    events = spark.createDataFrame(rows, "date date, ip string, user_agent string")
    assert_same_rows(A.bot_traffic_share(events, top_n=1).collect(), [(D1, 6, 2, 2, 3, 0.5), (D2, 1, 0, 0, 0, 0.0)])


def test_pacing_compares_with_the_mean_share_of_the_hour(spark):
    # Day one: three events at 00 and one at 01; day two: one at 00 and one at 01.
    times = [0, 1, 2, 3600, 86400, 90000]
    events = spark.createDataFrame([("a", MIDNIGHT + t) for t in times] + [(None, MIDNIGHT), ("a", None)],
                                   "campaign string, time_log bigint")
    paced = B.campaign_hourly_pacing(events, band=0.25)
    assert paced.count() == 48
    assert_same_rows(paced.where("expected_events > 0").select("events", "expected_events", "delivery").collect(), [
        (3, 2.5, "even"), (1, 1.5, "under"), (1, 1.25, "even"), (1, 0.75, "over"),
    ])
    assert paced.where("expected_events = 0 AND pacing IS NULL AND delivery = 'even'").count() == 44
