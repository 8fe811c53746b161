"""Approximate, graph and learned views checked against exact or brute-force
computations and their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickwise.operators import reports as R
from clickwise.operators.parse import parse_records
from clickwise.plans import insights, records
from clickwise.sources.lake import lake_events, report_input
from clickwise.sources.messages import distinct_records, read_messages


@pytest.fixture(scope="module")
def exact_reach(spark, sf_medium):
    return {(r.date, r.campaign): r.users for r in R.campaign_reach(report_input(lake_events(spark, sf_medium))).collect()}


def test_approx_campaign_reach_within_15_percent(spark, sf_medium, exact_reach):
    got = {(r.date, r.campaign): r.users for r in insights.run_approx_campaign_reach(spark, sf_medium).collect()}
    assert got.keys() == exact_reach.keys()
    for k, v in exact_reach.items():
        assert abs(got[k] - v) <= 0.15 * v, k


def test_approx_daily_users(spark, sf_medium):
    lake = lake_events(spark, sf_medium)
    exact = {("day", r.date): r.users for r in lake.groupBy("date").agg(F.count_distinct("guid").alias("users")).collect()}
    exact[("all", None)] = lake.agg(F.count_distinct("guid")).first()[0]
    got = {(r.scope, r.date): r.users for r in insights.run_approx_daily_users(spark, sf_medium).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.15 * v, k


def _rank_ok(values, q, answer):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_activity_quantiles_rank_error(spark, sf_medium):
    lake = lake_events(spark, sf_medium).where(F.col("guid").isNotNull())
    per_user = defaultdict(list)
    for r in lake.groupBy("date", "guid").count().collect():
        per_user[r.date].append(r["count"])
    for r in insights.run_approx_user_activity_quantiles(spark, sf_medium).collect():
        vals = per_user[r.date]
        assert r.users == len(vals)
        for q, a in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, a), (r.date, q)


def test_lag_quantiles_rank_error(spark, sf_medium):
    parsed = parse_records(distinct_records(read_messages(spark, sf_medium)), "UTC", ["broker_time"])
    arrival = F.unix_timestamp("broker_time")
    delays = defaultdict(list)
    for hour, delay in parsed.where("year IS NOT NULL").select(F.floor(arrival / 3600), arrival - F.col("time_log")).collect():
        delays[hour].append(delay)
    out = records.run_event_lag_quantiles(spark, sf_medium).select("*", F.unix_timestamp("hour_start").alias("s")).collect()
    assert {r.s // 3600 for r in out} == delays.keys()
    for r in out:
        values = delays[r.s // 3600]
        assert r.events == len(values)
        for q, answer in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, q, answer), (r.hour_start, q)


def test_heavy_users_cover_threshold(spark, sf_medium):
    lake = lake_events(spark, sf_medium)
    counts = lake.groupBy("date", "guid").count().collect()
    totals = defaultdict(int)
    for r in counts:
        totals[r.date] += r["count"]
    must = {(r.date, r.guid) for r in counts if r.guid is not None and r["count"] >= 0.01 * totals[r.date]}
    may = {(r.date, r.guid) for r in counts if r.guid is not None and r["count"] >= 0.008 * totals[r.date]}
    got = {(r.date, r.guid) for r in insights.run_approx_heavy_users(spark, sf_medium).collect()}
    assert must <= got <= may


def test_identity_components_match_union_find(spark, sf_medium):
    lake = lake_events(spark, sf_medium).select("guid", "ip").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = defaultdict(list)
    for r in lake:
        if r.guid:
            parent.setdefault(r.guid, r.guid)
            if r.ip:
                by_ip[r.ip].append(r.guid)
    for guids in by_ip.values():
        for g in guids[1:]:
            a, b = find(guids[0]), find(g)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for g in parent:
        members[find(g)].append(g)
    expected = set()
    for ms in members.values():
        for g in ms:
            expected.add((g, min(ms), len(ms)))
    got = {tuple(r) for r in insights.run_identity_graph_components(spark, sf_medium).collect()}
    assert got == expected


def test_attribution_across_slices(spark):
    import datetime as dt

    from clickwise.operators.attribution import click_view_attribution

    base = 1796000400  # 2026-11-30 01:00:00 UTC
    # Made-up events of one user and campaign, as (time, cov): a click before
    # any view, a view, a click 23 hours later (another slice and day), one 25
    # hours later (too late), and a view and click in the same second.
    events = [(base - 100, 1), (base, 0), (base + 23 * 3600, 1), (base + 25 * 3600, 1),
              (base + 30 * 3600, 0), (base + 30 * 3600, 1)]
    df = spark.createDataFrame(
        [("u1", "c1", t, cov) for t, cov in events], "guid string, campaign string, time_log long, cov long"
    )
    out = {r.date: (r.clicks, r.attributed_clicks, r.mean_seconds) for r in click_view_attribution(df).collect()}
    assert out == {
        dt.date(2026, 11, 30): (1, 0, None),
        dt.date(2026, 12, 1): (3, 2, 23 * 3600 / 2),
    }
