"""Campaign credit, level shifts, click-rate intervals and traffic groups against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from clickwise.operators.click_rates import click_rate_intervals
from clickwise.operators.conversion import conversion_path_credit
from clickwise.operators.coordination import coordinated_traffic_groups
from clickwise.operators.level_shifts import campaign_level_shifts, stretches
from clickwise.operators.lookalike import lookalike_users
from clickwise.plans import campaigns
from clickwise.sources.lake import lake_events
from tests.helpers import assert_same_rows


def credit_by_enumeration(rows):
    """Credit from whole paths, with each campaign made a dead end in turn."""
    by_user = {}
    for guid, campaign, cov, time in rows:
        if guid and campaign is not None and cov in (0, 1) and time is not None and -62135596800 <= time <= 253402300799:
            by_user.setdefault(guid, []).append((time, cov, campaign))
    paths = []
    for events in by_user.values():
        seen = []
        for _, cov, campaign in [*sorted(events), (None, 2, None)]:
            if cov == 0:
                seen.append(campaign)
            elif seen:
                paths.append((seen, cov == 1))
                seen = []
    names = sorted({c for seen, _ in paths for c in seen})
    moves = {}
    for seen, won in paths:
        for a, b in itertools.pairwise(["start", *seen, ("won" if won else "lost",)]):
            moves.setdefault(a, []).append(b)

    def chance(without):
        value = dict.fromkeys(names, 0.0)
        index = {c: i for i, c in enumerate(names)}
        a, b = np.eye(len(names)), np.zeros(len(names))
        for c in names:
            if c != without:
                for t in moves[c]:
                    if t == ("won",):
                        b[index[c]] += 1 / len(moves[c])
                    elif t != ("lost",):
                        a[index[c], index[t]] -= 1 / len(moves[c])
        value = np.linalg.solve(a, b)
        return sum(value[index[t]] for t in moves["start"]) / len(moves["start"])

    won = sum(w for _, w in paths)
    containing = {c: sum(c in seen for seen, _ in paths) for c in names}
    if not won:
        return [(c, containing[c], None, None) for c in names]
    effect = {c: 1 - chance(c) / chance(None) for c in names}
    return [(c, containing[c], effect[c], won * effect[c] / sum(effect.values())) for c in names]


def assert_close(got, expected):
    got = sorted(tuple(r) for r in got)
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    for a, b in zip(got, expected):
        assert a[2:] == (None, None) if b[2] is None else a[2:] == pytest.approx(b[2:], abs=2e-6)


def test_credit_equals_enumeration(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["u", "v", "w", "x", "", None]), rng.choice(["1", "2", "3", "4", None]), rng.choice([0, 0, 0, 1, 2]), rng.choice([None, 10**14, *range(0, 20000, 400)])) for _ in range(500)]
    schema = "guid string, campaign string, cov bigint, time_log bigint"
    assert_close(conversion_path_credit(spark.createDataFrame(rows, schema)).collect(), credit_by_enumeration(rows))
    views = [r for r in rows if r[2] != 1]
    assert_close(conversion_path_credit(spark.createDataFrame(views, schema)).collect(), credit_by_enumeration(views))
    assert conversion_path_credit(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_credit_on_the_lake(spark, data_root, folder):
    lake = lake_events(spark, str(data_root / folder), include_legacy=False)
    rows = [tuple(r) for r in lake.select("guid", "campaign", "cov", "time_log").collect()]
    assert_close(campaigns.run_conversion_path_credit(spark, str(data_root / folder)).collect(), credit_by_enumeration(rows))


def cost(counts, bounds):
    v = sum((b - a) ** 2 for a, b in itertools.pairwise(counts)) / 2 / max(1, len(counts) - 1)
    spread = sum(sum((x - np.mean(counts[a:b])) ** 2 for x in counts[a:b]) for a, b in itertools.pairwise(bounds))
    return spread + 3 * math.log(len(counts)) * v * (len(bounds) - 1)


def test_stretches_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randint(1, 10)
        counts = [rng.choice([0, 3, 3, 9, 40]) + rng.randint(0, 1) for _ in range(n)]
        options = ([0, *inner, n] for k in range(n) for inner in itertools.combinations(range(1, n), k))
        assert cost(counts, stretches(np.array(counts, float))) == pytest.approx(min(cost(counts, o) for o in options))
    assert stretches(np.full(30, 7.0)) == [0, 30]


def test_level_shift_of_a_campaign(spark):
    day = lambda n: dt.date(2026, 3, 1) + dt.timedelta(days=n)
    # Made-up volumes; nothing at all happened on day 5.
    volumes = {"a": [5, 6, 5, 6, 5, 0, 20, 21, 20, 21, 20, 21], "b": [0, 0, 4, 4, 0, 0, 4]}
    rows = [(c, day(i)) for c, counts in volumes.items() for i, n in enumerate(counts) for _ in range(n)] + [(None, day(5)), ("a", None)]
    found = campaign_level_shifts(spark.createDataFrame(rows, "campaign string, date date")).orderBy("campaign", "start_date").collect()
    first, second = [r for r in found if r.campaign == "a"]
    assert tuple(first) == ("a", day(0), day(4), 5, 5.4, None)
    assert (second.start_date, second.end_date, second.days, second.mean_events) == (day(6), day(11), 6, 20.5)
    assert second.change == pytest.approx(20.5 / 5.4)
    other = [r for r in found if r.campaign == "b"]
    assert other[0].start_date == day(2) and other[-1].end_date == day(6) and sum(r.days for r in other) == 4


def test_intervals_cover_the_true_rate(spark):
    """Made-up users with their own click chances, some with many events."""
    rng = np.random.default_rng(5)
    rows = []
    for campaign in range(200):
        events = rng.choice([1, 2, 10], 150)
        clicks = rng.binomial(events, rng.beta(2, 6, 150))
        rows += [(str(campaign), str(user), int(i < c)) for user, (e, c) in enumerate(zip(events, clicks)) for i in range(e)]
    found = click_rate_intervals(spark.createDataFrame(rows, "campaign string, guid string, cov int")).collect()
    assert 0.9 <= np.mean([r.low <= 0.25 <= r.high for r in found]) <= 0.99
    assert all(0 <= r.low <= r.click_rate <= r.high <= 1 for r in found)


def groups_by_peeling(pairs):
    around = {}
    for guid, ip in pairs:
        if guid and ip:
            around.setdefault(("user", guid), set()).add(("address", ip))
            around.setdefault(("address", ip), set()).add(("user", guid))
    strength, k, left = {}, 0, {n: set(s) for n, s in around.items()}
    while left:
        weak = [n for n, s in left.items() if len(s) <= k]
        k += not weak
        for n in weak:
            strength[n] = k
            for other in left.pop(n):
                if other in left:
                    left[other].discard(n)
    dense, rows, done = {n for n, s in strength.items() if s > 1}, [], set()
    for node in dense:
        if node not in done:
            group, todo = {node}, [node]
            while todo:
                new = (around[todo.pop()] & dense) - group
                group |= new
                todo += new
            done |= group
            smallest = min(name for kind, name in group if kind == "user")
            rows += [(*n, strength[n], len(around[n] & dense), smallest) for n in group]
    return rows


@pytest.mark.parametrize("links", [40, 90, 200])
def test_groups_equal_peeling(spark, links):
    rng = random.Random(links)
    # The same texts serve as user ids and addresses.
    pairs = [(rng.choice(["", None, *map(str, range(40))]), rng.choice(["", None, *map(str, range(30))])) for _ in range(links)]
    got = coordinated_traffic_groups(spark.createDataFrame(pairs, "guid string, ip string")).collect()
    assert_same_rows(got, groups_by_peeling(pairs))


def test_groups_of_the_lake(spark, sf_small):
    pairs = [tuple(r) for r in lake_events(spark, sf_small).select("guid", "ip").collect()]
    assert_same_rows(campaigns.run_coordinated_traffic_groups(spark, sf_small).collect(), groups_by_peeling(pairs))


def test_no_events_give_no_rows(spark, sf_small):
    nothing = lake_events(spark, sf_small).limit(0)
    for job in (conversion_path_credit, campaign_level_shifts, click_rate_intervals, lookalike_users, coordinated_traffic_groups):
        assert job(nothing).collect() == []


def test_lookalikes_of_a_chosen_campaign(spark):
    rows = [("a", "x.vn", "1", 1), ("b", "x.vn", "2", 0), ("c", "y.vn", "2", 1), ("d", "x.vn", None, None), ("d", "y.vn", "1", 0), ("", "x.vn", "1", 1)]
    events = spark.createDataFrame(rows, "guid string, domain string, campaign string, cov int")
    assert [tuple(r) for r in lookalike_users(events, "1").collect()] == [("1", 1, "b", 1.0), ("1", 2, "d", 0.707107), ("1", 3, "c", 0.0)]
    assert lookalike_users(events, "3").collect() == []
