"""Audience combinations from sketches against exact sets."""

from __future__ import annotations

from clickwise.operators.audience_sets import audience_size, audience_sketches
from clickwise.plans.insights import run_audience_set_reach
from clickwise.sources.lake import lake_events


def test_combinations_within_a_tenth(spark, sf_medium):
    events = lake_events(spark, sf_medium)
    users, counts = {}, {}
    for r in events.where("campaign IS NOT NULL AND guid != ''").select("campaign", "guid").collect():
        users.setdefault(r.campaign, set()).add(r.guid)
        counts[r.campaign] = counts.get(r.campaign, 0) + 1
    base = min(counts, key=lambda c: (-counts[c], c))
    found = {r.campaign: r for r in run_audience_set_reach(spark, sf_medium).collect()}
    assert set(found) == set(users) - {base}
    for name, r in found.items():
        a, b = users[base], users[name]
        for value, exact in ((r.both, a & b), (r.only_base, a - b), (r.only_campaign, b - a), (r.either, a | b)):
            assert r.base == base and abs(value - len(exact)) <= 0.1 * len(a | b)
    a, b, c = sorted(counts, key=counts.get)[-3:]
    sketches = audience_sketches(events).cache()
    size = audience_size(sketches, [a, b, c], lambda x, y, z: (x | y) - z)
    assert abs(size - len((users[a] | users[b]) - users[c])) <= 0.1 * len(users[a] | users[b] | users[c])
    assert audience_size(sketches, [a, "nowhere"], lambda x, y: x & y) == 0
    assert abs(audience_size(sketches, [a, "nowhere"], lambda x, y: x | y) - len(users[a])) <= 0.1 * len(users[a])
    assert audience_size(sketches.limit(0), [a], lambda x: x) == 0


def test_no_events(spark, sf_small):
    assert audience_sketches(lake_events(spark, sf_small).limit(0)).count() == 0
