"""The four reports and their variants on hand-made rows, in report order."""

from __future__ import annotations

import pytest

from clickwise.operators import reports as R
from clickwise.operators.parse import parse_events
from clickwise.sources.lake import report_input, with_date
from tests import golden


@pytest.fixture(scope="module")
def events(spark):
    raw = spark.createDataFrame(golden.lines(), "line string")
    return report_input(with_date(parse_events(raw, "line", tz="UTC"))).cache()


CASES = {
    "campaign_engagement": (lambda e: R.campaign_engagement(e), R.CAMPAIGN_KEYS),
    "location_engagement": (lambda e: R.location_engagement(e), R.LOCATION_KEYS),
    "campaign_reach": (lambda e: R.campaign_reach(e), R.CAMPAIGN_KEYS),
    "numeric_campaign_reach": (lambda e: R.campaign_reach(e, numeric_campaigns=True), R.CAMPAIGN_KEYS),
    "repeat_users": (lambda e: R.repeat_users(e), ["date"]),
    "multi_campaign_users": (lambda e: R.multi_campaign_users(e), ["date"]),
}


@pytest.mark.parametrize("name", list(CASES))
def test_report_rows_in_order(events, name):
    build, keys = CASES[name]
    got = [tuple(r) for r in R.report_order(build(events), keys).collect()]
    assert got == golden.EXPECTED[name]


def test_preview_is_top_of_report_order(events):
    got = [tuple(r) for r in R.preview(R.campaign_engagement(events), R.CAMPAIGN_KEYS, 3).collect()]
    assert got == golden.EXPECTED["campaign_engagement"][:3]


def test_views_plus_clicks_is_total(events):
    rows = R.location_engagement(events).collect()
    assert all(r.views + r.clicks == r.total for r in rows)
    assert sum(r.total for r in rows) == len(golden.ROWS)


def test_views_join_agrees_with_engagement(events):
    joined = {(r.date, r.campaign): r for r in R.views_join(events, R.CAMPAIGN_KEYS).collect()}
    for r in R.campaign_engagement(events).collect():
        j = joined[(r.date, r.campaign)]
        assert j.total - (j.views or 0) == r.clicks
        assert (j.views is None) == (r.views == 0)


def test_documented_coding_counts_neither_for_other_codes(events):
    rows = R.campaign_engagement(events, view_code=1, click_code=0).collect()
    by_key = {(r.date, r.campaign): (r.views, r.clicks) for r in rows}
    assert by_key[(golden.D21, "100")] == (1, 4)
    assert by_key[(golden.D21, "99")] == (1, 1)
    assert by_key[(golden.D21, None)] == (0, 1)


def test_rates_sum_to_one(events):
    for r in R.location_rates(events).collect():
        assert abs(r.view_rate + r.click_rate - 1.0) < 1e-12


def test_day_follows_time_zone(spark):
    raw = spark.createDataFrame(golden.lines(), "line string")
    parsed = parse_events(raw, "line", tz="Asia/Ho_Chi_Minh").where("guid = 'u9'").collect()
    assert (parsed[0].year, parsed[0].month, parsed[0].day) == (2022, 8, 22)


@pytest.mark.parametrize("keys", [R.CAMPAIGN_KEYS, R.LOCATION_KEYS])
def test_sql_join_of_aggregates_equals_views_join(events, keys):
    from clickwise.operators.named_sql import views_join_sql
    from tests.helpers import assert_same_rows

    by_sql = views_join_sql(R.cov_counts(events, keys), R.totals(events, keys), keys).collect()
    assert_same_rows(by_sql, R.views_join(events, keys).collect(), "views join")


def test_totals_from_counts(events):
    from tests.helpers import assert_same_rows

    counts = R.cov_counts(events, R.LOCATION_KEYS)
    assert_same_rows(
        R.totals_from_counts(counts, R.LOCATION_KEYS).collect(),
        R.totals(events, R.LOCATION_KEYS).collect(),
        "totals",
    )


def test_engagement_options(events):
    loose = {(r.date, r.campaign): (r.views, r.clicks)
             for r in R.campaign_engagement(events, require_known_keys=False).collect()}
    assert loose[(golden.D21, None)] == (1, 1)
    assert loose[(None, "100")] == (1, 0)
    numeric = {r.campaign for r in R.campaign_engagement(events, numeric_campaigns=True).collect()}
    assert numeric == {"100", "99"}


def test_multi_campaign_never_exceeds_repeat_users(spark, sf_medium):
    from clickwise.sources.lake import lake_events

    ev = report_input(lake_events(spark, sf_medium))
    repeat = {r.date: r.users for r in R.repeat_users(ev).collect()}
    for r in R.multi_campaign_users(ev).collect():
        assert r.users <= repeat.get(r.date, 0)
