"""Batch jobs for approximate measures, identity graph, attribution and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import approx as AP
from clickwise.operators import audience_sets
from clickwise.operators.attribution import click_view_attribution, traffic_anomalies
from clickwise.operators.identity import identity_components
from clickwise.session import scratch_dir
from clickwise.sources.lake import lake_events


def run_approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per day and campaign (HyperLogLog)."""
    return AP.approx_campaign_reach(lake_events(spark, data_dir))


def run_approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per day and over the whole lake."""
    return AP.approx_daily_users(lake_events(spark, data_dir))


def run_monthly_reach_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated monthly users per campaign, from stored daily sketches alone."""
    path = scratch_dir(spark, "daily_sketches")
    AP.store_daily_sketches(lake_events(spark, data_dir), path)
    return AP.monthly_reach(spark.read.schema("campaign string, sketch binary, date date").parquet(path))


def run_audience_set_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users shared by the largest campaign and each other one, from stored summaries."""
    path = scratch_dir(spark, "audience_sketches")
    audience_sets.audience_sketches(lake_events(spark, data_dir)).write.parquet(path)
    return audience_sets.compared_with_largest(spark.read.schema("campaign string, sketch binary, events bigint").parquet(path))


def run_approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, approximate median and tail of events per user."""
    return AP.approx_user_activity_quantiles(lake_events(spark, data_dir))


def run_approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, users with at least one percent of the day's events."""
    return AP.heavy_users(lake_events(spark, data_dir))


def run_identity_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids grouped into components linked by shared client addresses."""
    return identity_components(lake_events(spark, data_dir))


def run_click_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and campaign, clicks preceded by a view within 24 hours."""
    return click_view_attribution(lake_events(spark, data_dir, include_legacy=False))


def run_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign hours more than three standard deviations above the campaign's mean."""
    return traffic_anomalies(lake_events(spark, data_dir, include_legacy=False))


# Reference SQL (DuckDB dialect) for the exact jobs above.
CLICK_VIEW_ATTRIBUTION_SQL = """
WITH te AS (
  SELECT guid, campaign, time_log AS t, cov FROM ad_lake
  WHERE time_log BETWEEN -62135596800 AND 253402300799 AND campaign IS NOT NULL
    AND guid IS NOT NULL AND guid <> ''
), c AS (SELECT guid, campaign, t FROM te WHERE cov = 1)
, v AS (SELECT guid, campaign, t FROM te WHERE cov = 0)
, m AS (
  SELECT c.guid, c.campaign, c.t,
    (SELECT max(v.t) FROM v WHERE v.guid = c.guid AND v.campaign = c.campaign
       AND v.t BETWEEN c.t - 86400 AND c.t) AS lv
  FROM c
)
SELECT CAST(make_timestamp(floor(t / 86400)::BIGINT * 86400 * 1000000) AS DATE) AS date, campaign,
  count(*) AS clicks, count(lv) AS attributed_clicks, avg(t - lv)::DOUBLE AS mean_seconds
FROM m GROUP BY ALL
"""

TRAFFIC_ANOMALIES_SQL = """
WITH h AS (
  SELECT campaign, make_timestamp(floor(time_log / 3600)::BIGINT * 3600 * 1000000) AS window_start,
    count(*) AS events
  FROM ad_lake WHERE time_log BETWEEN -62135596800 AND 253402300799 AND campaign IS NOT NULL
  GROUP BY ALL
), s AS (SELECT campaign, avg(events) AS mean_events, stddev_pop(events) AS std_events FROM h GROUP BY campaign)
SELECT h.campaign, h.window_start, h.events, s.mean_events, s.std_events
FROM h JOIN s USING (campaign) WHERE h.events > s.mean_events + 3 * s.std_events
"""

APPROX_HEAVY_USERS_SQL = """
WITH lake AS (
  SELECT * FROM ad_lake UNION ALL BY NAME SELECT * FROM ad_lake_legacy
), ev AS (
  SELECT *, CASE WHEN year BETWEEN 1 AND 9999
    THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS date
  FROM lake
), u AS (SELECT date, guid, count(*) AS events FROM ev GROUP BY date, guid)
, t AS (SELECT date, sum(events) AS total FROM u GROUP BY date)
SELECT u.date, u.guid, u.events FROM u JOIN t ON u.date IS NOT DISTINCT FROM t.date
WHERE u.guid IS NOT NULL AND u.events >= 0.01 * t.total
"""
