"""Batch jobs that judge campaigns and the traffic behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import click_rates, conversion, coordination, level_shifts, lookalike
from clickwise.sources.lake import lake_events


def run_conversion_path_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit for clicks, shared among the campaigns seen before them."""
    return conversion.conversion_path_credit(lake_events(spark, data_dir, include_legacy=False))


def run_campaign_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days with a steady volume for each campaign, and the change between them."""
    return level_shifts.campaign_level_shifts(lake_events(spark, data_dir))


def run_click_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's click rate with a 95 % interval over its users."""
    return click_rates.click_rate_intervals(lake_events(spark, data_dir))


def run_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who visit the same sites as the clickers of the most clicked campaign."""
    return lookalike.lookalike_users(lake_events(spark, data_dir))


def run_coordinated_traffic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids and addresses so densely linked that they probably act together."""
    return coordination.coordinated_traffic_groups(lake_events(spark, data_dir))


# Reference SQL (DuckDB dialect) for the jobs that plain SQL can state.
CLICK_RATE_INTERVALS_SQL = """
WITH u AS (
  SELECT campaign, guid, count(*) AS e, count(*) FILTER (cov = 1) AS c
  FROM (SELECT campaign, guid, cov FROM ad_lake UNION ALL SELECT campaign, guid, cov FROM ad_lake_legacy)
  WHERE campaign IS NOT NULL AND guid <> '' AND cov IN (0, 1) GROUP BY ALL
), r AS (
  SELECT campaign, sum(e)::BIGINT AS events, sum(c)::BIGINT AS clicks, count(*) AS users, sum(c) / sum(e) AS rate FROM u GROUP BY ALL
), s AS (
  SELECT campaign, 1.96 * sqrt(sum((c - rate * e) ** 2)) / any_value(events) AS margin FROM u JOIN r USING (campaign) GROUP BY ALL
)
SELECT campaign, events, clicks, users, rate AS click_rate,
  CASE WHEN rate = 1 THEN 0.025 ** (1.0 / users) ELSE greatest(0, rate - margin) END AS low,
  CASE WHEN rate = 0 THEN 1 - 0.025 ** (1.0 / users) ELSE least(1, rate + margin) END AS high
FROM r JOIN s USING (campaign)
"""

LOOKALIKE_USERS_SQL = """
WITH e AS (
  SELECT guid, domain, campaign, cov
  FROM (SELECT guid, domain, campaign, cov FROM ad_lake UNION ALL SELECT guid, domain, campaign, cov FROM ad_lake_legacy)
  WHERE guid <> '' AND domain <> ''
), best AS (
  SELECT campaign FROM e WHERE cov = 1 AND campaign IS NOT NULL GROUP BY campaign ORDER BY count(*) DESC, campaign LIMIT 1
), clickers AS (SELECT DISTINCT guid FROM e JOIN best USING (campaign) WHERE cov = 1)
, v AS (SELECT guid, domain, count(*)::DOUBLE AS n FROM e GROUP BY ALL)
, t AS (SELECT domain, sum(n) AS wanted FROM v SEMI JOIN clickers USING (guid) GROUP BY ALL)
, s AS (
  SELECT guid, round(coalesce(sum(n * wanted), 0) / sqrt(sum(n * n)) / (SELECT sqrt(sum(wanted * wanted)) FROM t), 6) AS score
  FROM v LEFT JOIN t USING (domain) ANTI JOIN clickers USING (guid) GROUP BY guid
)
SELECT campaign, row_number() OVER (ORDER BY score DESC, guid)::INTEGER AS rank, guid, score FROM s, best
ORDER BY rank LIMIT 1000
"""
