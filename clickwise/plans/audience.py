"""Batch jobs for audience measures and breakdowns over a lake snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import audience as A
from clickwise.operators import breakdowns as B
from clickwise.sources.lake import lake_events


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_events(spark, data_dir)


def _current_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only the current writer stores event time.
    return lake_events(spark, data_dir, include_legacy=False)


def run_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per day."""
    return A.daily_active_users(_lake(spark, data_dir))


def run_campaign_location_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day, location and campaign."""
    return A.campaign_location_reach(_lake(spark, data_dir))


def run_campaign_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and campaign, how many users saw it once, twice, and so on."""
    return A.campaign_frequency_histogram(_lake(spark, data_dir))


def run_frequency_cap_breaches(spark: SparkSession, data_dir: str, cap: int = 2) -> DataFrame:
    """Per day and campaign, users over a frequency cap of ``cap`` events and the excess events."""
    return A.frequency_cap_breaches(_lake(spark, data_dir), cap)


def run_campaigns_per_user_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many users were reached by one, two or more campaigns."""
    return A.campaigns_per_user_distribution(_lake(spark, data_dir))


def run_new_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: active users, users first seen in the lake, users flagged new by the log."""
    return A.new_users_per_day(_lake(spark, data_dir))


def run_campaign_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of a campaign's users on a day, those back the next day and within seven days."""
    return A.campaign_retention(_lake(spark, data_dir))


def run_rolling_7d_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per campaign over the seven days ending on each day."""
    return A.rolling_reach(_lake(spark, data_dir), 7)


def run_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, campaign pairs with the users they share."""
    return A.campaign_overlap(_lake(spark, data_dir))


def run_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sessions split by 30 minutes of inactivity, from the stored event times."""
    return A.user_sessions(_current_lake(spark, data_dir))


def run_campaign_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, each campaign's dense rank by views and its rank the day before."""
    return A.campaign_daily_rank(_lake(spark, data_dir))


def run_top_campaigns_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and location, the three campaigns with the most views."""
    return A.top_campaigns_per_location(_lake(spark, data_dir))


def run_top_domains_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten sites that reached the most distinct users."""
    return A.top_domains_by_reach(_lake(spark, data_dir))


def run_top_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the twenty client addresses with the most events."""
    return A.top_ips_per_day(_lake(spark, data_dir))


def run_bot_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the share of events from automated-looking agents and addresses."""
    return A.bot_traffic_share(_lake(spark, data_dir))


def run_campaign_reach_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and day, new users and the distinct users reached so far."""
    return A.campaign_reach_curve(_lake(spark, data_dir))


def run_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and views by day-location-campaign, day-campaign, day and overall."""
    return B.engagement_rollup(_lake(spark, data_dir))


def run_cov_code_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and campaign, event counts with one column per event-kind code."""
    return B.cov_code_pivot(_lake(spark, data_dir))


def run_domain_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, views, clicks and users per day and normalised site."""
    return B.domain_engagement(_lake(spark, data_dir))


def run_zone_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, views, clicks and campaigns per day and ad slot."""
    return B.zone_engagement(_lake(spark, data_dir))


def run_zone_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user and per active hour, per day and ad slot."""
    return B.zone_fill_rate(_lake(spark, data_dir))


def run_banner_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, views, clicks and users per day, campaign and banner."""
    return B.banner_engagement(_lake(spark, data_dir))


def run_referer_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per day and referring host."""
    return B.referer_host_traffic(_lake(spark, data_dir))


def run_hourly_traffic_profile(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Events and views per location and local hour of day in ``tz``."""
    return B.hourly_traffic_profile(_current_lake(spark, data_dir), tz)


def run_hourly_campaign_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, views and clicks per campaign and UTC hour of event time."""
    return B.hourly_campaign_engagement(_current_lake(spark, data_dir))


def run_campaign_hourly_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign hours with more or fewer events than the campaign's usual share."""
    return B.campaign_hourly_pacing(_current_lake(spark, data_dir))


# Reference SQL (DuckDB dialect) for the jobs above, over ad_lake and
# ad_lake_legacy registered under their names; tests compare the jobs with it.
LAKE_EVENTS_SQL = """
WITH lake AS (
  SELECT * FROM ad_lake UNION ALL BY NAME SELECT * FROM ad_lake_legacy
), ev AS (
  SELECT *, CASE WHEN year BETWEEN 1 AND 9999
    THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS date
  FROM lake
)
"""

# Rows of the current writer with a usable event time (UTC years 1..9999).
TIMED_EVENTS_SQL = """
WITH te AS (
  SELECT * FROM ad_lake WHERE time_log BETWEEN -62135596800 AND 253402300799
)
"""

DAILY_ACTIVE_USERS_SQL = LAKE_EVENTS_SQL + """
SELECT date, count(*) AS events, count(DISTINCT guid) AS users FROM ev GROUP BY date
"""

CAMPAIGN_LOCATION_REACH_SQL = LAKE_EVENTS_SQL + """
SELECT date, location, campaign, count(DISTINCT guid) AS users FROM ev
GROUP BY date, location, campaign
"""

CAMPAIGN_FREQUENCY_HISTOGRAM_SQL = LAKE_EVENTS_SQL + """
SELECT date, campaign, frequency, count(*) AS users FROM (
  SELECT date, campaign, guid, count(*) AS frequency FROM ev WHERE guid IS NOT NULL
  GROUP BY date, campaign, guid
) GROUP BY date, campaign, frequency
"""

FREQUENCY_CAP_BREACHES_SQL = LAKE_EVENTS_SQL + """
SELECT date, campaign, count(*) AS users_over_cap, sum(n - 2)::BIGINT AS excess_events,
  max(n) AS max_frequency
FROM (
  SELECT date, campaign, guid, count(*) AS n FROM ev WHERE guid IS NOT NULL AND guid <> ''
  GROUP BY date, campaign, guid
) WHERE n > 2 GROUP BY date, campaign
"""

CAMPAIGNS_PER_USER_DISTRIBUTION_SQL = LAKE_EVENTS_SQL + """
SELECT date, campaigns, count(*) AS users FROM (
  SELECT date, guid, count(DISTINCT campaign) AS campaigns FROM ev WHERE guid IS NOT NULL
  GROUP BY date, guid
) GROUP BY date, campaigns
"""

NEW_USERS_PER_DAY_SQL = LAKE_EVENTS_SQL + """
, u AS (
  SELECT guid, date, bool_or(guid_is_new = 1) AS flagged FROM ev
  WHERE guid IS NOT NULL AND guid <> '' AND date IS NOT NULL GROUP BY guid, date
), f AS (SELECT guid, min(date) AS fd FROM u GROUP BY guid)
SELECT u.date, count(*) AS users,
  count(*) FILTER (WHERE u.date = f.fd) AS first_seen,
  count(*) FILTER (WHERE flagged) AS flagged_new
FROM u JOIN f USING (guid) GROUP BY u.date
"""

CAMPAIGN_RETENTION_SQL = LAKE_EVENTS_SQL + """
, r AS (
  SELECT DISTINCT date, campaign, guid FROM ev
  WHERE guid IS NOT NULL AND guid <> '' AND date IS NOT NULL
), d AS (SELECT DISTINCT guid, date FROM r)
, n1 AS (
  SELECT a.guid, a.date FROM d a JOIN d b ON a.guid = b.guid AND b.date = a.date + 1
), n7 AS (
  SELECT DISTINCT a.guid, a.date FROM d a JOIN d b
    ON a.guid = b.guid AND b.date > a.date AND b.date <= a.date + 7
)
SELECT r.date, r.campaign, count(*) AS users, count(n1.guid) AS next_day,
  count(n7.guid) AS within_7_days
FROM r LEFT JOIN n1 ON n1.guid = r.guid AND n1.date = r.date
  LEFT JOIN n7 ON n7.guid = r.guid AND n7.date = r.date
GROUP BY r.date, r.campaign
"""

ROLLING_7D_REACH_SQL = LAKE_EVENTS_SQL + """
, a AS (SELECT DISTINCT date, campaign FROM ev WHERE date IS NOT NULL)
, s AS (SELECT DISTINCT date, campaign, guid FROM ev WHERE date IS NOT NULL AND guid IS NOT NULL)
SELECT a.date, a.campaign, count(DISTINCT s.guid) AS users_7d
FROM a LEFT JOIN s ON s.campaign IS NOT DISTINCT FROM a.campaign
  AND s.date BETWEEN a.date - 6 AND a.date
GROUP BY a.date, a.campaign
"""

CAMPAIGN_OVERLAP_SQL = LAKE_EVENTS_SQL + """
, s AS (
  SELECT DISTINCT date, campaign, guid FROM ev
  WHERE date IS NOT NULL AND campaign IS NOT NULL AND guid IS NOT NULL AND guid <> ''
)
SELECT a.date, a.campaign AS campaign_a, b.campaign AS campaign_b, count(*) AS shared_users
FROM s a JOIN s b ON a.date = b.date AND a.guid = b.guid AND a.campaign < b.campaign
GROUP BY a.date, a.campaign, b.campaign
"""

USER_SESSIONS_SQL = TIMED_EVENTS_SQL + """
, e AS (SELECT guid, time_log AS t, campaign FROM te WHERE guid IS NOT NULL AND guid <> '')
, g AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY guid ORDER BY t) < 1800 THEN 0 ELSE 1 END AS nw
  FROM e
), s AS (
  SELECT *, sum(nw) OVER (PARTITION BY guid ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT guid, make_timestamp(min(t) * 1000000) AS session_start,
  make_timestamp(max(t) * 1000000) AS session_end, count(*) AS events,
  count(DISTINCT campaign) AS campaigns
FROM s GROUP BY guid, sid
"""

CAMPAIGN_DAILY_RANK_SQL = LAKE_EVENTS_SQL + """
, v AS (
  SELECT date, campaign, count(*) FILTER (WHERE cov = 0) AS views FROM ev
  WHERE date IS NOT NULL AND campaign IS NOT NULL GROUP BY date, campaign
), r AS (SELECT *, dense_rank() OVER (PARTITION BY date ORDER BY views DESC) AS rank FROM v)
SELECT a.date, a.campaign, a.views, a.rank::INT AS rank, b.rank::INT AS prev_rank
FROM r a LEFT JOIN r b ON b.campaign = a.campaign AND b.date = a.date - 1
"""

TOP_CAMPAIGNS_PER_LOCATION_SQL = LAKE_EVENTS_SQL + """
, v AS (
  SELECT date, location, campaign, count(*) FILTER (WHERE cov = 0) AS views FROM ev
  WHERE date IS NOT NULL AND location IS NOT NULL AND campaign IS NOT NULL
  GROUP BY date, location, campaign HAVING count(*) FILTER (WHERE cov = 0) > 0
)
SELECT date, location, rank::INT AS rank, campaign, views FROM (
  SELECT *, row_number() OVER (PARTITION BY date, location ORDER BY views DESC, campaign) AS rank
  FROM v
) WHERE rank <= 3
"""

SITE_SQL = (
    "nullif(lower(regexp_replace(domain, '^[\\s\\p{Z}\\x{85}\\x{0B}]+|[\\s\\p{Z}\\x{85}\\x{0B}]+$', '', 'g')), '')"
)

TOP_DOMAINS_BY_REACH_SQL = LAKE_EVENTS_SQL + """
, v AS (
  SELECT date, site, count(DISTINCT CASE WHEN guid <> '' THEN guid END) AS users FROM (
    SELECT date, """ + SITE_SQL + """ AS site, guid FROM ev WHERE date IS NOT NULL
  ) WHERE site IS NOT NULL GROUP BY date, site
)
SELECT date, rank::INT AS rank, site AS domain, users FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY users DESC, site) AS rank FROM v
) WHERE rank <= 10
"""

TOP_IPS_PER_DAY_SQL = LAKE_EVENTS_SQL + """
, v AS (
  SELECT date, ip, count(*) AS events, count(DISTINCT guid) AS users FROM ev
  WHERE date IS NOT NULL AND ip IS NOT NULL AND ip <> '' GROUP BY date, ip
)
SELECT date, rank::INT AS rank, ip, events, users FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY events DESC, ip) AS rank FROM v
) WHERE rank <= 20
"""

ENGAGEMENT_ROLLUP_SQL = LAKE_EVENTS_SQL + """
SELECT CASE grouping(date, location, campaign) WHEN 0 THEN 'date_location_campaign'
    WHEN 2 THEN 'date_campaign' WHEN 3 THEN 'date' ELSE 'all' END AS level,
  date, location, campaign, count(*) AS events, count(*) FILTER (WHERE cov = 0) AS views
FROM ev GROUP BY GROUPING SETS ((date, location, campaign), (date, campaign), (date), ())
"""

COV_CODE_PIVOT_SQL = LAKE_EVENTS_SQL + """
SELECT date, campaign,
  count(*) FILTER (WHERE cov = 0) AS cov_0, count(*) FILTER (WHERE cov = 1) AS cov_1,
  count(*) FILTER (WHERE cov = 2) AS cov_2,
  count(*) FILTER (WHERE cov IS NOT NULL AND cov NOT IN (0, 1, 2)) AS cov_other,
  count(*) FILTER (WHERE cov IS NULL) AS cov_null
FROM ev GROUP BY date, campaign
"""

DOMAIN_ENGAGEMENT_SQL = LAKE_EVENTS_SQL + """
SELECT date, domain, count(*) AS events, count(*) FILTER (WHERE cov = 0) AS views,
  count(*) - count(*) FILTER (WHERE cov = 0) AS clicks, count(DISTINCT guid) AS users
FROM (SELECT date, """ + SITE_SQL + """ AS domain, cov, guid FROM ev) GROUP BY date, domain
"""

ZONE_ENGAGEMENT_SQL = LAKE_EVENTS_SQL + """
SELECT date, zone_id, count(*) AS events, count(*) FILTER (WHERE cov = 0) AS views,
  count(*) - count(*) FILTER (WHERE cov = 0) AS clicks, count(DISTINCT campaign) AS campaigns
FROM ev GROUP BY date, zone_id
"""

BANNER_ENGAGEMENT_SQL = LAKE_EVENTS_SQL + """
SELECT date, campaign, banner_id, count(*) AS events, count(*) FILTER (WHERE cov = 0) AS views,
  count(*) - count(*) FILTER (WHERE cov = 0) AS clicks, count(DISTINCT guid) AS users
FROM ev GROUP BY date, campaign, banner_id
"""

REFERER_HOST_TRAFFIC_SQL = LAKE_EVENTS_SQL + """
SELECT date, referer_host, count(*) AS events, count(DISTINCT guid) AS users FROM (
  SELECT date, guid, CASE WHEN regexp_matches(referer, '(?i)^https?://')
    THEN nullif(lower(regexp_extract(referer, '(?i)^https?://([^/?#:]*)', 1)), '') END
    AS referer_host
  FROM ev
) GROUP BY date, referer_host
"""

HOURLY_TRAFFIC_PROFILE_SQL = TIMED_EVENTS_SQL + """
SELECT location, (((time_log % 86400) + 86400) % 86400 // 3600)::INT AS hour,
  count(*) AS events, count(*) FILTER (WHERE cov = 0) AS views
FROM te GROUP BY ALL
"""

HOURLY_CAMPAIGN_ENGAGEMENT_SQL = TIMED_EVENTS_SQL + """
SELECT make_timestamp(floor(time_log / 3600)::BIGINT * 3600 * 1000000) AS window_start, campaign,
  count(*) AS events, count(*) FILTER (WHERE cov = 0) AS views,
  count(*) - count(*) FILTER (WHERE cov = 0) AS clicks
FROM te GROUP BY ALL
"""

BOT_TRAFFIC_SHARE_SQL = LAKE_EVENTS_SQL + """
, ips AS (
  SELECT date, ip, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, ip) AS rank FROM ev
  WHERE date IS NOT NULL AND ip <> '' GROUP BY date, ip
), flagged AS (
  SELECT ev.date, ips.ip IS NOT NULL AS address,
    coalesce(regexp_matches(user_agent, '(?i)bot|crawler|spider'), FALSE) AS agent
  FROM ev LEFT JOIN ips ON ips.date = ev.date AND ips.ip = ev.ip AND rank <= 20 WHERE ev.date IS NOT NULL
)
SELECT date, count(*) AS events, count(*) FILTER (WHERE agent) AS agent_events,
  count(*) FILTER (WHERE address) AS address_events, count(*) FILTER (WHERE agent OR address) AS bot_events,
  count(*) FILTER (WHERE agent OR address) / count(*) AS bot_share
FROM flagged GROUP BY date
"""

CAMPAIGN_REACH_CURVE_SQL = LAKE_EVENTS_SQL + """
, days AS (SELECT DISTINCT date, campaign FROM ev WHERE date IS NOT NULL)
SELECT d.date, d.campaign,
  count(DISTINCT e.guid) - count(DISTINCT e.guid) FILTER (WHERE e.date < d.date) AS new_users,
  count(DISTINCT e.guid) AS users_to_date, count(*) AS events_to_date
FROM days d JOIN ev e ON e.campaign IS NOT DISTINCT FROM d.campaign AND e.date <= d.date
GROUP BY d.date, d.campaign
"""

CAMPAIGN_HOURLY_PACING_SQL = TIMED_EVENTS_SQL + """
, d AS (
  SELECT campaign, floor(time_log / 86400)::BIGINT AS day, count(*) AS total FROM te
  WHERE campaign IS NOT NULL GROUP BY ALL
), n AS (
  SELECT campaign, floor(time_log / 3600)::BIGINT AS hour, count(*) AS events FROM te GROUP BY ALL
), h AS (
  SELECT d.campaign, day, h.h, total, coalesce(events, 0) AS events
  FROM d CROSS JOIN range(24) h(h) LEFT JOIN n ON n.campaign = d.campaign AND n.hour = day * 24 + h.h
), x AS (SELECT *, total * avg(events / total) OVER (PARTITION BY campaign, h) AS expected FROM h)
SELECT campaign, make_timestamp((day * 24 + h) * 3600 * 1000000) AS window_start, events, expected,
  CASE WHEN expected > 0 THEN events / expected END AS pacing,
  CASE WHEN expected > 0 AND events / expected > 1.5 + 1e-9 THEN 'over'
    WHEN expected > 0 AND events / expected < 0.5 - 1e-9 THEN 'under' ELSE 'even' END AS delivery
FROM x
"""
