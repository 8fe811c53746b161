"""Batch jobs for the daily reports over a lake snapshot folder.

Each ``run_*`` function takes a session and a folder holding ``ad_lake`` and
``ad_lake_legacy`` and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators import reports as R
from clickwise.operators.named_sql import sql_over
from clickwise.operators.parse import parse_records
from clickwise.plans.export import read_report_csv, write_report_csv
from clickwise.session import scratch_dir
from clickwise.sources.lake import lake_events, on_days, report_input, with_date
from clickwise.sources.messages import distinct_records, read_messages


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_input(lake_events(spark, data_dir))


def run_campaign_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and clicks per day and campaign over both lake tables."""
    return R.campaign_engagement(_events(spark, data_dir))


def run_location_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, views and clicks per day, location and campaign."""
    return R.location_engagement(_events(spark, data_dir))


def run_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per day and campaign."""
    return R.campaign_reach(_events(spark, data_dir))


def run_numeric_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day and campaign, for campaign ids that read as numbers of at most ten digits."""
    return R.campaign_reach(_events(spark, data_dir), numeric_campaigns=True)


def run_repeat_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, users with more than one campaign-tagged event."""
    return R.repeat_users(_events(spark, data_dir))


def run_multi_campaign_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, users seen in more than one distinct campaign."""
    return R.multi_campaign_users(_events(spark, data_dir))


def run_location_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location engagement with the shares of views and clicks in the total."""
    return R.location_rates(_events(spark, data_dir))


def run_campaign_engagement_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign engagement with the documented coding (cov 1 view, cov 0 click)."""
    return R.campaign_engagement(_events(spark, data_dir), view_code=1, click_code=0)


def run_location_engagement_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location engagement with the documented coding (cov 1 view, cov 0 click)."""
    return R.location_engagement(_events(spark, data_dir), view_code=1, click_code=0)


def run_campaign_cov_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day, campaign and event-kind code."""
    return R.cov_counts(_events(spark, data_dir), R.CAMPAIGN_KEYS)


def run_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day and campaign."""
    return R.totals(_events(spark, data_dir), R.CAMPAIGN_KEYS)


def run_totals_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per campaign and per location and campaign, summed from the
    stored counts by event kind: one pass over the finest counts, no events read
    twice."""
    counts = R.cov_counts(_events(spark, data_dir), R.LOCATION_KEYS)
    location = R.totals_from_counts(counts, R.LOCATION_KEYS)
    campaign = R.totals_from_counts(counts, R.CAMPAIGN_KEYS).withColumn("location", F.lit(None).cast("int"))
    columns = ["level", "date", "location", "campaign", "total"]
    return campaign.withColumn("level", F.lit("campaign")).select(columns).unionByName(
        location.withColumn("level", F.lit("location")).select(columns))


ENGAGEMENT_FROM_AGGREGATES_SQL = """
SELECT t.date, t.campaign, coalesce(c.events, 0) AS views, t.total - coalesce(c.events, 0) AS clicks
FROM {campaign_totals} t LEFT JOIN {campaign_cov_counts} c
  ON c.date = t.date AND c.campaign = t.campaign AND c.cov = 0
"""


def sql_over_aggregates(events: DataFrame, sql: str = ENGAGEMENT_FROM_AGGREGATES_SQL) -> DataFrame:
    """Answer a SQL statement over the daily aggregates of ``events``, which may
    be a lake or one micro-batch of a stream.  The statement names its tables in
    braces: ``{campaign_cov_counts}``, ``{campaign_totals}``,
    ``{location_cov_counts}`` and ``{location_totals}``."""
    return sql_over(
        sql,
        campaign_cov_counts=R.cov_counts(events, R.CAMPAIGN_KEYS), campaign_totals=R.totals(events, R.CAMPAIGN_KEYS),
        location_cov_counts=R.cov_counts(events, R.LOCATION_KEYS), location_totals=R.totals(events, R.LOCATION_KEYS),
    )


def run_sql_over_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and clicks per day and campaign by SQL over the daily aggregates."""
    return sql_over_aggregates(_events(spark, data_dir))


def run_location_cov_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day, location, campaign and event-kind code."""
    return R.cov_counts(_events(spark, data_dir), R.LOCATION_KEYS)


def run_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day, location and campaign."""
    return R.totals(_events(spark, data_dir), R.LOCATION_KEYS)


def run_user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and user, the events that carry a campaign."""
    return R.user_event_counts(_events(spark, data_dir))


def run_repeat_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-days behind the repeat-user count."""
    return R.repeat_user_list(_events(spark, data_dir))


def run_campaign_views_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day-campaign total with its view count, NULL where there was no view."""
    return R.views_join(_events(spark, data_dir), R.CAMPAIGN_KEYS)


def run_location_views_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day-location-campaign total with its view count, NULL where there was no view."""
    return R.views_join(_events(spark, data_dir), R.LOCATION_KEYS)


def run_report_previews(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of each of the four reports in report order, ranked."""
    events = _events(spark, data_dir)
    parts = {}
    for name, df in R.daily_reports(events).items():
        keys = R.REPORT_KEYS[name]
        top = R.preview(df, keys, n)
        order = [F.col(k).desc_nulls_last() for k in keys]
        parts[name] = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    stacked = R.stack_reports(parts, extra=["rank"])
    cols = ["report", "rank"] + [c for c, _ in R.STACK_COLUMNS if c != "report"]
    return stacked.select(*cols)


def run_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published day and campaign figures that the archived records change."""
    arrived = with_date(parse_records(distinct_records(read_messages(spark, data_dir)), "UTC"))
    return R.restatement(on_days(_events(spark, data_dir), arrived), arrived)


def run_batch_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preview_rows: int = 20,
) -> DataFrame:
    """One batch run over the whole lake writing the four daily reports.

    Reads both lake tables with merged schemas, writes each report sorted in
    report order as ';'-separated CSV with a header (replacing earlier output),
    shows the first ``preview_rows`` rows of each (0: none), and returns the four
    reports read back from the files, stacked with a ``report`` column.

    Only aggregates are persisted, never events: both engagement reports come
    from one count per day, location, campaign and code, and the sort and the
    preview of a report reuse its rows.
    """
    out = output_dir or scratch_dir(spark, "batch_reports")
    events = report_input(lake_events(spark, data_dir, merge_schema=True))
    counts = R.cov_counts(events, R.LOCATION_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    reports = {
        "campaign_engagement": R.engagement_from_counts(counts, R.CAMPAIGN_KEYS),
        "location_engagement": R.engagement_from_counts(counts, R.LOCATION_KEYS, with_total=True),
        "campaign_reach": R.campaign_reach(events),
        "repeat_users": R.repeat_users(events),
    }
    written = {}
    try:
        for name, report in reports.items():
            keys = R.REPORT_KEYS[name]
            path = f"{out}/{name}"
            rows = report.persist(StorageLevel.MEMORY_AND_DISK)
            write_report_csv(R.report_order(rows, keys), path, sep=";", mode="overwrite")
            written[name] = (path, rows.schema)
            if preview_rows:
                print(f"{name}, first rows:")
                R.preview(rows, keys, preview_rows).show(preview_rows, truncate=False)
            rows.unpersist()
    finally:
        counts.unpersist()
    back = {
        name: read_report_csv(spark, path, schema, sep=";") for name, (path, schema) in written.items()
    }
    return R.stack_reports(back)


# Reference SQL (DuckDB dialect) over the tables ad_lake and ad_lake_legacy,
# stating what each report returns; tests compare the jobs with it.
LAKE_EVENTS_SQL = """
WITH lake AS (
  SELECT * FROM ad_lake UNION ALL BY NAME SELECT * FROM ad_lake_legacy
), ev AS (
  SELECT *, CASE WHEN year BETWEEN 1 AND 9999
    THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS date
  FROM lake
)
"""

CAMPAIGN_ENGAGEMENT_SQL = LAKE_EVENTS_SQL + """
SELECT date, campaign,
  count(*) FILTER (WHERE cov = 0 AND date IS NOT NULL AND campaign IS NOT NULL) AS views,
  count(*) - count(*) FILTER (WHERE cov = 0 AND date IS NOT NULL AND campaign IS NOT NULL) AS clicks
FROM ev GROUP BY date, campaign
"""

LOCATION_ENGAGEMENT_SQL = LAKE_EVENTS_SQL + """
SELECT date, location, campaign, count(*) AS total,
  count(*) FILTER (WHERE cov = 0 AND date IS NOT NULL AND location IS NOT NULL
                   AND campaign IS NOT NULL) AS views,
  count(*) - count(*) FILTER (WHERE cov = 0 AND date IS NOT NULL AND location IS NOT NULL
                   AND campaign IS NOT NULL) AS clicks
FROM ev GROUP BY date, location, campaign
"""

LOCATION_RATES_SQL = """
SELECT *, views / total AS view_rate, clicks / total AS click_rate FROM (
""" + LOCATION_ENGAGEMENT_SQL + ") t"

CAMPAIGN_REACH_SQL = LAKE_EVENTS_SQL + """
SELECT date, campaign, count(DISTINCT guid) AS users FROM ev GROUP BY date, campaign
"""

NUMERIC_CAMPAIGN_REACH_SQL = LAKE_EVENTS_SQL + """
SELECT date, campaign, count(DISTINCT guid) AS users FROM ev
WHERE regexp_matches(campaign, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
  AND abs(TRY_CAST(trim(campaign) AS DOUBLE)) < 9999999999.5
GROUP BY date, campaign
"""

REPEAT_USERS_SQL = LAKE_EVENTS_SQL + """
SELECT date, count(guid) AS users FROM (
  SELECT date, guid FROM ev GROUP BY date, guid HAVING count(campaign) > 1
) GROUP BY date HAVING count(guid) > 0
"""

MULTI_CAMPAIGN_USERS_SQL = LAKE_EVENTS_SQL + """
SELECT date, count(guid) AS users FROM (
  SELECT date, guid FROM ev GROUP BY date, guid HAVING count(DISTINCT campaign) > 1
) GROUP BY date HAVING count(guid) > 0
"""

CAMPAIGN_ENGAGEMENT_DOCUMENTED_SQL = LAKE_EVENTS_SQL + """
SELECT date, campaign, count(*) FILTER (WHERE cov = 1) AS views,
  count(*) FILTER (WHERE cov = 0) AS clicks
FROM ev GROUP BY date, campaign
"""

LOCATION_ENGAGEMENT_DOCUMENTED_SQL = LAKE_EVENTS_SQL + """
SELECT date, location, campaign, count(*) AS total, count(*) FILTER (WHERE cov = 1) AS views,
  count(*) FILTER (WHERE cov = 0) AS clicks
FROM ev GROUP BY date, location, campaign
"""

CAMPAIGN_COV_COUNTS_SQL = LAKE_EVENTS_SQL + """
SELECT date, campaign, cov, count(*) AS events FROM ev GROUP BY date, campaign, cov
"""

CAMPAIGN_TOTALS_SQL = LAKE_EVENTS_SQL + """
SELECT date, campaign, count(*) AS total FROM ev GROUP BY date, campaign
"""

LOCATION_COV_COUNTS_SQL = LAKE_EVENTS_SQL + """
SELECT date, location, campaign, cov, count(*) AS events FROM ev
GROUP BY date, location, campaign, cov
"""

LOCATION_TOTALS_SQL = LAKE_EVENTS_SQL + """
SELECT date, location, campaign, count(*) AS total FROM ev GROUP BY date, location, campaign
"""

USER_EVENT_COUNTS_SQL = LAKE_EVENTS_SQL + """
SELECT date, guid, count(campaign) AS events FROM ev GROUP BY date, guid
"""

REPEAT_USER_LIST_SQL = LAKE_EVENTS_SQL + """
SELECT date, guid, count(campaign) AS events FROM ev GROUP BY date, guid HAVING count(campaign) > 1
"""

CAMPAIGN_VIEWS_JOIN_SQL = LAKE_EVENTS_SQL + """
, by_cov AS (SELECT date, campaign, cov, count(*) AS n FROM ev GROUP BY date, campaign, cov)
, tot AS (SELECT date, campaign, count(*) AS total FROM ev GROUP BY date, campaign)
SELECT tot.date, tot.campaign, tot.total, by_cov.n AS views
FROM by_cov RIGHT JOIN tot
  ON by_cov.date = tot.date AND by_cov.campaign = tot.campaign AND by_cov.cov = 0
"""

LOCATION_VIEWS_JOIN_SQL = LAKE_EVENTS_SQL + """
, by_cov AS (SELECT date, location, campaign, cov, count(*) AS n FROM ev
             GROUP BY date, location, campaign, cov)
, tot AS (SELECT date, location, campaign, count(*) AS total FROM ev
          GROUP BY date, location, campaign)
SELECT tot.date, tot.location, tot.campaign, tot.total, by_cov.n AS views
FROM by_cov RIGHT JOIN tot
  ON by_cov.date = tot.date AND by_cov.location = tot.location
  AND by_cov.campaign = tot.campaign AND by_cov.cov = 0
"""

BATCH_REPORTS_SQL = (
    LAKE_EVENTS_SQL
    + """
, ce AS (""" + CAMPAIGN_ENGAGEMENT_SQL.replace(LAKE_EVENTS_SQL, "") + """)
, le AS (""" + LOCATION_ENGAGEMENT_SQL.replace(LAKE_EVENTS_SQL, "") + """)
, cr AS (""" + CAMPAIGN_REACH_SQL.replace(LAKE_EVENTS_SQL, "") + """)
, ru AS (""" + REPEAT_USERS_SQL.replace(LAKE_EVENTS_SQL, "") + """)
SELECT 'campaign_engagement' AS report, date, NULL::INT AS location, campaign,
  NULL::BIGINT AS total, views, clicks, NULL::BIGINT AS users FROM ce
UNION ALL SELECT 'location_engagement', date, location, campaign, total, views, clicks, NULL FROM le
UNION ALL SELECT 'campaign_reach', date, NULL, campaign, NULL, NULL, NULL, users FROM cr
UNION ALL SELECT 'repeat_users', date, NULL, NULL, NULL, NULL, NULL, users FROM ru
"""
)

REPORT_PREVIEWS_SQL = (
    LAKE_EVENTS_SQL
    + """
, ce AS (""" + CAMPAIGN_ENGAGEMENT_SQL.replace(LAKE_EVENTS_SQL, "") + """)
, le AS (""" + LOCATION_ENGAGEMENT_SQL.replace(LAKE_EVENTS_SQL, "") + """)
, cr AS (""" + CAMPAIGN_REACH_SQL.replace(LAKE_EVENTS_SQL, "") + """)
, ru AS (""" + REPEAT_USERS_SQL.replace(LAKE_EVENTS_SQL, "") + """)
, ranked AS (
  SELECT 'campaign_engagement' AS report,
    row_number() OVER (ORDER BY date DESC NULLS LAST, campaign DESC NULLS LAST) AS rank,
    date, NULL::INT AS location, campaign, NULL::BIGINT AS total, views, clicks, NULL::BIGINT AS users
  FROM ce
  UNION ALL SELECT 'location_engagement',
    row_number() OVER (ORDER BY date DESC NULLS LAST, location DESC NULLS LAST, campaign DESC NULLS LAST),
    date, location, campaign, total, views, clicks, NULL FROM le
  UNION ALL SELECT 'campaign_reach',
    row_number() OVER (ORDER BY date DESC NULLS LAST, campaign DESC NULLS LAST),
    date, NULL, campaign, NULL, NULL, NULL, users FROM cr
  UNION ALL SELECT 'repeat_users', row_number() OVER (ORDER BY date DESC NULLS LAST),
    date, NULL, NULL, NULL, NULL, NULL, users FROM ru
)
SELECT report, rank::INT AS rank, date, location, campaign, total, views, clicks, users
FROM ranked WHERE rank <= 20
"""
)
