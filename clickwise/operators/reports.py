"""The four daily reports and the aggregates behind them.

Input is a frame of lake rows with ``date`` (see ``sources.lake.with_date``).
Grouping keys keep NULL as a group of its own and compare campaign ids as
exact text, so ``'007'``, ``'7'``, ``''`` and NULL are four campaigns.

Event coding: the stored data counts ``cov = 0`` as a view and every other
value, NULL included, as a click.  A view is only credited when every grouping
key is known; an event whose day, location or campaign is unknown is reported
as a click.  The documented coding (``cov = 1`` view, ``cov = 0`` click,
anything else neither) is available through ``click_code``.

Each report is one aggregation: views are a conditional count in the same
pass as the totals, so no self-join of two aggregates is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.numbers import reads_as_campaign_number

CAMPAIGN_KEYS = ["date", "campaign"]
LOCATION_KEYS = ["date", "location", "campaign"]

# Stacked layout shared by the multi-report outputs.
STACK_COLUMNS = [
    ("report", "string"),
    ("date", "date"),
    ("location", "int"),
    ("campaign", "string"),
    ("total", "bigint"),
    ("views", "bigint"),
    ("clicks", "bigint"),
    ("users", "bigint"),
]

# Sort keys of each report when it is exported or previewed.
REPORT_KEYS = {
    "campaign_engagement": CAMPAIGN_KEYS,
    "location_engagement": LOCATION_KEYS,
    "campaign_reach": CAMPAIGN_KEYS,
    "repeat_users": ["date"],
}


def _keys_known(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def engagement(
    events: DataFrame,
    keys: Sequence[str],
    view_code: int = 0,
    click_code: int | None = None,
    with_total: bool = False,
    require_known_keys: bool = True,
    numeric_campaigns: bool = False,
) -> DataFrame:
    """Views and clicks per group.

    With ``click_code`` None (the stored coding) views count rows with
    ``cov = view_code`` and clicks are the rest of the group; a view is only
    credited when every key is known unless ``require_known_keys`` is False.
    With a ``click_code`` both are plain conditional counts and rows of any
    other code count in neither.  ``numeric_campaigns`` keeps only campaign
    ids that read as a number of at most ten digits.
    """
    if numeric_campaigns:
        events = events.where(reads_as_campaign_number(F.col("campaign")))
    total = F.count(F.lit(1))
    if click_code is None:
        credited = _keys_known(keys) if require_known_keys else F.lit(True)
        views = F.count_if((F.col("cov") == view_code) & credited)
        aggs = [total.alias("total"), views.alias("views")]
        out = events.groupBy(*keys).agg(*aggs)
        out = out.withColumn("clicks", F.col("total") - F.col("views"))
    else:
        out = events.groupBy(*keys).agg(
            total.alias("total"),
            F.count_if(F.col("cov") == view_code).alias("views"),
            F.count_if(F.col("cov") == click_code).alias("clicks"),
        )
    cols = list(keys) + (["total"] if with_total else []) + ["views", "clicks"]
    return out.select(*cols)


def campaign_engagement(events: DataFrame, view_code: int = 0, click_code: int | None = None, **options) -> DataFrame:
    """Views and clicks per day and campaign (options as for ``engagement``)."""
    return engagement(events, CAMPAIGN_KEYS, view_code, click_code, **options)


def location_engagement(events: DataFrame, view_code: int = 0, click_code: int | None = None, **options) -> DataFrame:
    """Events, views and clicks per day, location and campaign (options as for ``engagement``)."""
    return engagement(events, LOCATION_KEYS, view_code, click_code, with_total=True, **options)


def location_rates(events: DataFrame) -> DataFrame:
    """Location engagement plus the share of views and of clicks in the total.

    Both shares divide by the total, so they add up to 1.
    """
    return location_engagement(events).withColumns(
        {
            "view_rate": F.try_divide(F.col("views").cast("double"), F.col("total")),
            "click_rate": F.try_divide(F.col("clicks").cast("double"), F.col("total")),
        }
    )


def cov_counts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Events per group and event-kind code."""
    return events.groupBy(*keys, "cov").agg(F.count(F.lit(1)).alias("events"))


def totals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Events per group."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))


def totals_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Totals re-summed from per-code counts (a coarser grain of ``cov_counts``)."""
    return counts.groupBy(*keys).agg(F.sum("events").alias("total"))


def engagement_from_counts(counts: DataFrame, keys: Sequence[str], with_total: bool = False) -> DataFrame:
    """``engagement`` in the stored coding, summed from the per-code counts of a
    finer or equal grain instead of events."""
    view = (F.col("cov") == 0) & _keys_known(keys)
    out = counts.groupBy(*keys).agg(
        F.sum("events").alias("total"), F.sum(F.when(view, F.col("events")).otherwise(0)).alias("views")
    )
    out = out.withColumn("clicks", F.col("total") - F.col("views"))
    return out.select(*keys, *(["total"] if with_total else []), "views", "clicks")


def views_join(events: DataFrame, keys: Sequence[str], view_code: int = 0) -> DataFrame:
    """Each group's total with its view count, NULL where no view matched.

    This is the result of right-joining the ``cov = view_code`` rows of
    ``cov_counts`` to ``totals`` on the keys (NULL keys never match), computed
    as one conditional aggregate instead of a join.
    """
    views = F.count_if((F.col("cov") == view_code) & _keys_known(keys))
    out = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"), views.alias("views"))
    return out.withColumn("views", F.when(F.col("views") > 0, F.col("views")))


def reach(events: DataFrame, keys: Sequence[str] = CAMPAIGN_KEYS, numeric_campaigns: bool = False) -> DataFrame:
    """Exact distinct non-NULL users per group.

    ``numeric_campaigns`` keeps only campaign ids that read as a number of at
    most ten digits; the group keeps the original text.
    """
    if numeric_campaigns:
        events = events.where(reads_as_campaign_number(F.col("campaign")))
    return events.groupBy(*keys).agg(F.count_distinct("guid").alias("users"))


def campaign_reach(events: DataFrame, numeric_campaigns: bool = False) -> DataFrame:
    return reach(events, CAMPAIGN_KEYS, numeric_campaigns)


def user_event_counts(events: DataFrame) -> DataFrame:
    """Per day and user, the events that carry a campaign (possibly 0)."""
    return events.groupBy("date", "guid").agg(F.count("campaign").alias("events"))


def repeat_user_list(events: DataFrame) -> DataFrame:
    """User-days with more than one campaign-tagged event."""
    return user_event_counts(events).where(F.col("events") > 1)


def repeat_users(events: DataFrame) -> DataFrame:
    """Per day, users with more than one campaign-tagged event.

    Two events on one campaign qualify; a day where nobody qualifies has no row.
    """
    out = repeat_user_list(events).groupBy("date").agg(F.count("guid").alias("users"))
    return out.where(F.col("users") > 0)


def multi_campaign_users(events: DataFrame) -> DataFrame:
    """Per day, users seen in more than one distinct campaign."""
    per_user = (
        events.where(F.col("guid").isNotNull() & F.col("campaign").isNotNull())
        .groupBy("date", "guid")
        .agg(F.count_distinct("campaign").alias("campaigns"))
    )
    return (
        per_user.where(F.col("campaigns") > 1)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def report_order(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort descending on every key, NULLs after all values."""
    return report.orderBy(*[F.col(k).desc_nulls_last() for k in keys])


def preview(report: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in report order (a top-k, not a full sort)."""
    return report_order(report, keys).limit(n)


def daily_reports(events: DataFrame) -> dict[str, DataFrame]:
    """The four reports of a batch run, keyed by report name."""
    return {
        "campaign_engagement": campaign_engagement(events),
        "location_engagement": location_engagement(events),
        "campaign_reach": campaign_reach(events),
        "repeat_users": repeat_users(events),
    }


def stack_reports(reports: dict[str, DataFrame], extra: Sequence[str] = ()) -> DataFrame:
    """Stack reports into one frame with a ``report`` column.

    Columns a report lacks are NULL; ``extra`` columns (such as ``batch_id``)
    are carried in front.
    """
    parts = []
    for name, df in reports.items():
        cols = []
        for c in extra:
            cols.append(F.col(c))
        for c, t in STACK_COLUMNS:
            if c == "report":
                cols.append(F.lit(name).alias("report"))
            elif c in df.columns:
                cols.append(F.col(c).cast(t).alias(c))
            else:
                cols.append(F.lit(None).cast(t).alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restatement(published: DataFrame, arrived: DataFrame) -> DataFrame:
    """Views, clicks and users per day and campaign before and after ``arrived``
    joins the ``published`` events, for the groups that it changes on days that
    have published events."""
    both = published.select("date", "campaign", "guid", "cov", F.lit(1).alias("old")).unionByName(
        arrived.select("date", "campaign", "guid", "cov", F.lit(0).alias("old"))
    )
    view = (F.col("cov") == 0) & _keys_known(CAMPAIGN_KEYS)
    old = F.col("old") == 1
    # One row per user first: a user is then counted without a distinct.
    per_user = both.groupBy(*CAMPAIGN_KEYS, "guid").agg(
        F.count_if(old).alias("old_events"), F.count(F.lit(1)).alias("new_events"),
        F.count_if(old & view).alias("old_views"), F.count_if(view).alias("new_views"),
    )
    sums = ["old_events", "new_events", "old_views", "new_views"]
    user = F.col("guid").isNotNull()
    figures = per_user.groupBy(*CAMPAIGN_KEYS).agg(
        *[F.sum(c).alias(c) for c in sums],
        F.count_if(user & (F.col("old_events") > 0)).alias("old_users"), F.count_if(user).alias("new_users"),
    )
    day_events = F.sum("old_events").over(Window.partitionBy("date"))
    changed = figures.withColumn("day_events", day_events).where("day_events > 0 AND new_events > old_events")
    return changed.select(
        *CAMPAIGN_KEYS, "old_views", "new_views",
        (F.col("old_events") - F.col("old_views")).alias("old_clicks"),
        (F.col("new_events") - F.col("new_views")).alias("new_clicks"),
        "old_users", "new_users",
    )
