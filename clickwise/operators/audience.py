"""Audience measures: active users, reach, frequency, retention, overlap,
sessions and rankings.

Inputs are lake rows with ``date`` (``sources.lake.with_date``).  Users are
guid values compared as exact text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.dates import valid_epoch
from clickwise.functions.text import site_name
from clickwise.operators.ranking import top_k
from clickwise.operators.reports import LOCATION_KEYS, reach

SESSION_GAP_SECONDS = 1800
# Words that automated clients carry in their agent text.
AGENT_WORDS = ("bot", "crawler", "spider")


def _known_user():
    return F.col("guid").isNotNull() & (F.col("guid") != "")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Events and distinct non-NULL users per day."""
    return events.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("guid").alias("users")
    )


def campaign_location_reach(events: DataFrame) -> DataFrame:
    return reach(events, LOCATION_KEYS)


def campaign_frequency_histogram(events: DataFrame) -> DataFrame:
    """Per day and campaign, how many users had exactly n events (n = frequency)."""
    per_user = (
        events.where(F.col("guid").isNotNull())
        .groupBy("date", "campaign", "guid")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return per_user.groupBy("date", "campaign", "frequency").agg(F.count(F.lit(1)).alias("users"))


def frequency_cap_breaches(events: DataFrame, cap: int = 2) -> DataFrame:
    """Per day and campaign, users who saw the campaign more than ``cap``
    times and the events beyond the cap: the audit behind frequency capping.
    Groups without a breach have no row."""
    per_user = (
        events.where(F.col("guid").isNotNull() & (F.col("guid") != ""))
        .groupBy("date", "campaign", "guid")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > cap)
    )
    return per_user.groupBy("date", "campaign").agg(
        F.count(F.lit(1)).alias("users_over_cap"),
        F.sum(F.col("n") - cap).cast("long").alias("excess_events"),
        F.max("n").alias("max_frequency"),
    )


def campaigns_per_user_distribution(events: DataFrame) -> DataFrame:
    """Per day, how many users were reached by exactly n distinct campaigns."""
    per_user = (
        events.where(F.col("guid").isNotNull())
        .groupBy("date", "guid")
        .agg(F.count_distinct("campaign").alias("campaigns"))
    )
    return per_user.groupBy("date", "campaigns").agg(F.count(F.lit(1)).alias("users"))


def new_users_per_day(events: DataFrame) -> DataFrame:
    """Per day: active users, users first seen in the lake that day, and users
    the log flags as new (``guid_is_new = 1`` on some row that day)."""
    user_days = (
        events.where(_known_user() & F.col("date").isNotNull())
        .groupBy("guid", "date")
        .agg(F.max(F.col("guid_is_new") == 1).alias("flagged"))
    )
    first = F.min("date").over(Window.partitionBy("guid"))
    marked = user_days.withColumn("first_date", first)
    return marked.groupBy("date").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("date") == F.col("first_date")).alias("first_seen"),
        F.count_if(F.col("flagged")).alias("flagged_new"),
    )


def campaign_retention(events: DataFrame) -> DataFrame:
    """Of a campaign's users on a day, those active (in any campaign) the next
    day, and within the next seven days.

    Each distinct (user, day, campaign) row learns the user's next active day
    from a window over that user's rows ordered by day (the smallest day
    after its own); the window holds at most campaigns x days rows per user,
    bounded by the campaign vocabulary, not by traffic.  One scan, no join.
    """
    rows = events.where(_known_user() & F.col("date").isNotNull())
    reached = rows.select("date", "campaign", "guid").distinct()
    later = (
        Window.partitionBy("guid")
        .orderBy(F.unix_date(F.col("date")).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    marked = reached.withColumn("next_date", F.min("date").over(later))
    gap = F.datediff(F.col("next_date"), F.col("date"))
    return marked.groupBy("date", "campaign").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(gap == 1).alias("next_day"),
        F.count_if(gap <= 7).alias("within_7_days"),
    )


def rolling_reach(events: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users per campaign over the ``days`` days ending on each day
    the campaign has rows.

    A user enters a campaign's reach on each day with an event and leaves it
    ``days`` days later, or on the next day with an event, where they enter
    again.  So each distinct (campaign, user, day) is held once, whatever
    ``days`` is, and the running sum of entries less exits counts the users.
    """
    rows = events.where(F.col("date").isNotNull())
    distinct_rows = rows.select("date", "campaign", "guid").distinct()
    by_user = Window.partitionBy("campaign", "guid").orderBy("date")
    leaves = F.least(F.date_add("date", days), F.lead("date").over(by_user))
    known = F.col("guid").isNotNull().cast("long")
    enters = F.struct("date", known.alias("change"), F.lit(True).alias("active"))
    exits = F.struct(leaves.alias("date"), (-known).alias("change"), F.lit(False).alias("active"))
    changes = distinct_rows.select("campaign", F.array(enters, exits).alias("both")).select("campaign", F.inline("both"))
    daily = changes.groupBy("date", "campaign").agg(F.sum("change").alias("change"), F.max("active").alias("active"))
    col = f"users_{days}d"
    so_far = F.sum("change").over(Window.partitionBy("campaign").orderBy("date"))
    return daily.withColumn(col, so_far).where(F.col("active")).select("date", "campaign", col)


def campaign_overlap(events: DataFrame) -> DataFrame:
    """Per day, pairs of campaigns (a < b by code point) with shared users.

    Users are first reduced to their day's campaign set and identical sets are
    counted together, so pairs are generated once per distinct set (weighted by
    its user count), not once per user; a set's pairs are bounded by the
    campaign vocabulary.
    """
    rows = events.where(
        _known_user() & F.col("date").isNotNull() & F.col("campaign").isNotNull()
    )
    sets = rows.groupBy("date", "guid").agg(F.array_sort(F.collect_set("campaign")).alias("cs"))
    sets = sets.where(F.size("cs") > 1)
    weighted = sets.groupBy("date", "cs").agg(F.count(F.lit(1)).alias("n"))
    # First campaign, then second: pairs stream out, a set's pairs are never one value.
    firsts = weighted.select("date", "n", "cs", F.posexplode("cs").alias("i", "campaign_a"))
    later = F.slice("cs", F.col("i") + 2, F.size("cs"))
    pairs = firsts.select("date", "n", "campaign_a", F.explode(later).alias("campaign_b"))
    return pairs.groupBy("date", "campaign_a", "campaign_b").agg(F.sum("n").alias("shared_users"))


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, slice_seconds: int = 3600) -> DataFrame:
    """Sessions per user: a new session starts after ``gap_seconds`` or more
    without events.

    Sessions are first cut inside (user, time slice) groups, so a very active
    user is spread over many tasks; the slice-local pieces (few per slice)
    are then chained across slice boundaries with a window over each user's
    pieces.  Distinct campaigns are counted by joining events back to their
    session, never by collecting a session's campaigns into one value.
    """
    rows = events.where(_known_user() & valid_epoch(F.col("time_log"))).select(
        "guid", "time_log", "campaign", F.floor(F.col("time_log") / slice_seconds).alias("slice")
    )
    w = Window.partitionBy("guid", "slice").orderBy("time_log")
    prev = F.lag("time_log").over(w)
    starts = rows.withColumn(
        "new", F.when(prev.isNull() | (F.col("time_log") - prev >= gap_seconds), 1).otherwise(0)
    )
    local = starts.withColumn("local_id", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("guid", "slice", "local_id").agg(
        F.min("time_log").alias("start"),
        F.max("time_log").alias("end"),
        F.count(F.lit(1)).alias("events"),
    )
    chain = Window.partitionBy("guid").orderBy("start")
    prev_end = F.lag("end").over(chain)
    chained = pieces.withColumn(
        "new", F.when(prev_end.isNull() | (F.col("start") - prev_end >= gap_seconds), 1).otherwise(0)
    ).withColumn("session_id", F.sum("new").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = chained.groupBy("guid", "session_id").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("events").alias("events"),
    )
    piece_session = chained.select("guid", "slice", "local_id", "session_id")
    campaigns = (
        local.join(piece_session, ["guid", "slice", "local_id"])
        .groupBy("guid", "session_id")
        .agg(F.count_distinct("campaign").alias("campaigns"))
    )
    out = sessions.join(campaigns, ["guid", "session_id"])
    return out.select(
        "guid",
        F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"),
        F.col("events").cast("long").alias("events"),
        F.col("campaigns").cast("long").alias("campaigns"),
    )


def campaign_daily_rank(events: DataFrame) -> DataFrame:
    """Per day, each campaign's dense rank by views and its rank the day before.

    The rank is a window per day (one row per campaign); the previous day's
    rank is a lag over each campaign's days, taken only when that row is
    exactly the day before.
    """
    views = (
        events.where(F.col("date").isNotNull() & F.col("campaign").isNotNull())
        .groupBy("date", "campaign")
        .agg(F.count_if(F.col("cov") == 0).alias("views"))
    )
    ranked = views.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("date").orderBy(F.desc("views")))
    )
    by_campaign = Window.partitionBy("campaign").orderBy("date")
    prev_date = F.lag("date").over(by_campaign)
    prev_rank = F.when(prev_date == F.date_sub(F.col("date"), 1), F.lag("rank").over(by_campaign))
    return ranked.select(
        "date", "campaign", "views", F.col("rank").cast("int"), prev_rank.cast("int").alias("prev_rank")
    )


def top_campaigns_per_location(events: DataFrame, k: int = 3) -> DataFrame:
    """Per day and location, the ``k`` campaigns with the most views."""
    views = (
        events.where(
            F.col("date").isNotNull() & F.col("location").isNotNull() & F.col("campaign").isNotNull()
        )
        .groupBy("date", "location", "campaign")
        .agg(F.count_if(F.col("cov") == 0).alias("views"))
        .where(F.col("views") > 0)
    )
    top = top_k(views, ["date", "location"], [F.desc("views"), F.asc("campaign")], k, ["campaign"])
    return top.select("date", "location", F.col("rank").cast("int"), "campaign", "views")


def top_domains_by_reach(events: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` sites that showed ads to the most distinct users."""
    rows = events.where(F.col("date").isNotNull()).withColumn("site", site_name(F.col("domain")))
    rows = rows.where(F.col("site").isNotNull())
    users = rows.groupBy("date", "site").agg(
        F.count_distinct(F.when(_known_user(), F.col("guid"))).alias("users")
    )
    top = top_k(users, ["date"], [F.desc("users"), F.asc("site")], k, ["site"])
    return top.select("date", F.col("rank").cast("int"), F.col("site").alias("domain"), "users")


def top_ips_per_day(events: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the ``k`` client addresses with the most events."""
    rows = events.where(F.col("date").isNotNull() & F.col("ip").isNotNull() & (F.col("ip") != ""))
    per_ip = rows.groupBy("date", "ip").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("guid").alias("users")
    )
    top = top_k(per_ip, ["date"], [F.desc("events"), F.asc("ip")], k, ["ip"])
    return top.select("date", F.col("rank").cast("int"), "ip", "events", "users")


def bot_traffic_share(events: DataFrame, agent_words: Sequence[str] = AGENT_WORDS, top_n: int = 20) -> DataFrame:
    """Per day, the share of events that look automated: the agent text holds
    one of ``agent_words`` (ASCII letters in any case), or the address is among
    the day's ``top_n`` busiest.

    Events are counted once per day and address; an address's events without an
    agent word are what it adds to the day's flagged agents.
    """
    by_agent = F.col("user_agent").rlike("(?i)" + "|".join(map(re.escape, agent_words)))
    per_ip = (
        events.where(F.col("date").isNotNull())
        .groupBy("date", "ip")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(by_agent).alias("agent_events"))
    )
    busiest = top_k(per_ip.where(F.col("ip") != ""), ["date"], [F.desc("events"), F.asc("ip")], top_n, ["ip"])
    by_address = busiest.groupBy("date").agg(
        F.sum("events").alias("address_events"),
        F.sum(F.col("events") - F.col("agent_events")).alias("address_only"),
    )
    per_day = per_ip.groupBy("date").agg(F.sum("events").alias("events"), F.sum("agent_events").alias("agent_events"))
    flagged = per_day.join(by_address, "date", "left").na.fill(0, ["address_events", "address_only"])
    bot_events = F.col("agent_events") + F.col("address_only")
    return flagged.select(
        "date", "events", "agent_events", "address_events",
        bot_events.alias("bot_events"), (bot_events / F.col("events")).alias("bot_share"),
    )


def campaign_reach_curve(events: DataFrame) -> DataFrame:
    """How a campaign's reach builds up: per day, users it had not reached
    before, and its distinct users and events so far.

    A user counts on the day of their first event in the campaign, so the
    running sum over a campaign's days is its exact number of distinct users.
    """
    rows = events.where(F.col("date").isNotNull())
    per_day = rows.groupBy("date", "campaign").agg(F.count(F.lit(1)).alias("events"))
    first_days = rows.where(F.col("guid").isNotNull()).groupBy("campaign", "guid").agg(F.min("date").alias("date"))
    reached = first_days.groupBy("date", "campaign").agg(F.count(F.lit(1)).alias("new_users"))
    daily = (
        per_day.withColumn("new_users", F.lit(0).cast("long"))
        .unionByName(reached.withColumn("events", F.lit(0).cast("long")))
        .groupBy("date", "campaign")
        .agg(F.sum("new_users").alias("new_users"), F.sum("events").alias("events"))
    )
    so_far = Window.partitionBy("campaign").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "date", "campaign", "new_users",
        F.sum("new_users").over(so_far).alias("users_to_date"),
        F.sum("events").over(so_far).alias("events_to_date"),
    )
