"""Users who visit the same sites as those who clicked a campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIENCE_SIZE = 1000


def lookalike_users(events: DataFrame, campaign: str | None = None, audience_size: int = AUDIENCE_SIZE, click_code: int = 1) -> DataFrame:
    """The ``audience_size`` users most like a campaign's clickers who never clicked it.

    Users are compared by their events on each site: ``score`` is the cosine between a
    user's counts and those of all clickers together.  Without ``campaign``, the one
    with the most clicks is taken.  No clicks give no rows.

    Each user is compared with one summed profile, never with other users.
    """
    rows = events.where("guid != '' AND domain != ''")
    if campaign is None:
        clicks = rows.where((F.col("cov") == click_code) & F.col("campaign").isNotNull()).groupBy("campaign").count()
        most = clicks.orderBy(F.desc("count"), "campaign").first()
        campaign = most.campaign if most else None
    clicked = F.count_if((F.col("cov") == click_code) & (F.col("campaign") == campaign))
    visits = rows.groupBy("guid", "domain").agg(F.count("*").cast("double").alias("n"), clicked.alias("clicks"))
    clickers = visits.groupBy("guid").agg(F.sum("clicks").alias("clicks")).where("clicks > 0").select("guid")
    target = visits.join(clickers, "guid", "left_semi").groupBy("domain").agg(F.sum("n").alias("wanted"))
    length = target.agg(F.sqrt(F.sum(F.col("wanted") * F.col("wanted"))).alias("length"))
    # The length is a single row.
    shared = visits.join(target, "domain", "left").groupBy("guid").agg(
        F.sum("clicks").alias("clicks"), F.coalesce(F.sum(F.col("n") * F.col("wanted")), F.lit(0.0)).alias("product"), F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("own"),
    ).where("clicks = 0").join(F.broadcast(length), F.col("length") > 0)
    scored = shared.select("guid", F.round(F.col("product") / F.col("own") / F.col("length"), 6).alias("score"))
    order = [F.desc("score"), F.asc("guid")]
    best = scored.orderBy(*order).limit(audience_size)
    return best.select(F.lit(campaign).cast("string").alias("campaign"), F.row_number().over(Window.orderBy(*order)).alias("rank"), "guid", "score")
