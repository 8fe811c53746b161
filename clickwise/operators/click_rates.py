"""Click rates with intervals that allow for users who cause many events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Z_95 = 1.96


def click_rate_intervals(events: DataFrame, view_code: int = 0, click_code: int = 1) -> DataFrame:
    """Per campaign: events, clicks, users, click rate and its 95 % interval.

    Users, not events, count as independent: the standard error comes from each user's
    clicks beyond the expected ones.  It needs only sums over users, so two aggregations
    give the whole result.  Where nobody or everybody always clicked, that error is 0;
    the open end is then the exact bound for as many draws as there are users.
    """
    usable = F.col("campaign").isNotNull() & (F.col("guid") != "") & F.col("cov").isin(view_code, click_code)
    users = events.where(usable).groupBy("campaign", "guid").agg(F.count("*").alias("e"), F.count_if(F.col("cov") == click_code).alias("c"))
    e, c = F.col("e").cast("double"), F.col("c").cast("double")
    sums = users.groupBy("campaign").agg(
        F.sum("e").alias("events"), F.sum("c").alias("clicks"), F.count("*").alias("users"),
        F.sum(c * c).alias("cc"), F.sum(c * e).alias("ce"), F.sum(e * e).alias("ee"),
    ).withColumn("click_rate", F.col("clicks") / F.col("events"))
    rate = F.col("click_rate")
    margin = Z_95 * F.sqrt(F.greatest(F.lit(0.0), F.col("cc") - 2 * rate * F.col("ce") + rate * rate * F.col("ee"))) / F.col("events")
    certain = F.pow(F.lit(0.025), 1 / F.col("users"))
    low = F.when(rate == 1, certain).otherwise(F.greatest(F.lit(0.0), rate - margin))
    high = F.when(rate == 0, 1 - certain).otherwise(F.least(F.lit(1.0), rate + margin))
    return sums.select("campaign", "events", "clicks", "users", "click_rate", low.alias("low"), high.alias("high"))
