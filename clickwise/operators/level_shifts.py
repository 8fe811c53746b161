"""Days on which a campaign's daily volume changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PENALTY = 3.0


def stretches(counts: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Starts of the stretches that cut a series best, and its length at the end.

    Best means the smallest sum of squared deviations from the stretches' means, plus
    ``penalty * ln(n) * v`` for each stretch; v is half the mean squared difference of
    neighbouring values.  A best cut never lies inside a run of equal values, so only
    the ends of such runs are tried.
    """
    n = len(counts)
    values = counts - counts.mean()
    steps = np.diff(values)
    price = penalty * np.log(n) * (steps @ steps) / (2 * max(1, n - 1))
    cuts = np.concatenate([[0], np.flatnonzero(steps) + 1, [n]])
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)])[cuts] for x in (values, values**2))
    best, origin = np.zeros(len(cuts)), np.zeros(len(cuts), int)
    for end in range(1, len(cuts)):
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (cuts[end] - cuts[:end])
        total = best[:end] + spread + price
        origin[end] = total.argmin()
        best[end] = total[origin[end]]
    found = [len(cuts) - 1]
    while found[-1]:
        found.append(origin[found[-1]])
    return cuts[found[::-1]].tolist()


def campaign_level_shifts(events: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per campaign, the stretches of days with a steady number of events.

    A series covers the days from the campaign's first event to its last; days on which
    no campaign has events are left out.  ``change`` is a stretch's mean divided by the
    one before it, NULL for the first stretch and after a mean of 0.

    Events are counted before any series is gathered, so a task holds one number for
    each day of a campaign.
    """
    daily = events.where("campaign IS NOT NULL AND date IS NOT NULL").groupBy("campaign", "date").count()
    # One row for each calendar day.
    calendar = daily.select("date").distinct().withColumn("place", F.row_number().over(Window.orderBy("date")))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        first = series["place"].min()
        counts = np.zeros(series["place"].max() - first + 1)
        counts[series["place"] - first] = series["count"]
        bounds = stretches(counts, penalty)
        means = np.array([counts[a:b].mean() for a, b in zip(bounds, bounds[1:])])
        before = [None, *(float(m) for m in means[:-1])]
        return pd.DataFrame({
            "campaign": series["campaign"].iloc[0],
            "first": [int(first + a) for a in bounds[:-1]], "last": [int(first + b - 1) for b in bounds[1:]],
            "mean_events": means, "change": [m / b if b else None for m, b in zip(means, before)],
        })

    found = daily.join(calendar, "date").groupBy("campaign").applyInPandas(cut, "campaign string, first int, last int, mean_events double, change double")
    starts = calendar.select(F.col("place").alias("first"), F.col("date").alias("start_date"))
    ends = calendar.select(F.col("place").alias("last"), F.col("date").alias("end_date"))
    days = (F.col("last") - F.col("first") + 1).cast("long").alias("days")
    return found.join(starts, "first").join(ends, "last").select("campaign", "start_date", "end_date", days, "mean_events", "change")
