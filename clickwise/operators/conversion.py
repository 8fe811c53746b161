"""Credit for clicks, shared among the campaigns that users saw before clicking.

What a user sees up to a click, or up to the end of the log, is a path of campaigns.
All paths together give the chances of moving from one campaign to the next, to a click
or to the end.  A campaign's credit follows from the share of clicks that would be lost
if every walk that reaches it ended there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.dates import valid_epoch


def path_moves(events: DataFrame, view_code: int = 0, click_code: int = 1, slice_seconds: int = 3600) -> tuple[DataFrame, DataFrame]:
    """The moves of all paths and the campaigns on each path.

    Moves are counted by ``origin`` (NULL: start of a path) and ``target`` (NULL: a
    click).  The second table has one row for each path and campaign on it.

    A user's events are ordered within slices of time; one row for each slice carries
    the last event and the clicks so far over to the next, so that no window holds
    all events of a busy user.
    """
    usable = F.col("campaign").isNotNull() & (F.col("guid") != "") & valid_epoch(F.col("time_log")) & F.col("cov").isin(view_code, click_code)
    rows = events.where(usable).select(
        "guid", F.floor(F.col("time_log") / slice_seconds).alias("slice"), "time_log",
        (F.col("cov") == click_code).alias("click"), "campaign",
    )
    event = F.struct("time_log", "click", "campaign")
    slices = rows.groupBy("guid", "slice").agg(F.max(event).alias("last"), F.count_if("click").alias("clicks"))
    earlier = Window.partitionBy("guid").orderBy("slice")
    carried = slices.select(
        "guid", "slice", F.lag("last").over(earlier).alias("carried"),
        F.coalesce(F.sum("clicks").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("clicks_before"),
    )
    here = Window.partitionBy("guid", "slice").orderBy("time_log", "click", "campaign")
    placed = rows.select(
        "guid", "slice", "click", "campaign", F.lag(event).over(here).alias("previous"),
        F.count_if("click").over(here.rowsBetween(Window.unboundedPreceding, 0)).alias("clicks_here"),
    ).join(carried, ["guid", "slice"])
    previous = F.coalesce("previous", "carried")
    steps = placed.select(
        "guid", "click", "campaign", (F.col("clicks_before") + F.col("clicks_here")).alias("path"),
        F.when(~previous["click"], previous["campaign"]).alias("origin"),
    )
    # A click right after another click, or before any view, ends no path.
    moves = steps.where("NOT click OR origin IS NOT NULL").groupBy("origin", F.when(~F.col("click"), F.col("campaign")).alias("target")).count()
    return moves, steps.where("NOT click").select("guid", "path", "campaign").distinct()


def removal_effects(moves: list[tuple[str | None, str | None, int]]) -> tuple[dict[str, float], int]:
    """Per campaign the share of won walks that are lost without it, and the number
    of won paths.  No effects if no path was won.

    With N the expected visits between campaigns, a walk from the start reaches c with
    chance (start N)[c] / N[c, c], and wins from there with chance won[c].
    """
    names = sorted({target for _, target, _ in moves if target is not None})
    place = {name: i for i, name in enumerate(names)}
    between, start, won = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    for origin, target, n in moves:
        if origin is None:
            start[place[target]] = n
        elif target is None:
            won[place[origin]] = n
        else:
            between[place[origin], place[target]] = n
    clicks = int(won.sum())
    if not clicks:
        return {}, 0
    # Each view is entered once and left once; what doesn't go on is lost.
    visits = start + between.sum(axis=0)
    expected = np.linalg.inv(np.eye(len(names)) - between / visits[:, None])
    wins = expected @ (won / visits)
    start /= start.sum()
    effects = (start @ expected) / expected.diagonal() * wins / (start @ wins)
    return dict(zip(names, effects.tolist())), clicks


def conversion_path_credit(events: DataFrame) -> DataFrame:
    """Per campaign viewed: ``paths`` that contain it, its ``removal_effect`` and its
    ``credit``, a share of all won paths; both NULL if no path was won.

    Only the counted moves between campaigns reach the driver.  They grow with the
    number of campaigns, not with the events.
    """
    moves, on_path = path_moves(events)
    effects, clicks = removal_effects([tuple(r) for r in moves.collect()])
    total = sum(effects.values())
    shares = [(name, round(effect, 6), round(clicks * effect / total, 6)) for name, effect in effects.items()]
    found = events.sparkSession.createDataFrame(shares, "campaign string, removal_effect double, credit double")
    paths = on_path.groupBy("campaign").agg(F.count("*").alias("paths"))
    return paths.join(found, "campaign", "left").select("campaign", "paths", "removal_effect", "credit")
