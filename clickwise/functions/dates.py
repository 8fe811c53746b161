"""Event time and event day.

``time_log`` holds epoch seconds.  A few producers send milliseconds, which
would land tens of thousands of years in the future; any time whose UTC year
is outside 1..9999 is treated as unknown, so its day is NULL rather than an
error.  All expressions here are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
SECONDS_PER_DAY = 86400
# Unix day numbers of 0001-01-01 and 9999-12-31.
MIN_UNIX_DAY = -719162
MAX_UNIX_DAY = 2932896


def valid_epoch(seconds: Column) -> Column:
    """True when ``seconds`` is non-NULL with a UTC year in 1..9999."""
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def event_time(seconds: Column) -> Column:
    """Event time as a timestamp, NULL outside years 1..9999."""
    return F.when(valid_epoch(seconds), F.timestamp_seconds(seconds))


def event_hour_start(seconds: Column) -> Column:
    """Start of the UTC hour holding ``seconds`` (a tumbling 1-hour window)."""
    return F.when(
        valid_epoch(seconds), F.timestamp_seconds(F.floor(seconds / 3600) * 3600)
    )


def utc_day(seconds: Column) -> Column:
    """UTC calendar day of ``seconds``, NULL outside years 1..9999."""
    return F.when(
        valid_epoch(seconds),
        F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int")),
    )


def local_day(seconds: Column, tz: str) -> Column:
    """Calendar day of ``seconds`` as wall-clock time in ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        return utc_day(seconds)
    # Widen the guard by two days so that shifting into the zone cannot
    # overflow; the year check below then drops years 0 and 10000.
    guard = seconds.between(
        MIN_EPOCH_SECONDS - 2 * SECONDS_PER_DAY, MAX_EPOCH_SECONDS + 2 * SECONDS_PER_DAY
    )
    utc_wall = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))
    return F.when(guard & F.year(local).between(1, 9999), local)


def local_hour(seconds: Column, tz: str) -> Column:
    """Hour of day, 0..23, of ``seconds`` as wall-clock time in ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        return F.when(
            valid_epoch(seconds), F.floor(F.pmod(seconds, SECONDS_PER_DAY) / 3600).cast("int")
        )
    utc_wall = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(valid_epoch(seconds), F.hour(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)))


def epoch_day_parts(seconds: Column, tz: str = "UTC") -> list[Column]:
    """``year``, ``month`` and ``day`` of ``seconds`` in ``tz`` (all NULL together)."""
    day = local_day(seconds, tz)
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
    ]


def event_date(year: Column, month: Column, day: Column) -> Column:
    """The day ``year-month-day``; NULL if a part is NULL, the parts form no
    valid day, or the year is outside 1..9999.  Never raises."""
    plausible = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    first = F.make_date(year, month, F.lit(1))
    candidate = F.date_add(first, day - 1)
    return F.when(plausible, F.when(F.month(candidate) == month, candidate))
