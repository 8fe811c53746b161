"""Parsing tab-separated ad event text into typed columns.

A line is split once at every tab, keeping empty fields; field ``i`` fills
event column ``i``.  Missing fields are NULL and extra fields are ignored, so
no line is ever rejected: a NULL line gives a row of NULLs.  String columns
keep the field text exactly; numeric columns use ``lenient_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions.dates import epoch_day_parts
from clickwise.functions.numbers import lenient_number
from clickwise.functions.text import utf8_text
from clickwise.schema import EVENT_FIELDS, HEADER_LINE

_FIELDS = "__fields"


def split_fields(text: Column) -> Column:
    """All tab-separated fields of ``text``, empty ones included."""
    return F.split(text, "\t", -1)


def field_value(fields: Column, position: int, dtype: T.DataType) -> Column:
    raw = F.get(fields, position)
    if isinstance(dtype, T.StringType):
        return raw
    return lenient_number(raw, dtype)


def parse_events(
    df: DataFrame, text_col: str, keep: Sequence[str] = (), tz: str | None = None
) -> DataFrame:
    """Replace ``text_col`` with the 25 event columns, carrying ``keep`` in front.

    With ``tz`` the lake's ``year``, ``month`` and ``day`` of ``time_log`` in
    that zone are added (NULL when the time is unknown or out of range).
    """
    staged = df.select(*keep, split_fields(F.col(text_col)).alias(_FIELDS))
    fields = F.col(_FIELDS)
    parsed = staged.select(
        *keep, *[field_value(fields, i, t).alias(n) for i, (n, t) in enumerate(EVENT_FIELDS)]
    )
    if tz is not None:
        parsed = parsed.select("*", *epoch_day_parts(F.col("time_log"), tz))
    return parsed


def decode_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Kafka records to text lines: the value decoded as UTF-8, metadata dropped."""
    return records.select(*keep, utf8_text(F.col("msg_value")).alias("line"))


def parse_records(records: DataFrame, tz: str = "UTC", keep: Sequence[str] = ()) -> DataFrame:
    """Kafka records straight to lake rows (25 event columns plus the day)."""
    return parse_events(decode_records(records, keep), "line", keep, tz)


def clean_file_lines(lines: DataFrame) -> DataFrame:
    """Lines of dropped files ready to parse: one trailing carriage return
    removed, empty lines and header lines skipped."""
    line = F.regexp_replace(F.col("line"), "\r\\z", "")
    return (
        lines.withColumn("line", line)
        .where((F.col("line") != "") & (F.col("line") != HEADER_LINE))
    )
