"""Lenient parsing of event text, checked case by case and against a plain
Python reading of every line of the sample files."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions.numbers import lenient_number, reads_as_campaign_number
from clickwise.operators.parse import parse_events
from clickwise.plans.records import run_parse_ad_log
from clickwise.schema import EVENT_FIELDS

NUMBER_CASES = [
    ("7", 7), (" 7 ", 7), ("007", 7), ("1.5", 1), ("-1.5", -1), (".5", 0), ("-.5", 0),
    ("+3", 3), ("1.", 1), ("1e3", None), ("", None), ("abc", None), ("NaN", None),
    ("9999999999", None), ("12345678901", None), ("\t12\r", 12), ("1.2.3", None),
    ("٣", None), ("-", None), (".", None), (None, None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "t string")
    got = [r[0] for r in df.select(lenient_number(F.col("t"), T.IntegerType())).collect()]
    assert got == [v for _, v in NUMBER_CASES]


def test_lenient_bigint_range(spark):
    df = spark.createDataFrame([("9999999999",), ("9223372036854775808",), ("-9223372036854775808",)], "t string")
    got = [r[0] for r in df.select(lenient_number(F.col("t"), T.LongType())).collect()]
    assert got == [9999999999, None, -9223372036854775808]


CAMPAIGN_CASES = [
    ("7", True), (" 7 ", True), ("007", True), ("1.5", True), ("-1.5", True), (".5", True),
    ("1e3", True), ("", False), ("abc", False), ("9999999999", True), ("12345678901", False),
    ("9999999999.4", True), ("9999999999.5", False), (None, False), ("1e10", False), ("12345.5", True),
]


def test_campaign_number_test(spark):
    df = spark.createDataFrame([(t,) for t, _ in CAMPAIGN_CASES], "t string")
    got = [bool(r[0]) for r in df.select(reads_as_campaign_number(F.col("t"))).collect()]
    assert got == [v for _, v in CAMPAIGN_CASES]


def test_message_shapes(spark):
    # Made-up lines: short, long, empty fields, a quote, and a NULL value.
    lines = [("1661040000\t1.2.3.4",), ("\t".join(["5"] * 30),), ('1\t"quoted\tx',), (None,), ("",)]
    rows = parse_events(spark.createDataFrame(lines, "line string"), "line", tz="UTC").collect()
    assert rows[0].time_log == 1661040000 and rows[0].ip == "1.2.3.4" and rows[0].guid is None
    assert rows[1].dl == 5 and rows[1].campaign == "5"
    assert rows[2].ip == '"quoted' and rows[2].user_agent == "x"
    assert all(v is None for v in rows[3])
    assert rows[4].ip is None and rows[4].time_log is None
    assert len(rows) == 5


_CTRL = "".join(chr(c) for c in range(0x21))
_PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def py_number(text, bits):
    if text is None:
        return None
    t = text.strip(_CTRL)
    if not _PLAIN.fullmatch(t):
        return None
    sign = -1 if t.startswith("-") else 1
    v = sign * int(t.lstrip("+-").split(".")[0] or "0")
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_parse(line):
    fields = line.split("\t") if line is not None else []
    out = []
    for i, (_, dtype) in enumerate(EVENT_FIELDS):
        raw = fields[i] if i < len(fields) else None
        if isinstance(dtype, T.StringType):
            out.append(raw)
        else:
            out.append(py_number(raw, 32 if isinstance(dtype, T.IntegerType) else 64))
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_matches_plain_python(spark, data_root, folder):
    data_dir = str(data_root / folder)
    parsed = run_parse_ad_log(spark, data_dir).collect()
    raw = spark.read.parquet(f"{data_dir}/ad_log_files.parquet").collect()
    assert len(parsed) == len(raw)
    expected = sorted((r.file_name, r.line_no) + py_parse(r.line) for r in raw)
    got = sorted(tuple(r) for r in parsed)
    assert got == expected


def test_event_day_edges(spark):
    from clickwise.functions.dates import epoch_day_parts, event_date

    # Made-up times: the last UTC second of year 9999, a millisecond value,
    # a negative time, and NULL; Etc/GMT-14 is a fixed UTC+14 zone.
    df = spark.createDataFrame(
        [(253402300799,), (1794481872000,), (-1,), (None,)], "t long"
    )
    utc = [tuple(r) for r in df.select(*epoch_day_parts(F.col("t"), "UTC")).collect()]
    assert utc == [(9999, 12, 31), (None, None, None), (1969, 12, 31), (None, None, None)]
    east = [tuple(r) for r in df.select(*epoch_day_parts(F.col("t"), "Etc/GMT-14")).collect()]
    assert east[0] == (None, None, None) and east[2] == (1970, 1, 1)
    parts = spark.createDataFrame(
        [(2026, 2, 29), (2024, 2, 29), (58733, 1, 1), (2026, 13, 1), (None, 1, 1), (0, 1, 1)],
        "y int, m int, d int",
    )
    got = [r[0] for r in parts.select(event_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    import datetime as dt

    assert got == [None, dt.date(2024, 2, 29), None, None, None, None]


def test_stratified_sample_with_own_fractions(spark):
    from clickwise.plans.maintenance import stratified_sample

    df = spark.createDataFrame([("a",)] * 200 + [("b",)] * 200 + [(None,)] * 50, "campaign string")
    out = stratified_sample(df, "campaign", 0.0, fractions={"a": 1.0}).collect()
    assert len(out) == 200 and {r.campaign for r in out} == {"a"}
