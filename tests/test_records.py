"""Record checks against plain Python readings of the same records."""

from __future__ import annotations

from collections import defaultdict

import pytest

from clickwise.plans import records
from clickwise.schema import EVENT_FIELDS, NUMERIC_POSITIONS
from pyspark.sql import types as T
from tests.test_parse import py_number


def _records(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/ad_messages.parquet").collect()
    uniq = {}
    for r in rows:
        uniq[(r.topic, r.kafka_partition, r.kafka_offset)] = r
    return uniq


def _py_validate(value: bytes | None):
    if value is None:
        return None, ["null_value"]
    problems = []
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        problems.append("bad_utf8")
        text = bytes(value).decode("utf-8", errors="replace")
    fields = text.split("\t")
    if len(fields) != len(EVENT_FIELDS):
        problems.append("field_count")
    t = py_number(fields[0], 64)
    if t is None or not (-62135596800 <= t <= 253402300799):
        problems.append("bad_time")
    for pos in NUMERIC_POSITIONS:
        if pos == 0 or pos >= len(fields):
            continue
        bits = 32 if isinstance(EVENT_FIELDS[pos][1], T.IntegerType) else 64
        if fields[pos] != "" and py_number(fields[pos], bits) is None:
            problems.append("bad_number")
            break
    return len(fields), problems


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_python(spark, data_root, folder):
    data_dir = str(data_root / folder)
    expected = {}
    for key, r in _records(spark, data_dir).items():
        count, problems = _py_validate(r.msg_value)
        expected[key] = (count, problems, not problems)
    got = {
        (r.topic, r.kafka_partition, r.kafka_offset): (r.field_count, list(r.problems), r.valid)
        for r in records.run_validate_messages(spark, data_dir).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_offset_gaps_match_python(spark, data_root, folder):
    data_dir = str(data_root / folder)
    offsets = defaultdict(set)
    for (topic, part, off) in _records(spark, data_dir):
        if off is not None:
            offsets[(topic, part)].add(off)
    expected = set()
    for key, offs in offsets.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                expected.add(key + (a + 1, b - 1, b - a - 1))
    got = {tuple(r) for r in records.run_offset_gaps(spark, data_dir).collect()}
    assert got == expected


def test_offset_gaps_across_ranges(spark):
    # Made-up offsets spanning several offset ranges, with gaps inside and between ranges.
    from pyspark.sql import functions as F
    from clickwise.operators.records import offset_gaps

    offs = [0, 1, 2, 5, 6, 15, 16, 40, 41, 42, 43]
    df = spark.createDataFrame([("t", 0, o) for o in offs] + [("t", 0, 5)], "topic string, kafka_partition int, kafka_offset long")
    got = sorted(tuple(r) for r in offset_gaps(df, bucket_size=8).collect())
    assert got == [("t", 0, 3, 4, 2), ("t", 0, 7, 14, 8), ("t", 0, 17, 39, 23)]
    assert F is not None


def test_decode_keeps_text(spark, sf_small):
    got = {(r.topic, r.kafka_partition, r.kafka_offset): r.line for r in records.run_decode_messages(spark, sf_small).collect()}
    for key, r in _records(spark, sf_small).items():
        line = None if r.msg_value is None else bytes(r.msg_value).decode("utf-8", errors="replace")
        assert got[key] == line


def test_backfill_loads_each_line_once(spark, sf_small):
    rows = records.run_file_backfill_ingest(spark, sf_small).collect()
    keys = [(r.file_name, r.line_no) for r in rows]
    assert len(keys) == len(set(keys))
    raw = spark.read.parquet(f"{sf_small}/ad_log_files.parquet").collect()
    header = "\t".join(n for n, _ in EVENT_FIELDS)
    wanted = {(r.file_name, r.line_no) for r in raw
              if r.line.removesuffix("\r") not in ("", header)}
    assert set(keys) == wanted


def test_backfill_stopped_after_the_lake_append_loads_nothing_twice(spark, sf_small, tmp_path):
    from clickwise.sources.files import read_file_lines

    lines, lake = read_file_lines(spark, sf_small), str(tmp_path / "lake")
    records.backfill_lines(lines, lake, str(tmp_path / "ledger"))
    rows = spark.read.parquet(lake).count()
    # The state that a load leaves when it stops before its files are listed as loaded.
    halfway = str(tmp_path / "halfway")
    spark.read.parquet(str(tmp_path / "ledger" / "started")).write.parquet(f"{halfway}/started")
    records.backfill_lines(lines, lake, halfway)
    assert spark.read.parquet(lake).count() == rows > 0


def test_validation_can_run_again_on_its_output_folder(spark, sf_small, tmp_path):
    from clickwise.sources.messages import read_messages

    counts = [records.validate_and_route(read_messages(spark, sf_small), str(tmp_path)).count() for _ in range(2)]
    assert counts[0] == counts[1] > 0


def test_dropped_text_files_read_with_line_numbers(spark, tmp_path):
    from clickwise.operators.parse import clean_file_lines, parse_events
    from clickwise.sources.files import read_dropped_files

    header = "\t".join(n for n, _ in EVENT_FIELDS)
    # Made-up dropped files: one with a header and CRLF endings, one plain with a blank line.
    a = tmp_path / "a.tsv"
    a.write_bytes((header + "\r\n1661040000\t1.1.1.1\r\n1661040060\t2.2.2.2\r\n").encode())
    b = tmp_path / "b.tsv"
    b.write_bytes("1661040120\t3.3.3.3\n\n1661040180\t4.4.4.4".encode())
    lines = read_dropped_files(spark, [str(a), str(b)])
    raw = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line) for r in lines.collect() if r.line != "")
    assert raw[0] == ("a.tsv", 1, header + "\r")
    assert ("b.tsv", 3, "1661040180\t4.4.4.4") in raw
    parsed = parse_events(clean_file_lines(lines), "line", keep=["file_name", "line_no"], tz="UTC").collect()
    assert sorted((r.line_no, r.time_log, r.ip) for r in parsed) == [
        (1, 1661040120, "3.3.3.3"), (2, 1661040000, "1.1.1.1"), (3, 1661040060, "2.2.2.2"), (3, 1661040180, "4.4.4.4"),
    ]
