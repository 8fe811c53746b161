"""The fingerprint job against texts edited in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickwise.llm import jobs
from clickwise.llm.syncmers import as_text, likeness, sketch, with_anchors


def made_up(seed: int, n: int) -> str:
    return "".join(random.Random(seed).choices("abcdefgh é中🙂\n", k=n))


@pytest.mark.parametrize("sizes", [[0, 1, 2, 5, 11, 12, 13, 14, 15, 17, 20, 24, 30, 33, 60, 200, 900, 2500] * 3, [40], [3, 50], []])
def test_fingerprints_equal_those_of_edited_texts(spark, tmp_path, sizes):
    rows = [(7 * i - 20, made_up(i, n) if n else None) for i, n in enumerate(sizes)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.run_fingerprints(spark, str(tmp_path)).collect()}
    down = sorted(((i, t or "") for i, t in rows), reverse=True)
    texts = []
    for at, (doc_id, text) in enumerate(down):
        following, taken = down[(at + 1) % len(down)][1], len(text) // 3
        texts.append((doc_id, text, text[: len(text) - taken] + following[:taken], following))
    plain = spark.createDataFrame(texts, "doc_id bigint, own string, edited string, following string")
    for name in ("own", "edited", "following"):
        plain = with_anchors(plain, text_col=name, name=f"{name}_anchors").withColumn(f"{name}_print", sketch(F.col(f"{name}_anchors")))
    expected = plain.select("doc_id", F.length("own"), "edited", as_text(F.col("own_print")), as_text(F.col("edited_print")),
                            likeness(F.col("own_print"), F.col("edited_print")), likeness(F.col("own_print"), F.col("following_print"))).collect()
    assert len(found) == len(rows)
    for doc_id, length, edited, *rest in expected:
        assert tuple(found[doc_id]) == (doc_id, length, hashlib.sha256(edited.encode()).hexdigest(), *rest)


def test_rows_without_id_come_last(spark, tmp_path):
    rows = [(None, "x" * 30), (1, "a" * 30), (None, "x" * 30), (1, "a" * 30)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.run_fingerprints(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in found) == [(0, 30), (0, 30), (1, 30), (1, 30)]


def hashed(data: bytes, seed: int = 42) -> int:
    return (xxh64_intdigest(data, seed % (1 << 64)) + (1 << 63)) % (1 << 64) - (1 << 63)


def plain_anchors(text: str | None) -> list[tuple[int, int]]:
    """Place and hash of each anchor, straight from the definition."""
    flat, found = re.sub(r"[ \t\n\x0b\f\r]+", "", text or ""), []
    grams = [hashed(flat[i : i + 8].encode()) for i in range(len(flat) - 7)]
    for i in range(len(grams) - 4):
        run = grams[i : i + 5]
        pair = hashed(run[4].to_bytes(8, "little", signed=True), hashed(run[0].to_bytes(8, "little", signed=True)))
        found += [(i, pair)] * sum(end == min(run) and end < -(1 << 62) for end in (run[0], run[4]))
    return found or [(0, hashed(flat.encode()))] * bool(flat)


def test_anchors_and_sketches_follow_their_definition(spark):
    # Made-up texts: missing, blank, too short for a run, with equal grams side by side, and long.
    texts = [None, "", " \n\t", "ab", *(made_up(n, n) for n in (8, 11, 12, 13, 14, 15, 40, 3000, 30000)), "a" * 50, *(x * 40 for x in "bcdefgh"), "ab" * 30, "abcd" * 600]
    df = with_anchors(spark.createDataFrame(list(enumerate(texts)), "n int, text string")).select("n", "anchors", sketch(F.col("anchors")).alias("kept"))
    for n, anchors, kept in df.collect():
        expected = plain_anchors(texts[n])
        assert sorted(map(tuple, anchors)) == sorted(expected)
        first = {}
        for place, value in sorted(expected):
            first.setdefault(value >> 32, place)
        assert kept == [h << 32 | first[h] for h in sorted(first)][: max(64, -(-len(first) // 16))]


def test_fingerprints_are_sorted_by_value(spark):
    """Not by an expression that is interpreted for each pair of anchors."""
    df = with_anchors(spark.createDataFrame([("x",)], "text string"))
    kept = sketch(F.col("anchors"))
    plan = df.select(likeness(kept, kept))._jdf.queryExecution().optimizedPlan().toString()
    assert "sort_array(" in plan and "array_sort(" not in plan
