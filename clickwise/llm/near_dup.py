"""Near-duplicate documents: MinHash buckets, exact checks, connected groups.

Each document is a set of word shingles.  One-permutation hashing spreads the
set over 160 bins and keeps the smallest hash of each; an empty bin borrows
from a bin that a second hash picks ("optimal densification"), so that bins of
two sets agree with the probability of their Jaccard similarity.  Five bins
form a band, and documents that agree in one of the 32 bands share a bucket.
At a similarity of 0.8 a pair shares no bucket once in about 300,000 cases.

Inside a bucket all documents are compared with the smallest one, a star
instead of all pairs, and confirmed links merge documents into groups.  A star
misses a link between two documents that are both unlike its centre.  So where
the documents around a centre still fall into several groups, their shingles are
put in order of rarity.  Two sets as alike as asked have one of their rarest
shingles in common, early in both orders, and only such pairs of different groups are
compared: every link is found, and common wording alone makes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickwise.llm.batches import in_batches, rows_of
from clickwise.llm.shingles import mix, shingle_set
from clickwise.operators.graph import connected_components, stored
from clickwise.session import remove_own, scratch_dir

BANDS = 32
ROWS = 5
_SLICES = 64
_BINS = BANDS * ROWS
_EDGES = (np.arange(_BINS, dtype=np.float64) * (2.0**64 / _BINS)).astype(np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash in each bin of a sorted, non-empty set, densified."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.diff(at, append=len(shingles)) > 0
    source, empty, attempt = np.arange(_BINS), np.flatnonzero(~filled), 0
    while len(empty):
        attempt += 1
        pick = (mix(empty.astype(np.uint64), attempt) % np.uint64(_BINS)).astype(np.int64)
        source[empty] = pick
        empty = empty[~filled[pick]]
    return shingles[at[source]]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature(shingles).reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(31) + row)
    return keys.view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc_id, text in rows_of(batches):
                found = shingle_set(text, words)
                yield (doc_id, len(found), xxh3_128_digest(found.tobytes()), band_keys(found)) if len(found) else (doc_id, 0, None, None)

        return in_batches(rows(), schema)

    return docs.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the similarity."""
    sides = (
        pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = lru_cache(maxsize=4)(lambda text: shingle_set(text, words))

        def links():
            for a, b, text_a, text_b in rows_of(batches):
                x, y = centre(text_a), shingle_set(text_b, words)
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    yield a, b

        return in_batches(links(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return sides.mapInArrow(check, "a bigint, b bigint")


def _left_out(members: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """Pairs (a, b) that may be links between different groups, among the
    documents around a centre whose documents form several groups."""
    around = members.select(F.col("centre.set_id").alias("centre"), "set_id").distinct().join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left").select("centre", "set_id", F.coalesce("component", "set_id").alias("component"))
    mixed = around.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")).where("low != high AND size > 2")
    # A centre may have very many documents: they are dealt over slices.
    sliced = around.withColumn("slice", F.pmod(F.hash("set_id"), F.lit(_SLICES)))
    wanted = mixed.select("centre", F.explode(F.sequence(F.lit(0), F.lit(_SLICES - 1))).alias("slice"))
    left = sliced.join(wanted, ["centre", "slice"]).select("set_id", "component").distinct().join(texts, "set_id").select("set_id", "component", "text")
    schema = pa.schema([("set_id", pa.int64()), ("component", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((set_id, component, shingle_set(text, words).view(np.int64)) for set_id, component, text in rows_of(batches)), schema)

    left = stored(left.mapInArrow(sets, "set_id bigint, component bigint, shingles array<bigint>"), f"{folder}/left")
    single = left.select("set_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = single.groupBy("shingle").agg(F.count("*").alias("spread")).where("spread > 1")
    # Shingles of one document alone come first in its order and can't match.
    shared = single.join(spread, "shingle")
    own = Window.partitionBy("set_id")
    placed = shared.withColumn("place", F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("spread", "shingle")))
    rare = stored(placed.where(100 * (F.col("n") - F.col("place") + 1) >= percent * F.col("n")), f"{folder}/rare")
    a, b = rare.alias("a"), rare.alias("b")
    # What both can still share from here on must be enough.
    most = 1 + F.least(F.expr("a.n - a.place"), F.expr("b.n - b.place"))
    enough = most * (100 + percent) >= percent * F.expr("a.n + b.n")
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.set_id") < F.col("b.set_id")) & (F.col("a.component") != F.col("b.component")) & enough).select(
        F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through other documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the
    group) and ``kept`` (true for that one).  A text shorter than a shingle is
    one shingle.  NULL, empty and blank texts have none and are linked with
    nothing.  Rows without an id can't be named in a group: their component is
    NULL and they are kept.  Repeated ids with equal texts count as one
    document, each row with the same result.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "near-duplicates")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(rows, shingle_words), f"{folder}/sketches")
    named = sketches.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    # Equal sets are one node of the graph, named by their smallest document.
    sets = stored(named.groupBy("set_key").agg(F.min("doc_id").alias("set_id")), f"{folder}/sets")
    heads = named.join(sets, "set_key").where("doc_id = set_id").select("set_id", "n_shingles", "bands").dropDuplicates(["set_id"])
    buckets = heads.select("set_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min(F.struct("set_id", "n_shingles")).alias("centre"), F.count("*").alias("size")).where("size > 1")
    members = stored(buckets.join(shared, "bucket").select("bucket", "set_id", "n_shingles", "centre"), f"{folder}/members")
    texts = stored(
        rows.withColumnRenamed("doc_id", "set_id").join(members.select("set_id").distinct(), "set_id")
        .dropDuplicates(["set_id"]), f"{folder}/texts")

    alike = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    star = members.where(F.col("set_id") != F.col("centre.set_id")).where(alike(F.col("n_shingles"), F.col("centre.n_shingles")))
    pairs = star.select(F.col("centre.set_id").alias("a"), F.col("set_id").alias("b")).distinct()
    links = stored(_confirmed(pairs, texts, shingle_words, percent), f"{folder}/links-0")
    groups = connected_components(links, f"{folder}/groups-0")

    more = stored(_left_out(members, groups, texts, shingle_words, percent, folder), f"{folder}/pairs-1")
    rest = stored(_confirmed(more, texts, shingle_words, percent), f"{folder}/links-1")
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(rest), f"{folder}/groups-1")

    named_sets = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_key", F.coalesce("component", "set_id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(named_sets, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    result = stored(found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))), scratch_dir(spark, "near-duplicate-groups"))
    remove_own(spark, folder)
    return result
