"""Find passages of benchmark items inside documents.

Texts are read as lower-cased words of letters and digits.  Every word
position of a document starts a window of five words.  A window's SimHash is a
64-bit fingerprint in which each bit is the majority vote of its words' hashes.
Item windows are indexed by each of the four 16-bit blocks of their
fingerprint: two fingerprints that differ in at most three bits agree in at
least one block, so the index misses none within that radius.  The stretch of
the document that lines up with the item is then compared exactly: the share of
the item's five-word shingles found there, each weighted by how few items have
it, must reach 0.8.

An item is indexed by its rarest windows that together weigh more than a fifth
of all.  A passage that lacks all of these is below 0.8, and an unchanged window
has an equal fingerprint, so each passage at 0.8 is compared, with probability
1, however many words were changed and wherever they stand.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.batches import in_batches, rows_of
from clickwise.llm.shingles import mix, plain_words, shingle_hashes, stretches
from clickwise.operators.graph import stored
from clickwise.session import scratch_dir

RADIUS = 3
_BLOCKS = RADIUS + 1
SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
ITEMS_AT_ONCE = 5_000
"""Items sent to the executors at once; more take further passes."""
_SLACK = 4
_COMPARED = 1 << 18


def votes(words: np.ndarray) -> np.ndarray:
    """Running sums of the words' hash bits: 64 counters of eight bits in eight
    integers.  Counters may run over into the next one, yet the difference of
    two sums is exact for up to 255 words."""
    bits = np.unpackbits(mix(words, 3).view(np.uint8)).view(np.uint64).reshape(-1, 8)
    sums = np.zeros((len(words) + 1, 8), np.uint64)
    np.cumsum(bits, axis=0, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the window of ``size`` words (at most 255) from each word on."""
    return np.packbits((sums[size:] - sums[:-size]).view(np.uint8).ravel() > size // 2).view(np.uint64)


def _blocks(prints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(prints).view(np.uint16).reshape(-1, _BLOCKS)


@dataclass
class ItemIndex:
    """Items' shingle weights and, for each window length (five words, or the
    whole of a shorter item), the fingerprints by block."""

    items: list[tuple[int, int, dict[int, float]]] = field(default_factory=list)
    windows: dict[int, tuple] = field(default_factory=dict)
    longest: int = 0

    @classmethod
    def of(cls, rows: list[tuple[int, str]], spread: Counter) -> ItemIndex:
        """``spread``: in how many items each shingle occurs."""
        index, found = cls(), defaultdict(list)
        for item_id, text in rows:
            words = plain_words(text)
            n = len(words)
            if not n:
                continue
            shingles = shingle_hashes(words, SHINGLE_WORDS).tolist()
            number = len(index.items)
            weights = {s: 1 / spread[s] for s in shingles}
            index.items.append((item_id, n, weights))
            index.longest = max(index.longest, n)
            size = min(SHINGLE_WORDS, n)
            prints = fingerprints(votes(words), size).tolist()
            places = defaultdict(list)
            for at, shingle in enumerate(shingles):
                places[shingle].append(at)
            enough, held = (1 - LEAST_SIMILARITY) * sum(weights.values()) + 1e-9, 0.0
            for shingle in sorted(places, key=lambda s: (-weights[s], s)):
                found[size] += [(prints[at], number, at) for at in places[shingle]]
                held += weights[shingle]
                if held > enough:
                    break
        for size, entries in found.items():
            prints = np.array([e[0] for e in entries], np.uint64)
            blocks = []
            for values in _blocks(prints).T:
                starts = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << 16))])
                blocks.append((starts, np.argsort(values, kind="stable")))
            index.windows[size] = (blocks, prints, [e[1:] for e in entries])
        return index

    def candidates(self, words: np.ndarray, owner: np.ndarray) -> set[tuple[int, int, int]]:
        """(item number, word where it would begin, position of the document)
        for each pair of windows within the radius."""
        found, sums = set(), votes(words)
        for size, (blocks, prints, places) in self.windows.items():
            if len(words) < size:
                continue
            seen = fingerprints(sums, size)
            inside = owner[: len(seen)] == owner[size - 1 :]
            for (starts, order), values in zip(blocks, _blocks(seen).T):
                first = starts[values]
                count = np.where(inside, starts[values.astype(np.int64) + 1] - first, 0)
                hits = np.flatnonzero(count)
                total = np.cumsum(count[hits])
                cuts = np.searchsorted(total, np.arange(_COMPARED, total[-1] if len(total) else 0, _COMPARED))
                for part in np.split(hits, np.unique(cuts)):
                    many = count[part]
                    at = np.repeat(part, many)
                    entry = order[np.arange(len(at)) - np.repeat(np.cumsum(many) - many - first[part], many)]
                    near = np.bitwise_count(seen[at] ^ prints[entry]) <= RADIUS
                    for place, i in zip(at[near].tolist(), entry[near].tolist()):
                        found.add((places[i][0], place - places[i][1], int(owner[place])))
        return found

    def similarity(self, number: int, at: int, words: np.ndarray, owner: np.ndarray, document: int) -> float:
        """Weighted share of the item's shingles around its place in the document."""
        _, n, weights = self.items[number]
        low, high = np.searchsorted(owner, [document, document + 1])
        part = words[max(low, at - _SLACK) : min(high, at + n + _SLACK)]
        size = min(SHINGLE_WORDS, n)
        if len(part) < size:
            return 0.0
        there = set(shingle_hashes(part, size).tolist())
        return sum(w for s, w in weights.items() if s in there) / sum(weights.values())


def _spread(bank: DataFrame, slice_of: Column) -> DataFrame:
    """Shingles that several items of the whole table have: ``shingle``,
    ``items`` (how many) and ``slices``, the numbers of the slices with such
    items."""
    schema = pa.schema([("slice", pa.int64()), ("shingle", pa.int64())])

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((number, s) for number, text in rows_of(batches)
                           for s in np.unique(shingle_hashes(plain_words(text), SHINGLE_WORDS)).view(np.int64).tolist()), schema)

    found = bank.select(slice_of.cast("long").alias("slice"), "text").mapInArrow(shingles, "slice bigint, shingle bigint")
    return found.groupBy("shingle").agg(F.count("*").alias("items"), F.collect_set("slice").alias("slices")).where("items > 1")


def find_leaks(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id`` and the
    best ``similarity`` (0.8 to 1), one row for each such pair.

    Items are read in slices of about ``ITEMS_AT_ONCE`` so that what the
    executors hold stays bounded; each slice is one pass over the documents.
    Shingles are weighted by the whole table, so slices don't change the result.
    NULL and blank texts match nothing, nor do rows without an id; an item
    shorter than a shingle must occur as it is.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    bank = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    passes = max(1, -(-bank.count() // ITEMS_AT_ONCE))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64())])
    slice_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    shared_shingles = stored(_spread(bank, slice_of), scratch_dir(spark, "item-shingles")) if passes > 1 else None
    found = None
    for number in range(passes):
        rows = [tuple(r) for r in bank.where(slice_of == number).collect()]
        spread = Counter(s for _, text in rows for s in set(shingle_hashes(plain_words(text), SHINGLE_WORDS).tolist()))
        if shared_shingles is not None:
            elsewhere = shared_shingles.where(F.array_contains("slices", F.lit(number).cast("long"))).select("shingle", "items").collect()
            spread.update({shingle % (1 << 64): items - spread[shingle % (1 << 64)] for shingle, items in elsewhere})
        shared = spark.sparkContext.broadcast(ItemIndex.of(rows, spread))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value

            def leaks():
                texts = ((doc_id, plain_words(text)) for doc_id, text in rows_of(batches))
                for keys, _, owner, words in stretches(texts, index.longest + 2 * _SLACK):
                    for item, at, document in index.candidates(words, owner):
                        alike = index.similarity(item, at, words, owner, document)
                        if alike >= LEAST_SIMILARITY:
                            yield keys[document], index.items[item][0], alike

            return in_batches(leaks(), schema)

        part = named.mapInArrow(search, "doc_id bigint, item_id bigint, similarity double")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
