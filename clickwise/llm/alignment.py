"""Align the tokens of two tokenizers over the same text.

Both encodings of a text spell the same bytes, so walking them side by side, always
on from the token that ends first, meets every overlapping pair once; where both end
together, a group of tokens closes.  The walk runs in lockstep: one numpy state
holds the position of every text in a batch, each step moves all of them by one pair,
and finished texts leave the state.  Long texts enter as several lanes, cut where
tokens of both sides end, so that no batch waits for its longest text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.batches import rows_of
from clickwise.llm.byte_bpe import ByteBpe, default_ranks, read_ranks
from clickwise.operators.graph import stored
from clickwise.session import scratch_dir

LANE = 512
"""Tokens of the first side after which a long text may continue in another lane."""
AT_ONCE = 1 << 19
"""Tokens of both sides in one batch, about; more only for a longer text."""
COMMON_PAIRS = 1 << 17
"""Token pairs sent to all executors, at most; the others are joined."""
_SIDE = 1 << 20
"""Ids of both vocabularies are below this."""


class TokenizerPair:
    """Encoders of both sides: byte-level BPE ranks and a sentencepiece model."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece

        self._first = ByteBpe(ranks)
        self._second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        names = [(i, self._second.id_to_piece(i)) for i in range(self._second.get_piece_size())]
        self._bytes = [bytes([int(name[3:5], 16)]) if self._second.is_byte(i) else name.replace("▁", " ").encode() for i, name in names]
        self.first_sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self.second_sizes = np.array([len(b) for b in self._bytes])
        # Ids as they are written in groups: inside and at the end of each side.
        self.written = [f"{i}{mark}" for size, marks in ((len(self.first_sizes), ",|"), (len(self._bytes), ",;")) for mark in marks for i in range(size)]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides, which both begin with a space before the text.
        None at all if the second side doesn't keep every byte."""
        if text:
            second = self._second.encode(text)
            if b"".join(map(self._bytes.__getitem__, second)) == f" {text}".encode():
                return np.frombuffer(self._first.encode(f" {text}"), "<u4").astype(np.int64), np.array(second, np.int64)
        return np.empty(0, np.int64), np.empty(0, np.int64)


@lru_cache(maxsize=1)
def _tokenizers(ranks: bytes, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(ranks, pieces)


def _lanes(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where lanes begin on both sides, given the ends of a text's tokens."""
    if len(first):
        yield 0, 0
    at = LANE
    while at < len(first):
        ends = first[at : at + 64]
        there = np.searchsorted(second, ends)
        both = np.flatnonzero(second[there] == ends)
        at += int(both[0]) + 1 if len(both) else len(ends)
        if len(both) and at < len(first):
            yield at, int(there[both[0]]) + 1
            at += LANE


def lockstep(first: np.ndarray, second: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Walk all lanes at once.

    ``first`` and ``second`` are the ends of all tokens in bytes, texts laid end
    to end; ``lanes`` has the first token of each lane on both sides, in order.
    Returns the overlapping pairs as two arrays of token numbers, and the
    numbers of the tokens that close a group on each side, in order.
    """
    i, j = lanes[:, 0].copy(), lanes[:, 1].copy()
    stop = np.append(i[1:], len(first))
    seen, cuts = [], []
    while len(i):
        seen.append((i, j))
        left, right = first[i], second[j]
        both = left == right
        cuts.append((i[both], j[both]))
        i, j = i + (left <= right), j + (right <= left)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    join = lambda parts, side: np.concatenate([p[side] for p in parts] or [np.empty(0, np.int64)])
    return join(seen, 0), join(seen, 1), np.sort(join(cuts, 0)), np.sort(join(cuts, 1))


def _aligned(texts: list[tuple[np.ndarray, np.ndarray]], both: TokenizerPair) -> list[pa.Array]:
    """Columns n_a, n_b, n_groups, n_links, groups, pairs and times of a batch."""
    sizes = np.array([[len(a), len(b)] for a, b in texts])
    begins = np.vstack([[0, 0], np.cumsum(sizes, axis=0)])
    a_ids, b_ids = (np.concatenate([t[side] for t in texts]) for side in (0, 1))
    a_ends, b_ends = np.cumsum(both.first_sizes[a_ids]), np.cumsum(both.second_sizes[b_ids])
    lanes = [(a + begins[k, 0], b + begins[k, 1]) for k in range(len(texts)) for a, b in
             _lanes(a_ends[begins[k, 0] : begins[k + 1, 0]], b_ends[begins[k, 1] : begins[k + 1, 1]])]
    a, b, a_cuts, b_cuts = lockstep(a_ends, b_ends, np.array(lanes, np.int64).reshape(-1, 2))

    owner = np.repeat(np.arange(len(texts)), sizes[:, 0])
    links = np.sort((owner[a] * _SIDE + a_ids[a]) * _SIDE + b_ids[b])
    new = np.flatnonzero(np.diff(links, prepend=-1))
    times = np.diff(new, append=len(links))
    pairs, of = links[new] % _SIDE**2, links[new] // _SIDE**2
    offsets = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32())

    # Both sides in writing order: each group's first side, then its second.
    a_group, b_group = np.zeros(len(a_ids) + 1, np.int64), np.zeros(len(b_ids) + 1, np.int64)
    a_group[a_cuts + 1], b_group[b_cuts + 1] = 1, 1
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    before = np.append(0, b_cuts + 1)[np.cumsum(a_group)[:-1]]
    order[np.arange(len(a_ids)) + before] = a_ids + len(both.first_sizes) * a_group[1:]
    after = np.append(a_cuts + 1, 0)[np.cumsum(b_group)[:-1]]
    order[np.arange(len(b_ids)) + after] = 2 * len(both.first_sizes) + b_ids + len(both.second_sizes) * b_group[1:]
    ends = begins.sum(axis=1).tolist()
    groups = ["".join(map(both.written.__getitem__, order[x:y].tolist()))[:-1] for x, y in zip(ends, ends[1:])]
    return [pa.array(sizes[:, 0]), pa.array(sizes[:, 1]), pa.array(np.bincount(owner[a_cuts], minlength=len(texts))), pa.array(np.bincount(owner[a], minlength=len(texts))),
            pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(pairs)), pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))]


def align_tokens(docs: DataFrame, rank_path: str | None = None, piece_path: str | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Both encodings of every text, aligned.

    Returns ``id_col``; the numbers of tokens ``n_a`` and ``n_b``, of groups
    ``n_groups`` and of overlapping token pairs ``n_links``; ``groups``, the ids as
    text such as ``1,2|7;3|8,9``; and the distinct ``pairs`` (first id times 2**20
    plus second id) with the ``times`` each occurs.  Every row keeps its own result,
    repeated ones too.  NULL and empty texts, and those whose bytes the second
    tokenizer doesn't keep, have no tokens.
    """
    files = docs.sparkSession.sparkContext.broadcast((read_ranks(rank_path or default_ranks()), read_ranks(piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))))
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    names = ["key", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, keys, held, total = _tokenizers(*files.value), [], [], 0
        for batch in batches:
            kind = batch.schema.field("key").type
            for key, text in rows_of([batch]):
                keys.append(key)
                held.append(both.encode(text))
                total += len(held[-1][0]) + len(held[-1][1])
                if total >= AT_ONCE or len(keys) >= 1 << 14:
                    yield pa.RecordBatch.from_arrays([pa.array(keys, kind), *_aligned(held, both)], names=names)
                    keys, held, total = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), *_aligned(held, both)], names=names)

    schema = (f"key {rows.schema['key'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
              "groups string, pairs array<bigint>, times array<int>")
    return rows.mapInArrow(align, schema).withColumnRenamed("key", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each ``pair`` is linked (``documents``), and whether
    no other pair with the same first id is in more (``best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = stored(counts, scratch_dir(aligned.sparkSession, "token-pairs"))
    first = F.floor(F.col("pair") / _SIDE)
    # One row for each id of the first vocabulary.
    most = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    return counts.withColumn("first", first).join(F.broadcast(most), "first").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_pair_counts(aligned: DataFrame, key: str) -> DataFrame:
    """For each ``key`` (unique in ``aligned``) with links: ``n_best``, its links
    whose pair is the best of its first id, and ``count_sum``, the sum over its
    links of the documents that have the pair."""
    counts = stored(pair_counts(aligned), scratch_dir(aligned.sparkSession, "pair-counts"))
    # The most common pairs make up most links.  They are found by powers of two
    # of their counts, as many powers as fit into COMMON_PAIRS.
    power = F.floor(F.log2("documents")).cast("int")
    least, held = 64, 0
    for row in counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        held += row["count"]
        if held > COMMON_PAIRS:
            break
        least = row["power"]
    common = counts.where(power >= least)
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(key, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    totals = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    often = links.join(F.broadcast(common), "pair").groupBy(key).agg(*totals)
    seldom = links.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(counts.where(power < least), "pair").groupBy(key).agg(*totals)
    return often.unionByName(seldom).groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
