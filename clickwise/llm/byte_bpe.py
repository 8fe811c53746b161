"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel.

A text longer than one chunk is cut into overlapping chunks that are
pre-tokenised in parallel.  A chunk may begin inside a pre-token, but the split
pattern never looks back, so two neighbouring chunks agree from the first
pre-token start they share inside their overlap.  Cutting there gives pieces
that encode separately to exactly the ids of the whole text.  Decoding joins
the bytes of the ids.

Repeated pieces are encoded once per worker: no pre-token reaches from a
visible character into white space, so a text may also be cut before any white
space that follows a visible character.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.llm.batches import in_batches, rows_of

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Pre-token pattern that belongs to the rank files."""

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
_LOOK_AHEAD = 4
"""A pre-token that ends this close to the end of a chunk might have gone on."""

_PIECE = re.compile(r"\s*\S+|\s+")
_UNLIKE_SPACE = re.compile("[\x1c-\x1f]")
"""Characters that ``re`` takes for white space and the split pattern doesn't."""
_KNOWN_PIECES = 80_000
_KNOWN_CHARS = 40


class _Pieces(dict):
    """Ids of short pieces seen before; at most ``_KNOWN_PIECES`` are kept."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) < _KNOWN_PIECES and len(piece) <= _KNOWN_CHARS:
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pieces = _Pieces(self._encode_piece)

    def _encode_piece(self, text: str) -> bytes:
        return np.asarray(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        if _UNLIKE_SPACE.search(text):
            return self._encode_piece(text)
        return b"".join(map(self._pieces.__getitem__, _PIECE.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the ids, joined."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def read_ranks(path: str) -> bytes:
    """Contents of a rank file, about one megabyte, to send to the executors."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encode_texts(df: DataFrame, key: str, ranks) -> DataFrame:
    """``df`` has the key columns and last the text; the ids take its place."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            schema = pa.schema([*list(batch.schema)[:-1], pa.field("ids", pa.binary())])
            yield from in_batches(((*row[:-1], codec.encode(row[-1] or "")) for row in rows_of([batch])), schema)

    return df.mapInArrow(encode, f"{key}, ids binary")


def _pieces_of_long_texts(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Pieces (text_key, piece, text) that encode separately; ``texts`` has
    distinct text_key and text."""
    chunks = texts.select(
        "text_key", F.posexplode(F.expr(f"sequence(0, int((char_length(text) - 1) div {chunk}))")).alias("chunk", "_"), "text",
    ).select("text_key", "chunk", F.expr(f"substring(text, chunk * {chunk} + 1, {chunk + overlap})").alias("text"))

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(SPLIT_PATTERN)
        schema = pa.schema([("text_key", pa.string()), ("chunk", pa.int32()), ("text", pa.string()),
                            ("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32())), ("anchored", pa.bool_())])

        def found():
            for text_key, number, text in rows_of(batches):
                at = [m.start() for m in pattern.finditer(text)]
                sure = len(text) - _LOOK_AHEAD
                edge = re.search(r"\S[ \n]", text[:chunk])
                yield (text_key, number, text, [p for p in at if p < overlap],
                       [p - chunk for p in at if chunk <= p < sure], edge is not None)

        return in_batches(found(), schema)

    marked = chunks.repartition("text_key", "chunk").mapInArrow(
        starts, "text_key string, chunk int, text string, head array<int>, tail array<int>, anchored boolean")
    in_order = Window.partitionBy("text_key").orderBy("chunk")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # A shared start counts only if the earlier chunk is itself in step by its
    # end: it has an edge from visible to white, or joined a chunk in step.
    cut = F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
    joined = (
        marked.withColumn("cut", cut)
        .withColumn("lost", F.coalesce(F.max(F.when(F.col("cut").isNull() & (F.col("chunk") > 0), F.col("chunk"))).over(so_far), F.lit(-1)))
        .withColumn("safe", F.max(F.when(F.col("anchored") | (F.col("chunk") == 0), F.col("chunk"))).over(
            in_order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("cut", F.when(F.col("lost") <= F.col("safe"), F.col("cut")))
        .withColumn("next_cut", F.lead("cut").over(in_order))
        .withColumn("piece", F.count("cut").over(so_far))
    )
    begin = F.coalesce("cut", F.lit(0))
    part = F.substring("text", begin + 1, F.coalesce("next_cut", F.lit(0)) + chunk - begin)
    return (
        joined.select("text_key", "piece", "chunk", part.alias("text"))
        .repartition("text_key", "piece")
        .groupBy("text_key", "piece")
        .agg(F.expr("listagg(text) WITHIN GROUP (ORDER BY chunk)").alias("text"))
    )


def encode_documents(docs: DataFrame, rank_path: str | None = None, *, id_col: str = "doc_id", text_col: str = "text",
                     chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every document: columns ``id_col`` and ``ids`` (binary,
    little-endian unsigned 32-bit).

    NULL and empty texts give no ids.  Repeated rows and repeated or NULL ids
    each keep their own row; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path or default_ranks()))
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    key = f"key {rows.schema['key'].dataType.simpleString()}"
    is_long = F.coalesce(F.char_length("text"), F.lit(0)) > chunk_chars
    short = _encode_texts(rows.where(~is_long), key, ranks)

    long = rows.where(is_long).select("key", F.sha2("text", 256).alias("text_key"), "text")
    texts = long.groupBy("text_key").agg(F.first("text").alias("text"))
    pieces = _pieces_of_long_texts(texts, chunk_chars, overlap_chars)
    whole = (
        _encode_texts(pieces, "text_key string, piece bigint", ranks)
        .groupBy("text_key").agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY piece)").alias("ids"))
    )
    encoded = short.unionByName(long.select("key", "text_key").join(whole, "text_key").select("key", "ids"))
    return encoded.withColumnRenamed("key", id_col)


def decode_documents(encoded: DataFrame, rank_path: str | None = None, *, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a further column ``decoded``: the joined bytes of the
    ids in ``ids_col`` (NULL ids give NULL).  Bytes, not text: any id sequence
    decodes, also one that ends inside a character."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path or default_ranks()))

    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [None if ids is None else codec.decode(ids) for ids in part[ids_col].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema)
