"""Token ids in binary files: byte planes of fixed-size blocks, with an index.

A file holds the ids of many documents one after another.  Every block of
65,536 ids is written as four planes: all lowest bytes, then all second bytes,
and so on.  Bytes of one plane resemble each other, so each plane compresses
well with zstandard on its own.  Layout::

    magic | planes of block 0 | planes of block 1 | ... | index | index length (8 bytes) | magic

The index, also compressed, holds two tables of 64-bit integers: for each
block its offset, its number of ids and the four plane lengths; for each
document its own id and its number of token ids.  A reader takes any block by one seek.

Files are written by Spark tasks.  A manifest table names the files of the
attempts that counted, so what a lost or repeated task left behind is never
read.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.batches import in_batches, open_folder, rows_of

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
_NO_ID = -(1 << 63)
"""Stands in the index for a document whose id is NULL."""
_MARKS = ".,!?:;%*#$&"
"""Marks after a letter or digit are words of their own to the tokenizer."""
_KNOWN_WORDS = 600_000
_KNOWN_CHARS = 32


class _Words(dict):
    """Ids of words seen before; at most ``_KNOWN_WORDS`` are kept."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_MARKS)
        if core != word and core and core[-1].lower().isalnum():
            ids = self[core] + self[word[len(core) :]]
        elif word.isascii() and (low := word.lower()) != word and "<|" not in word:
            ids = self[low]
        else:
            encoding = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0]
            ids = np.array(encoding.ids, "<u4").tobytes()
        if len(self) < _KNOWN_WORDS and len(word) <= _KNOWN_CHARS:
            self[word] = ids
        return ids


class WordBpe:
    """Encoder for a tokenizer file that drops white space, so the words of a
    text encode separately and repeated words are encoded once."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._words = _Words(Tokenizer.from_buffer(definition))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_encoder(definition: bytes) -> WordBpe:
    return WordBpe(definition)


class BlockWriter:
    """Writes documents' ids to an open binary file, one block at a time."""

    def __init__(self, file):
        self.file, self.at = file, len(MAGIC)
        self.blocks: list[tuple[int, ...]] = []
        self.documents: list[tuple[int, int]] = []
        self._held, self._bytes = [], 0
        self._zstd = zstandard.ZstdCompressor(level=3)
        file.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append one document's ids (little-endian unsigned 32-bit)."""
        self.documents.append((_NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self._held.append(ids)
        self._bytes += len(ids)
        if self._bytes >= BLOCK_IDS * 4:
            data = b"".join(self._held)
            full = len(data) - len(data) % (BLOCK_IDS * 4)
            for start in range(0, full, BLOCK_IDS * 4):
                self._write(data[start : start + BLOCK_IDS * 4])
            self._held, self._bytes = [data[full:]], len(data) - full

    def _write(self, data: bytes) -> None:
        planes = [self._zstd.compress(p.tobytes()) for p in np.frombuffer(data, np.uint8).reshape(-1, 4).T]
        self.blocks.append((self.at, len(data) // 4, *map(len, planes)))
        for plane in planes:
            self.file.write(plane)
            self.at += len(plane)

    def close(self) -> None:
        """Write the last, shorter block and the index."""
        if self._bytes:
            self._write(b"".join(self._held))
        table = np.array([len(self.blocks), *(n for b in self.blocks for n in b), *(n for d in self.documents for n in d)], "<i8")
        index = self._zstd.compress(table.tobytes())
        self.file.write(index + struct.pack("<q", len(index)) + MAGIC)


class BlockReader:
    """Reads a file of ``BlockWriter`` from an object with ``read_at(size, offset)``."""

    def __init__(self, file, size: int):
        tail = bytes(file.read_at(16, size - 16))
        if tail[8:] != MAGIC:
            raise ValueError("not a file of token id planes, or cut short")
        length = struct.unpack("<q", tail[:8])[0]
        table = np.frombuffer(zstandard.ZstdDecompressor().decompress(file.read_at(length, size - 16 - length)), "<i8")
        n = int(table[0])
        self.file, self.blocks, self.index = file, table[1 : 1 + 6 * n].reshape(n, 6), table[1 + 6 * n :].reshape(-1, 2)

    def block(self, number: int) -> bytes:
        """Ids of one block."""
        at, ids, *sizes = map(int, self.blocks[number])
        data, out = bytes(self.file.read_at(sum(sizes), at)), np.empty((ids, 4), np.uint8)
        unpack = zstandard.ZstdDecompressor()
        for plane, size in enumerate(sizes):
            out[:, plane] = np.frombuffer(unpack.decompress(data[:size]), np.uint8)
            data = data[size:]
        return out.tobytes()

    def documents(self) -> Iterator[tuple[int | None, int, list[bytes]]]:
        """For each document its id, its number of token ids, and these ids in
        parts that end where blocks end."""
        number, held, at = 0, b"", 0
        for doc_id, length in self.index.tolist():
            parts, left = [], length * 4
            while left:
                if at == len(held):
                    held, at, number = self.block(number), 0, number + 1
                parts.append(held[at : at + left])
                at += len(parts[-1])
                left -= len(parts[-1])
            yield None if doc_id == _NO_ID else doc_id, length, parts


def write_token_files(docs: DataFrame, folder: str, *, tokenizer_path: str | None = None, end_id: int | None = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode the documents in ascending order of ``id_col`` and write them as
    files under ``folder`` (a new folder that all executors share).

    Returns the manifest, also stored as ``folder/manifest``: ``part``,
    ``path``, ``documents``, ``ids`` and ``start``, the ids in all files before
    it.  NULL texts count as empty; each document ends with ``end_id`` unless
    that is None.  Equal ids are ordered by text, NULL ids come first.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else struct.pack("<I", end_id)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _word_encoder(definition.value), TaskContext.get()
        files, path = open_folder(folder)
        name = f"ids-{task.partitionId():05d}-{task.taskAttemptId()}.bin"
        writer = stream = None
        for doc_id, text in rows_of(batches):
            if writer is None:
                files.create_dir(path, recursive=True)
                stream = files.open_output_stream(f"{path}/{name}")
                writer = BlockWriter(stream)
            writer.add(doc_id, encoder.encode(text or "") + end)
        if writer is not None:
            writer.close()
            stream.close()
            row = (task.partitionId(), name, len(writer.documents), sum(n for _, n in writer.documents))
            yield from in_batches([row], pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "part int, path string, documents bigint, ids bigint")
    written.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each file in ``folder``, with its place in the whole."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/manifest")
    starts = files.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return files.join(starts, "part")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents read back from the files, one task for each file at most:
    doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    manifest = read_manifest(spark, folder).select("path", "start")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)

        def documents():
            for name, start in rows_of(batches):
                with files.open_input_file(f"{path}/{name}") as file:
                    for doc_id, length, parts in BlockReader(file, file.size()).documents():
                        crc = 0
                        for part in parts:
                            crc = zlib.crc32(part, crc)
                        yield doc_id, start, length, crc
                        start += length

        return in_batches(documents(), schema)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(parts).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
