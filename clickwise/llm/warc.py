"""WARC archives written and read as streams of payload chunks.

A payload longer than one chunk travels as several rows of record id and chunk
number, so neither writing nor reading holds a whole record in a worker.  The
reader's rows carry the SHA-1 of the payload up to and including the chunk;
that of the last chunk is the record's digest.

Each record is a gzip member of its own, as usual for these archives.  Equal
payloads are stored once: further records are revisits that name the first one
and keep its HTTP headers, from which the full length is known.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.batches import in_batches, open_folder, rows_of
from clickwise.session import scratch_dir

CHUNK_CHARS = 1 << 18
READ_BYTES = 1 << 16
LEAST_REVISIT_BYTES = 1000
NAMELESS = "urn:row:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = "record_id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, chunk int, chunks int, data binary, sha1 string"


def with_record_types(pages: DataFrame, *, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Which records hold their payload.  ``pages`` has ``key``, unique for each
    row, ``record_id``, ``rank`` and ``payload``; returns ``key``, ``payload_bytes``,
    ``payload_digest`` (SHA-1, hexadecimal), ``record_type`` and ``refers_to``.

    Of equal payloads of at least ``least_bytes`` bytes the one of the highest
    rank is the response and the others revisit it.
    """
    slim = pages.select("key", "record_id", "rank", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1(F.col("payload").cast("binary")).alias("payload_digest"))
    first = slim.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.max(F.struct("rank", "record_id", "key")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    other = F.col("first.key") != F.col("key")
    return slim.join(first, "payload_digest", "left").select(
        "key", "payload_bytes", "payload_digest",
        F.when(other, "revisit").otherwise("response").alias("record_type"), F.when(other, F.col("first.record_id")).alias("refers_to"))


def _head(record_id, url, kind, refers_to, length, digest) -> bytes:
    """WARC header and HTTP headers of a record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()) or None, "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": refers_to and PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (length if kind == "response" else 0),
    }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode() + http


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "record_id", url_col: str = "url", payload_col: str = "payload", rank_col: str | None = None) -> DataFrame:
    """Write one record for each row into archives under ``folder``, a new
    folder that all executors share; returns the list of archives, which is
    also stored as ``folder/archives``.

    ``id_col`` holds URIs.  Rows that repeat one have a record each under the
    same id; a row without one gets an id of its own that begins with
    ``NAMELESS``.  NULL payloads are empty.
    The dates are a fixed one, so equal input gives equal archives.
    """
    spark = pages.sparkSession
    rows = pages.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("record_id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
                        F.col(rank_col or id_col).alias("rank"))
    # Stored, as the keys of a second reading could differ.
    keyed = scratch_dir(spark, "archive-rows")
    rows.withColumn("record_id", F.coalesce("record_id", F.concat(F.lit(NAMELESS), F.col("key").cast("string")))).write.option("compression", "zstd").parquet(keyed)
    rows = spark.read.parquet(keyed)
    chunks = F.greatest(F.ceil(F.char_length("payload") / CHUNK_CHARS), F.lit(1)).cast("int")
    held = F.when(F.col("record_type") == "response", F.col("payload")).otherwise("")
    table = (
        rows.select("key", "record_id", "url", "payload").join(with_record_types(rows), "key")
        .withColumn("payload", held).withColumn("chunks", chunks)
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "chunk", "chunks",
                F.when(F.col("chunks") == 1, F.col("payload")).otherwise(F.substring("payload", F.col("chunk") * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS))).alias("data"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        task, stream, records = TaskContext.get(), None, 0
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        for record_id, url, kind, refers_to, length, digest, chunk, chunks, data in rows_of(batches):
            if stream is None:
                files.create_dir(path, recursive=True)
                stream = files.open_output_stream(f"{path}/{name}", compression=None)
            if chunk == 0:
                member, records = zlib.compressobj(5, zlib.DEFLATED, 31), records + 1
                stream.write(member.compress(_head(record_id, url, kind, refers_to, length, digest)))
            stream.write(member.compress(data.encode()))
            if chunk == chunks - 1:
                stream.write(member.compress(b"\r\n\r\n") + member.flush())
        if stream is not None:
            stream.close()
            yield from in_batches([(name, records)], pa.schema([("archive", pa.string()), ("records", pa.int64())]))

    table.mapInArrow(write, "archive string, records bigint").write.parquet(f"{folder}/archives")
    return spark.read.parquet(f"{folder}/archives")


class _Unpacked:
    """The uncompressed bytes of a file of gzip members, read as needed."""

    def __init__(self, stream):
        self.stream, self.member, self.rest, self.held = stream, zlib.decompressobj(31), b"", b""

    def more(self) -> bool:
        """Unpack some more; False at the end of the file."""
        if self.member.eof:
            self.rest, self.member = self.member.unused_data, zlib.decompressobj(31)
        data = self.rest or self.stream.read(READ_BYTES)
        self.rest = b""
        if not data:
            return False
        self.held += self.member.decompress(data, READ_BYTES * 4)
        self.rest = self.member.unconsumed_tail
        return True

    def head(self) -> dict[str, str] | None:
        """The next header block; None at the end."""
        while b"\r\n\r\n" not in self.held:
            if not self.more():
                return None
        block, self.held = self.held.split(b"\r\n\r\n", 1)
        return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])

    def take(self, size: int) -> bytes:
        """Up to ``size`` bytes, at least one unless the file ends."""
        while not self.held and self.more():
            pass
        data, self.held = self.held[:size], self.held[size:]
        return data


def read_archives(spark: SparkSession, folder: str, *, with_data: bool = True) -> DataFrame:
    """Chunk rows of all records in the archives of ``folder``: the record's
    headers, ``chunk`` (from 0), ``data``, and ``sha1`` of the payload so far.
    ``chunks`` is set in a record's last row only.  ``with_data=False`` leaves
    ``data`` NULL and returns last rows only."""
    schema = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("chunk", pa.int32()), ("chunks", pa.int32()), ("data", pa.binary()), ("sha1", pa.string())])

    def records(source: _Unpacked):
        while (head := source.head()) is not None:
            http = source.head()
            left, number, sha1 = int(http["Content-Length"]) if head["WARC-Type"] == "response" else 0, 0, hashlib.sha1()
            bare = lambda key: head[key][1:-1] if key in head else None
            fields = (bare("WARC-Record-ID"), head.get("WARC-Target-URI"), head["WARC-Type"], bare("WARC-Refers-To"), int(http["Content-Length"]),
                      base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex())
            while True:
                data = source.take(min(left, READ_BYTES * 4)) if left else b""
                if left and not data:
                    raise ValueError(f"archive ends inside {fields[0]}")
                sha1.update(data)
                left -= len(data)
                if with_data or not left:
                    yield *fields, number, None if left else number + 1, data if with_data else None, sha1.hexdigest()
                number += 1
                if not left:
                    break
            end = b""
            while len(end) < 4:
                end += source.take(4 - len(end)) or b"?"
            if end != b"\r\n\r\n":
                raise ValueError(f"record {fields[0]} is longer than it says")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)

        def rows():
            for name, in rows_of(batches):
                with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    yield from records(_Unpacked(stream))

        return in_batches(rows(), schema)

    archives = spark.read.parquet(f"{folder}/archives").select("archive")
    return archives.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(read, CHUNKS)
