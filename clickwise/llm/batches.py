"""Arrow batches of bounded size for Python steps, and files on shared storage."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

FLUSH_BYTES = 4 << 20
"""Rows are sent back to Spark once their large values reach this size."""

_LONG_TEXT = 1 << 22


def in_batches(rows: Iterable[tuple], schema: pa.Schema, flush_bytes: int = FLUSH_BYTES) -> Iterator[pa.RecordBatch]:
    """Pack result rows into record batches, each flushed at a bounded size so
    that a run of long documents never piles up in a Python worker."""
    columns: list[list] = [[] for _ in schema]
    held = 0
    for row in rows:
        for column, value in zip(columns, row):
            column.append(value)
            held += len(value) if isinstance(value, (bytes, str)) else 8
        if held >= flush_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            columns, held = [[] for _ in schema], 0
    if columns[0]:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of record batches as tuples, a slice of each batch at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(column.to_pylist() for column in part.columns))


def matches(pattern: re.Pattern, text: str) -> Iterable[str]:
    """What ``pattern`` finds, without a list of it if the text is very long."""
    return pattern.findall(text) if len(text) < _LONG_TEXT else (m[0] for m in pattern.finditer(text))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(uri)
