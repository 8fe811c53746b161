"""Word shingles of texts as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

_PLAIN = re.compile(rb"[a-z0-9\x80-\xff]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all bits."""
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words: runs of bytes other than space and U+0009 to
    U+000D, with A-Z lower-cased and nothing else changed."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the runs of letters and digits, all lower-cased; marks beyond
    ASCII count as letters."""
    words = _PLAIN.findall((text or "").lower().encode("utf-8", "surrogatepass"))
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order.  Fewer words than that
    count as one shingle, no words as none."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for j in range(size):
        total = total * _STEP + words[j : j + len(total)]
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, in ascending order."""
    return np.unique(shingle_hashes(word_hashes(text), size))


def stretches(documents: Iterable[tuple[object, np.ndarray]], overlap: int, at_once: int = 1 << 13) -> Iterator[tuple[list, list[int], np.ndarray, np.ndarray]]:
    """Words of many documents laid end to end, about ``at_once`` at a time.

    Yields the documents' keys, the number of the first word of each, for each
    word the position of its key, and the words.  A longer document comes in several stretches that share
    ``overlap`` words, so that no passage up to that length is cut.
    """
    keys, starts, held, total = [], [], [], 0
    for key, words in documents:
        for start in range(0, max(1, len(words) - overlap), at_once):
            part = words[start : start + at_once + overlap]
            keys.append(key)
            starts.append(start)
            held.append(part)
            total += len(part)
            if total >= at_once:
                yield keys, starts, np.repeat(np.arange(len(keys)), [len(p) for p in held]), np.concatenate(held)
                keys, starts, held, total = [], [], [], 0
    if total:
        yield keys, starts, np.repeat(np.arange(len(keys)), [len(p) for p in held]), np.concatenate(held)
