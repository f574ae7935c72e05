"""Splitting texts into words, and word windows, a few megabytes at a time with Arrow and numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 4 << 20

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or one longer text alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # Spark keeps the Python process for later tasks


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the index where each text's words start (one more entry ends the last)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    return words.filter(real), before[offsets - offsets[0]]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: pa.Array, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a time; ``which`` picks one of two hashes."""
    if not len(words):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    at, left = offsets[:-1] - offsets[0], np.diff(offsets)
    out = _mixed(left.astype(np.uint64) + _MIX[which])
    rest = np.arange(len(words))
    while len(rest):
        part = eights[at]
        short = np.clip(8 - left, 0, 8).astype(np.uint64) * np.uint64(8)
        part = (part << short) >> short
        out[rest] = _mixed((out[rest] ^ part) * _MIX[which])
        more = left > 8
        rest, at, left = rest[more], at[more] + 8, left[more] - 8
    return out


def window_hashes(hashes: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``n`` consecutive words of one text, and the index of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total *= np.uint64(0x9FB21C651E98DF25)
        total += hashes[i : i + len(total)]
    ends = np.repeat(starts[1:], np.diff(starts))[: len(total)]
    first = np.flatnonzero(np.arange(len(total)) + n <= ends)
    return _mixed(total[first]), first
