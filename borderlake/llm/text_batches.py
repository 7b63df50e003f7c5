"""Texts as plain byte arrays for numpy, a few megabytes at a time, and hashes of parts of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 1 << 21
_BASE = 0x9E3779B97F4A7C15


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of some megabytes of ``column``, or of one longer text.

    After the last one, tables for hashing are let go: Python processes outlive their tasks.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column).cast(pa.large_binary())).fill_null(0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes), 0
        while start < len(sizes):
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + BYTES_AT_ONCE, "right")))
            yield batch.slice(start, end - start)
            start = end
    SpanHashes.release()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a column end to end, and where each text starts (one more entry than rows)."""
    texts = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """64-bit hashes of any spans of one byte array, each from two entries of a running sum."""

    _codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, raw: np.ndarray):
        if len(self._powers) <= len(raw):
            size = max(len(raw) + 1, 2 * BYTES_AT_ONCE)
            cls = type(self)
            for name, factor in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self._codes[raw] * self._powers[: len(raw)], out=self.sums[1:])

    @classmethod
    def release(cls) -> None:
        cls._powers = cls._inverses = np.ones(1, np.uint64)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal bytes have equal hashes wherever they lie."""
        return mixed((self.sums[ends] - self.sums[starts]) * self._inverses[starts] + (ends - starts).astype(np.uint64))


def word_shingles(raw: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and the index of each one's text.

    Letters A-Z are lowered; words are runs of bytes other than blank and U+0009 to
    U+000D.  A text of fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    filled = np.concatenate(([False], ~((raw == 32) | ((raw >= 9) & (raw <= 13))), [False]))
    first, last = filled[1:-1] & ~filled[:-2], filled[1:-1] & ~filled[2:]
    edges = at[(at > 0) & (at < len(raw))]
    first[edges] = filled[1:-1][edges]
    last[edges - 1] = filled[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = SpanHashes(raw).of(starts, ends)
    text = np.searchsorted(at, starts, "right") - 1
    counts = np.bincount(text, minlength=len(at) - 1)
    begins = np.cumsum(counts) - counts
    place = np.arange(len(starts)) - begins[text]
    length = np.minimum(counts, words)[text]
    whole = np.flatnonzero(place + length <= counts[text]) if words > 1 else np.arange(len(starts))
    total = np.zeros(len(whole), np.uint64)
    for k in range(words):
        there = k < length[whole]
        total = np.where(there, mixed(total + hashes[np.minimum(whole + k, len(hashes) - 1)] + np.uint64(k + 1)), total)
    return total, text[whole]


def distinct_shingles(raw: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingle hashes in rising order, end to end, and where each set starts."""
    hashes, text = word_shingles(raw, at, words)
    bounds = np.searchsorted(text, np.arange(len(at)))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return (np.concatenate(sets) if sets else hashes), starts
