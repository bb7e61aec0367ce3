"""Hashes of word shingles, computed over whole Arrow batches of text.

Text is handled as UTF-8 bytes: A to Z are lower-cased and words are runs of
anything but the blank and the control characters U+0009 to U+000D.  A word's
hash is a polynomial over its bytes; one pass of running sums gives the hashes
of all words in a slice of documents, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer document forms a slice of its own.  Hashing
# takes some forty bytes of memory for each of them.
SLICE_BYTES = 1 << 17
_RADIX = 0x9E3779B97F4A7C15 | 1
_WORD_SEP = b" \t\n\x0b\x0c\r"
_MASK = (1 << 64) - 1


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    values = _mixed(lower + np.uint64(1)) | np.uint64(1)
    values[list(_WORD_SEP)] = 0
    return values


_VALUES = _byte_values()
_IS_WORD = _VALUES != 0


class _Powers:
    """Powers of the radix and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES, min(2 * len(self.up), 8 * SLICE_BYTES))
            inverse = pow(_RADIX, -1, 1 << 64)
            with np.errstate(over="ignore"):
                self.up, self.down = (
                    np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, r & _MASK, np.uint64)]),
                               dtype=np.uint64)
                    for r in (_RADIX, inverse))
        return self.up, self.down


_POWERS = _Powers()


def _text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array, nulls taken as empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return starts, np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)


def _slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Offsets and bytes of consecutive texts, some :data:`SLICE_BYTES` at a time."""
    offsets, data = _text_buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of consecutive texts, the 64-bit hashes of their words and where each text's begin and end."""
    for offsets, data in _slices(column):
        yield _slice_words(offsets, data)


def _slice_words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    doc_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[doc_starts] = inside[doc_starts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _POWERS.upto(len(data))
    with np.errstate(over="ignore"):
        return _mixed(np.add.reduceat(_VALUES[data] * up[:len(data)], at) * down[at]), np.searchsorted(at, offsets)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of sequences, each made longer by one word."""
    with np.errstate(over="ignore"):
        return _mixed(left * np.uint64(_RADIX) + right)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``words`` words, as ascending 64-bit hashes.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    for word, bounds in word_hashes(column):
        rows = word
        for k in range(1, words):
            rows = join_hashes(rows[:-1], word[k:]) if len(rows) > 1 else rows[:0]
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if hi - lo >= words:
                yield np.unique(rows[lo:hi - words + 1])
            elif hi > lo:
                whole = np.array([hi - lo], np.uint64)
                for k in range(lo, hi):
                    whole = join_hashes(whole, word[k:k + 1])
                yield whole
            else:
                yield np.empty(0, np.uint64)
