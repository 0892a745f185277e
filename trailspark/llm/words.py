"""Words of whole Arrow text columns as 64-bit hashes, computed on the bytes.

A word is a run of ASCII letters, digits and bytes above 0x7F (so any other
script's characters), with A-Z lower-cased. Hashing a column costs a few
array passes instead of a Python call per word. Texts are read in segments,
so memory follows the segment size and the word count, not the batch's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trailspark.session import ship_with_tasks

ship_with_tasks(__name__)

SEGMENT = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _tables():
    codes = np.arange(256)
    letters = ((codes >= 97) & (codes <= 122)) | ((codes >= 65) & (codes <= 90))
    is_word = letters | ((codes >= 48) & (codes <= 57)) | (codes >= 128)
    lowered = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return is_word, mix((lowered + 1).astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


class WordHasher:
    """Hashes the words of text columns, or with ``stem`` only that many of
    each word's first bytes; keeps its lookup tables between calls."""

    def __init__(self, stem: int | None = None):
        self.stem = stem
        self.is_word, self.codes = _tables()
        self.up, self.down = _powers(_BASE, SEGMENT), _powers(_INVERSE, SEGMENT)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes in text order, and the index of each row's first word
        (one more entry than rows)."""
        data, offsets = utf8(column)
        found, places, at, stop = [], [], int(offsets[0]), int(offsets[-1])
        size = SEGMENT
        while at < stop:
            end = min(at + size, stop)
            word = self.is_word[data[at:end]]
            if end < stop:  # a segment ends behind its last gap between words
                gaps = np.flatnonzero(~word)
                cut = max(int(gaps[-1]) + 1 if gaps.size else 0,
                          int(offsets[np.searchsorted(offsets, end, "right") - 1]) - at)
                if cut <= 0:
                    size *= 2
                    continue
                end, word = at + cut, word[:cut]
            breaks = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
            starts, hashes = self._segment(data[at:end], word, breaks)
            found.append(hashes)
            places.append(starts + at)
            at, size = end, SEGMENT
        hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
        places = np.concatenate(places) if places else np.zeros(0, np.int64)
        return hashes, np.searchsorted(places, offsets)

    def _segment(self, data, word, breaks):
        if len(data) > len(self.up):
            self.up, self.down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        first[breaks] = word[breaks]
        last[breaks - 1] = word[breaks - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        if self.stem:
            ends = np.minimum(ends, starts + self.stem - 1)
        terms = self.codes[data]
        terms *= self.up[:len(data)]
        sums = np.cumsum(terms, dtype=np.uint64)
        return starts, mix((sums[ends] - sums[starts] + terms[starts]) * self.down[starts])


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i:i + n]
    return mix(out)


def row_slices(batch: pa.RecordBatch, text: str, limit: int = 8 << 20, rows: int = 1 << 20):
    """Cut a batch into slices of about ``limit`` text bytes and at most
    ``rows`` rows, at least a row each, so that arrays per slice stay small
    whatever the texts' lengths."""
    _, offsets = utf8(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = min(at + rows, max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1))
        yield batch.slice(at, end - at)
        at = end
