"""Vectorised hashing of whole Arrow text columns: words, word windows and byte n-grams.

A word is a run of characters other than space and the control characters
tab to carriage return.  Those separators are single bytes in UTF-8, so words
are found on the raw bytes of a column, many documents at a time, without
making a Python object per word.  Hashes are polynomials modulo 2**64, mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class Kept(dict):
    """Values worth keeping within a process; sent to another process, it arrives empty."""

    def __reduce__(self):
        return Kept, ()


_powers: dict[int, np.ndarray] = Kept()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    if len(_powers.get(base, ())) < n:
        _powers[base] = np.cumprod(np.r_[np.uint64(1), np.full(max(n, 1 << 16) * 5 // 4, base, np.uint64)], dtype=np.uint64)
    return _powers[base][:n]


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, from one running sum."""
    total = np.r_[np.uint64(0), np.cumsum(values * powers(_BASE, len(values)), dtype=np.uint64)]
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def chunks(batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about `max_bytes` of text each; a longer text is a piece of its own."""
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64))
    lo = 0
    while lo < batch.num_rows:
        done = size[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(size, done + max_bytes, side="right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def raw_bytes(texts: pa.Array, after: str = "") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by `after`, and the offset of each text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if after:
        texts = pc.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_string()) for x in ("", after)))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Words:
    """The words of a text column.

    data: all bytes, each text followed by a newline; starts, ends: byte range
    of each word; first: index of each text's first word, and the word count;
    hashes: a 64-bit hash of each word.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.data, offsets = raw_bytes(texts, "\n")
        inside = np.r_[False, ~_SEPARATOR[self.data]]
        change = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = change[::2], change[1::2]
        self.first = np.searchsorted(self.starts, offsets)
        letters = (_FOLD[self.data] if fold_case else self.data).astype(np.uint64) + np.uint64(1)
        self.hashes = rolling(letters, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, n: int) -> np.ndarray:
        """A hash of each run of n words, by its first word; runs that cross into the next text are included."""
        at = np.arange(max(0, len(self.hashes) - n + 1))
        return rolling(self.hashes, at, at + n)

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.searchsorted(self.first, word, side="right") - 1
