"""Rabin-Karp hashes of words and of word windows, for whole Arrow batches at once.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Prefix sums of a polynomial modulo 2**64 give the hash of any byte range, and of any
range of words, in constant time, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer document is handled alone.
SLICE_BYTES = 2 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for exponents below n."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of values[start:end] for each pair, equal for equal contents at any place."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words(NamedTuple):
    """The words of several texts: hashes, and where each text's words begin (one entry more)."""
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about SLICE_BYTES, so that memory stays bounded."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for begin, end in zip(edges, edges[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of every text; a null text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    bounds = offsets - offsets[0]
    inside = ~_SEPARATOR[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    stops[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(_range_hashes(_BYTE_VALUES[data], starts, ends), np.searchsorted(starts, bounds))


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window of consecutive words within one text: its first word's position and its hash."""
    last = len(words.hashes) - length + 1
    if last <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = words.text_of()
    at = np.flatnonzero(text[:last] == text[length - 1:])
    return at, _range_hashes(words.hashes, at, at + length)
