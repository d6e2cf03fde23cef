"""Words of many texts at once, as spans and 64-bit hashes in numpy arrays.

A word is a run of digits, letters a-z (A-Z count as lower case) and characters
beyond ASCII. In UTF-8 all of these are decided byte by byte, so whole Arrow
columns are split without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
"""Texts are worked on in slices of about this many bytes; a longer text has a slice of its own."""

_MULTIPLIER = 0x9E3779B97F4A7C13
_BYTE = np.arange(256)
_WORD = ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)
_LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64."""
    out = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass
class Words:
    """Words of consecutive texts. Text i has the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    sums: np.ndarray
    down: np.ndarray

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``length`` bytes of all words that have more, and which words these are."""
        which = np.flatnonzero(self.ends - self.starts > length)
        at = self.starts[which]
        return mix((self.sums[at + length] - self.sums[at]) * self.down[at] + np.uint64(length)), which

    def lengths(self, width: int, first: np.ndarray) -> np.ndarray:
        """How many bytes the words of every run of ``width`` words have; ``first`` is where each text's runs begin."""
        total = np.concatenate(([0], np.cumsum(self.ends - self.starts)))
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], np.diff(first))
        return total[at + width] - total[at]

    def text(self, i: int, j: int) -> list[str]:
        """The lower-case words i to j as strings."""
        return [self.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(self.starts[i:j], self.ends[i:j], strict=True)]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``width`` words, and for each text where its runs begin."""
        counts = np.maximum(np.diff(self.first) - (width - 1), 0)
        first = np.concatenate(([0], np.cumsum(counts)))
        if not first[-1]:
            return np.zeros(0, np.uint64), first
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], counts)
        rolled = np.full(len(at), width, dtype=np.uint64)
        for k in range(width):
            rolled *= np.uint64(_MULTIPLIER)
            rolled += self.hashes[at + k]
        return mix(rolled), first


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part have about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column on end, and each text's offset. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array) -> Words:
    """Find and hash the words of every text."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data, data, data)
    data = _LOWER[data]
    inside = _WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    tails = offsets[1:][np.diff(offsets) > 0] - 1
    ends[tails] = inside[tails]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers(1 << (len(data) - 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, stops, data, sums, down)
