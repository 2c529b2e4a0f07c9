"""Splitting and hashing words in whole Arrow batches of texts with numpy.

A batch's texts lie one after another in a single buffer.  Word limits are
found by looking up the class of every byte, and all words are hashed at once
from running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a longer text is still handled whole.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

#: Byte classes: 0 separates tokens, and a token ends where the class changes.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
#: Runs of letters and digits (all of UTF-8 beyond ASCII included) and runs of punctuation.
WORDS_AND_MARKS = WORDS * 2
WORDS_AND_MARKS[[c for c in range(128) if chr(c).isalnum()]] = 1
WORDS_AND_MARKS[128:] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES // 4), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, ... values."""
    out = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=out[1:])
    return out


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


class SequenceHash:
    """Hashes of any stretches of one sequence of 64-bit values.  A stretch's
    hash depends on its values alone, not on where it lies."""

    def __init__(self, values: np.ndarray):
        self.sums = running(values * powers(_BASE, len(values)))
        self.back = powers(_INVERSE, len(values) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def without(self, start: np.ndarray, gone: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of start..end with the value at ``gone`` left out."""
        shift = powers(_BASE, len(self.back))[gone - start]
        return self.of(start, gone) + self.of(gone + 1, end) * shift


@dataclass
class Tokens:
    """Tokens of consecutive texts: their byte limits and hashes, and for text
    r the tokens bounds[r]:bounds[r + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def free_unused() -> None:
    """Give back what Arrow keeps for later batches.  Workers live through many
    tasks and share a machine's memory with Spark."""
    pa.default_memory_pool().release_unused()


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows; nulls are empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, places, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    free_unused()


def tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS) -> Tokens:
    """Tokens of the texts ``data[offsets[r]:offsets[r + 1]]``."""
    kinds = classes[data]
    limit = np.ones(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=limit[1:-1])
    limit[offsets] = True
    at = np.flatnonzero(limit)
    full = kinds[at[:-1]] > 0
    start, end = at[:-1][full], at[1:][full]
    hashes = mixed(SequenceHash(_BYTE_VALUES[data]).of(start, end))
    return Tokens(start, end, hashes, np.searchsorted(start, offsets))
