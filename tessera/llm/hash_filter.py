"""Large sets of hashes as bits of a fixed size, to be looked up inside tasks."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 2**26


class HashFilter:
    """A set of hashes by their low bits.  It may hold more than was added,
    never less, so it serves to skip work that an exact step would discard."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __reduce__(self) -> tuple:
        """Mostly zeros, so it travels compressed."""
        return _unpacked, (zlib.compress(self.bits, 1),)

    @classmethod
    def empty(cls) -> HashFilter:
        return cls(np.zeros(FILTER_BITS // 8, np.uint8))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(FILTER_BITS - 1)
        return self.bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0

    def plus(self, hashes: DataFrame) -> HashFilter:
        """With the column ``hash`` added.  At most one row for each of the
        FILTER_BITS / 8 bytes is collected, however many hashes there are."""
        byte = F.shiftright(F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)), 3).cast("int").alias("byte")
        bit = F.expr("shiftleft(1, cast(hash & 7 AS int))")
        found = hashes.groupBy(byte).agg(F.bit_or(bit).alias("bits")).toArrow()
        bits = self.bits.copy()
        bits[found["byte"].to_numpy()] |= found["bits"].to_numpy().astype(np.uint8)
        return HashFilter(bits)


def _unpacked(bits: bytes) -> HashFilter:
    return HashFilter(np.frombuffer(zlib.decompress(bits), np.uint8))
