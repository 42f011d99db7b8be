"""Blocked Bloom filter of 64-bit hashes, built by Spark and tested in tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Upper bound of a filter that is sent to every task. Beyond it more keys pass by mistake, none is lost.
MOST_BYTES = 32 << 20
_BITS_PER_KEY = 16
_WORDS = 8


class BlockedBloom:
    """Each hash sets one bit in each of the eight words of one block, so a test reads one cache line."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @staticmethod
    def build(hashes: DataFrame, column: str, most_bytes: int = MOST_BYTES) -> BlockedBloom:
        """A filter of all values of a long column; the driver gets at most ``most_bytes``."""
        keys = hashes.select(F.col(column).alias("h")).where("h is not null")
        size = min(keys.count() * _BITS_PER_KEY // 512 + 1, most_bytes // 64) | 1
        bits = [
            F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(h, {6 * i}) & 63 as int))")).alias(f"w{i}") for i in range(_WORDS)
        ]
        rows = keys.groupBy(F.expr(f"pmod(h, {size}L)").alias("block")).agg(*bits).toArrow()
        blocks = np.zeros((size, _WORDS), np.uint64)
        at = rows["block"].to_numpy()
        for i in range(_WORDS):
            blocks[at, i] = rows[f"w{i}"].to_numpy().view(np.uint64)
        return BlockedBloom(blocks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False where a hash is certainly not in the filter."""
        block = hashes.view(np.int64) % len(self.blocks)
        hashes = hashes.view(np.uint64)
        held = np.ones(len(hashes), bool)
        for i in range(_WORDS):
            held &= (self.blocks[block, i] >> ((hashes >> np.uint64(6 * i)) & np.uint64(63))) & np.uint64(1) == 1
        return held
