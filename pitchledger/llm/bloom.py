"""A blocked Bloom filter built from DataFrame operations, used to prune non-matching rows before a shuffle join."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.runtime import checkpoint

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 19


class BloomFilter:
    """A Bloom filter over the `key_cols` of `keys`, which is scanned twice. Null is treated as a regular value.

    Each key sets one bit in each 64-bit word of one block, so a probe is a single hash lookup. The filter is
    broadcast and capped at `max_blocks` blocks of 64 bytes (32 MB by default). Exceeding its capacity raises the
    false positive rate but never causes false negatives.
    """

    def __init__(
        self, keys: DataFrame, *key_cols: str, max_blocks: int = MAX_BLOCKS
    ) -> None:
        self.n_blocks = min(
            max(math.ceil(keys.count() * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)), 1),
            max_blocks,
        )
        block, masks = self._locate(*key_cols)
        bits = F.array(*map(F.bit_or, masks))
        self._blocks = checkpoint(
            keys.groupBy(block.alias("_bloom_block")).agg(bits.alias("_bloom_bits"))
        )

    def _locate(self, *key_cols: Column | str) -> tuple[Column, list[Column]]:
        key_hash = F.xxhash64(*key_cols)
        bit_positions = (
            F.shiftright(F.xxhash64(key_hash), 6 * word).bitwiseAND(63)
            for word in range(WORDS_PER_BLOCK)
        )
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
            for pos in bit_positions
        ]
        return F.pmod(key_hash, F.lit(self.n_blocks)), masks

    def split(self, df: DataFrame, *key_cols: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `key_cols`."""
        block, masks = self._locate(*key_cols)
        blocks = F.broadcast(self._blocks)
        bits_set = (
            blocks["_bloom_bits"][word].bitwiseAND(mask) != 0
            for word, mask in enumerate(masks)
        )
        might_contain = reduce(operator.and_, bits_set, blocks["_bloom_block"] == block)
        return df.join(blocks, might_contain, "left_semi"), df.join(
            blocks, might_contain, "left_anti"
        )
