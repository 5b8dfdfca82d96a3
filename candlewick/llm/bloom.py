"""A blocked Bloom filter built and probed using only SQL expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from candlewick.runtime import checkpoint

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word of its block.
_WORD_COLUMNS = [f"bloom_word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)

# Caps the filter at 64 MB, enough for 33 million keys at 16 bits each. More keys only raise the false positive rate.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with one row per non-empty block. It has at most ``block_count`` rows, so it can be broadcast."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        bits_per_key: int = 16,
        max_blocks: int = MAX_BLOCKS,
    ) -> BlockedBloomFilter:
        """Eagerly build a filter on the ``key`` column. At 16 bits per key, the false positive rate is about 0.1%."""
        block_count = min(
            max(math.ceil(df.count() * bits_per_key / _BLOCK_BITS), 1), max_blocks
        )
        word_aggs = [
            expr(f"bit_or({_bit_mask(index)}) AS {word}")
            for index, word in enumerate(_WORD_COLUMNS)
        ]
        return cls(
            checkpoint(
                _with_bloom_block(df, key, block_count)
                .groupBy("bloom_block")
                .agg(*word_aggs)
            ),
            block_count,
        )

    def probe(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``possible_hit``, which is false only if the key is definitely absent. Requires no shuffle."""
        all_bits_set = " AND ".join(
            f"({word} & {_bit_mask(index)}) != 0"
            for index, word in enumerate(_WORD_COLUMNS)
        )
        joined_df = _with_bloom_block(df, key, self.block_count).join(
            broadcast(self.blocks), "bloom_block", "left"
        )
        return joined_df.selectExpr(
            *df.columns, f"({all_bits_set}) <=> true AS possible_hit"
        )


def _with_bloom_block(df: DataFrame, key: str, block_count: int) -> DataFrame:
    hashed_df = df.withColumn("bloom_hash", xxhash64(key))
    return hashed_df.withColumn(
        "bloom_block", pmod(xxhash64("bloom_hash"), lit(block_count))
    )


def _bit_mask(word_index: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(bloom_hash, {6 * word_index}) & 63 AS INT))"
