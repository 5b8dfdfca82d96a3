"""Bloom filter for pre-filtering rows by key without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from candlewick.functions.formulas import with_columns, aggregate_by
from candlewick.runtime import checkpoint

KEYS_PER_WORD = 4
MAX_WORDS = 2**20


class KeyBloomFilter:
    """An eagerly built Bloom filter over the SQL expressions ``keys`` evaluated on ``rows``. Matching is null-safe.

    There are no false negatives, but false positives are possible, so an exact check must follow. Rows with equal
    keys always get the same result. At most ``MAX_WORDS`` 64-bit words are broadcast; beyond that, more keys only
    raise the false positive rate.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._hash = f"xxhash64({', '.join(keys)})"
        hashes = checkpoint(rows.selectExpr(f"{self._hash} AS key_hash"))
        key_count = hashes.count()
        self._empty = key_count == 0
        self._place = {
            "key_word": f"pmod(shiftright(key_hash, 18), {min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)})",
            "key_bits": " | ".join(
                f"shiftleft(1L, int(shiftright(key_hash, {shift}) & 63))"
                for shift in (0, 6, 12)
            ),
        }
        words = aggregate_by(
            with_columns(hashes, **self._place),
            ["key_word"],
            set_bits="bit_or(key_bits)",
        )
        self._words = words if self._empty else broadcast(checkpoint(words))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return (
            rows.filter("false")
            if self._empty
            else self._where(rows, "(set_bits & key_bits) <=> key_bits")
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the remaining rows, whose key is definitely not in the filter."""
        return (
            rows
            if self._empty
            else self._where(rows, "NOT (set_bits & key_bits) <=> key_bits")
        )

    def _where(self, rows: DataFrame, condition: str) -> DataFrame:
        hashed = with_columns(with_columns(rows, key_hash=self._hash), **self._place)
        return (
            hashed.join(self._words, "key_word", "left")
            .filter(condition)
            .select(*rows.columns)
        )
