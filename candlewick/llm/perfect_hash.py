"""A minimal perfect hash of 32-byte digests (Limasset et al., "BBHash", SEA 2017).

Each level hashes keys into a bitmap with two bits per key. Collision-free keys set their bit, and colliding keys move
to the next, smaller level. A key's slot is the number of set bits before its own. This uses about 3.3 bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from candlewick.llm.arrays import splitmix64

# Distinct keys stop colliding within a few dozen levels; duplicate keys would collide forever.
_MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """Maps the n keys it was built from to slots 0 to n - 1. Keys are rows of four unsigned 64-bit integers."""

    level_sizes: list[int]
    bitmap: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = max(2 * len(keys), 64)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate([*levels, [False]])).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        bits = np.unpackbits(np.frombuffer(self.bitmap, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_positions(keys[pending], level, size)
            is_hit = bits[positions]
            slots[pending[is_hit]] = ranks[positions[is_hit]]
            pending, offset = pending[~is_hit], offset + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = splitmix64(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        hashes = splitmix64(hashes ^ word)
    return (hashes % np.uint64(size)).astype(np.int64)
