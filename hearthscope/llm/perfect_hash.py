"""A minimal perfect hash function over digests, built level by level (Limasset et al., SEA 2017)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from hearthscope.llm.arrays import lengths_to_offsets, splitmix64

_BITS_PER_KEY = 2
# Each level places about 60% of its keys, so only duplicate keys still collide after this many levels.
_MAX_LEVELS = 96


class PerfectHash:
    """Maps n distinct keys one-to-one onto the slots 0 to n - 1, using just over three bits per key.

    A key is a row of uint64. Each level is a bit array with a bit set wherever exactly one key hashed; colliding keys
    move to the next level. A key's slot is the number of set bits before its own. An unknown key maps to -1 or an
    arbitrary slot, so callers must compare it with the key stored there.
    """

    def __init__(self, levels: Sequence[bytes]) -> None:
        self.levels = list(levels)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[bytes] = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys must be distinct")
            n_bits = 64 * (1 + _BITS_PER_KEY * len(keys) // 64)
            positions = _hash_positions(keys, len(levels), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
            keys = keys[~has_single_key[positions]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        rank_offset = 0
        for level, bits in enumerate(self.levels):
            words = np.frombuffer(bits, "<u8")
            prefix_counts = rank_offset + lengths_to_offsets(np.bitwise_count(words))
            word_index, bit_index = np.divmod(
                _hash_positions(keys[pending], level, 64 * len(words)), 64
            )
            bit_mask = np.uint64(1) << bit_index.astype(np.uint64)
            found = (words[word_index] & bit_mask) != 0
            ranks = prefix_counts[word_index] + np.bitwise_count(
                words[word_index] & (bit_mask - np.uint64(1))
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            rank_offset = prefix_counts[-1]
        return slots


def _hash_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = splitmix64(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        hashes = splitmix64(hashes ^ word)
    return (hashes % np.uint64(n_bits)).astype(np.int64)
