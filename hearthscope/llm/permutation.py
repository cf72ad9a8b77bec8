"""A keyed permutation of 0 to size - 1 that each task can evaluate independently (Black and Rogaway, CT-RSA 2002)."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from hearthscope.llm.arrays import splitmix64


class FeistelPermutation:
    """An eight-round Feistel network over the smallest even bit width that covers `size` values.

    Out-of-range results are fed through the network again until they are in range (cycle-walking). The domain is at
    most four times `size`, so this takes only a few steps. Suitable for shuffling, but not cryptographically secure.
    """

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._half_mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(
            positions, lambda values: self._rounds(values, self._round_keys)
        )

    def backward(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(
            slots, lambda values: self._rounds(values, self._round_keys[::-1])
        )

    def _rounds(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in keys:
            left, right = right, left ^ (splitmix64(right ^ key) & self._half_mask)
        # Undo the last swap so that running the same rounds with the keys reversed inverts the network.
        return (right << self._half_bits) | left

    def _walk(
        self, inputs: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(inputs).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
