"""A keyed permutation of ``range(size)`` that any task can evaluate at any index, without a lookup table or a sort."""

from collections.abc import Callable

import numpy as np

from playatlas.llm.batches import splitmix64

N_ROUNDS = 8


class FeistelPermutation:
    """A balanced Feistel network over the smallest power-of-four domain that covers ``size``, with cycle-walking.

    The network is reapplied to out-of-range outputs until they fall below ``size`` (Black and Rogaway, 2002).
    This takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: int):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._mask = (1 << self._half_bits) - 1
        base_key = splitmix64(np.array([key % 2**64], dtype=np.uint64))
        self._round_keys = splitmix64(base_key + np.arange(N_ROUNDS, dtype=np.uint64))

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds. The final swap of halves means that reversing the keys inverts the network."""
        left = values >> self._half_bits
        right = values & self._mask
        for round_key in round_keys:
            left, right = right, left ^ splitmix64(right ^ round_key) & self._mask
        return right << self._half_bits | left

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(
                f"only the numbers from 0 to {self._size - 1} are permuted"
            )
        pending = np.arange(len(values))
        while pending.size:
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys)
        )

    def backward(self, permuted: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to recover the original indices."""
        return self._walk(
            permuted, lambda values: self._network(values, self._round_keys[::-1])
        )
