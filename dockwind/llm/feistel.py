"""A keyed permutation of [0, size) that any task can evaluate without a lookup table."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from dockwind.llm.arrays import mixed

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network whose domain is `size` rounded up to a power of four.

    Cycle-walking reapplies the network until the value is in range, which takes fewer than four
    iterations on average.
    """

    size: int
    key: int = 0

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._encrypt)

    def inverse(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._decrypt)

    def _walk(self, values: np.ndarray, cipher_fn: Callable) -> np.ndarray:
        values = np.array(values, np.int64)
        if ((values < 0) | (values >= self.size)).any():
            raise ValueError(f"values must be from 0 to {self.size - 1}")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            left, right = cipher_fn(
                *np.divmod(values[pending_indices], self._half_range)
            )
            values[pending_indices] = left * self._half_range + right
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values

    @property
    def _half_range(self) -> int:
        return 2 ** (((self.size - 1).bit_length() + 1) // 2)

    def _encrypt(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for round_index in range(_ROUNDS):
            left, right = right, left ^ self._scrambled(right, round_index)
        return left, right

    def _decrypt(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for round_index in reversed(range(_ROUNDS)):
            left, right = right ^ self._scrambled(left, round_index), left
        return left, right

    def _scrambled(self, half_block: np.ndarray, round_index: int) -> np.ndarray:
        digest = hashlib.sha256(f"{self.key}/{round_index}".encode()).digest()
        round_key = int.from_bytes(digest[:8], signed=True)
        return mixed(half_block ^ round_key).view(np.int64) & (self._half_range - 1)
