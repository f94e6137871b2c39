"""Keyed permutations over integer ranges of arbitrary size (based on Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from math import isqrt

_ROUNDS = 10


class FeistelPermutation:
    """A keyed permutation of ``range(size)``. Each combination of key and ``tweak`` gives an independent permutation.

    A value is split into two digits in base ``ceil(sqrt(size))``, and each Feistel round adds a keyed hash of one
    digit to the other. Out-of-range results are re-encrypted until they fall within range (cycle walking).
    """

    def __init__(self, key: bytes, size: int, tweak: str) -> None:
        self.size, self._base = size, isqrt(size - 1) + 1
        subkey = hashlib.blake2b(
            f"{size}:{tweak}".encode(), key=hashlib.sha256(key).digest()
        ).digest()
        self._keyed = hashlib.shake_256(subkey)
        # Sixteen extra bytes make the modulo bias negligible when reducing a hash to a digit.
        self._hash_bytes = self._base.bit_length() // 8 + 17

    def encrypt(self, value: int) -> int:
        return self._walk(self._forward, value)

    def decrypt(self, value: int) -> int:
        return self._walk(self._backward, value)

    def rotate(self, value: int, steps: int) -> int:
        """Advance along a keyed cycle through all values. Unlike ``encrypt``, a single step has no fixed points."""
        return self.decrypt((self.encrypt(value) + steps) % self.size)

    def _walk(self, permute: Callable[[int], int], value: int) -> int:
        while (value := permute(value)) >= self.size:
            pass
        return value

    def _forward(self, value: int) -> int:
        left, right = divmod(value, self._base)
        for round_index in range(_ROUNDS):
            left, right = right, (left + self._hash(round_index, right)) % self._base
        return left * self._base + right

    def _backward(self, value: int) -> int:
        left, right = divmod(value, self._base)
        for round_index in reversed(range(_ROUNDS)):
            left, right = (right - self._hash(round_index, left)) % self._base, left
        return left * self._base + right

    def _hash(self, round_index: int, digit: int) -> int:
        state = self._keyed.copy()
        state.update(b"%d:%d" % (round_index, digit))
        return int.from_bytes(state.digest(self._hash_bytes))
