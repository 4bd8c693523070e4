"""Keyed permutations of any finite range: a Feistel network with cycle walking.

Follows Black and Rogaway, "Ciphers with arbitrary finite domains", 2002. This is not a certified
cipher, and like any deterministic pseudonymisation it reveals which values are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from math import prod

_ROUNDS = 12


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation for each domain size and `tweak`. Set `backwards` to invert it."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute `value` within the range 0 to `domain_size` - 1."""
        half_bits = ((domain_size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        half_bytes = (half_bits + 7) // 8
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{domain_size:x}:".encode()
        )
        rounds = range(_ROUNDS)[:: -1 if self.backwards else 1]
        while True:
            left, right = value >> half_bits, value & mask
            for round_index in rounds:
                round_hash = keyed_hash.copy()
                round_hash.update(
                    bytes([round_index]) + right.to_bytes(half_bytes, "big")
                )
                left, right = (
                    right,
                    left ^ int.from_bytes(round_hash.digest(half_bytes), "big") & mask,
                )
            value = right << half_bits | left
            if value < domain_size:
                return value

    def permute_choices(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute `symbols` as a single mixed-radix number, with one alphabet per position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
