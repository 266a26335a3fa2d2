"""A keyed permutation over an integer range of any size, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). The round function is keyed BLAKE2b.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

_NUM_ROUNDS = 10


class FeistelCipher:
    """A permutation determined by the secret, ``tweak`` and domain size. Set ``backwards`` to apply the inverse."""

    def __init__(self, secret: str | bytes, backwards: bool = False) -> None:
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.sha256(
            secret.encode() if isinstance(secret, str) else secret
        ).digest()
        self._backwards = backwards

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to its permuted value in the range 0 to ``domain_size - 1``."""
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hash = hashlib.blake2b(f"{tweak}|{domain_size}|".encode(), key=self._key)

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(b"%d|%d" % (round_index, half))
            return int.from_bytes(state.digest(), "big")

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_NUM_ROUNDS):
                if self._backwards:
                    left, right = (
                        right - round_function(_NUM_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            # Cycle walking: the network permutes modulus^2 values, so repeat until the result is in the domain.
            if (value := left * modulus + right) < domain_size:
                return value

    def permute_choices(
        self, values: Sequence, choices: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``values`` as one mixed-radix number. Each input and output value is one of its ``choices``."""
        rank = 0
        for value, options in zip(values, choices):
            rank = rank * len(options) + options.index(value)
        rank = self.permute(rank, math.prod(map(len, choices)), tweak)
        permuted = []
        for options in reversed(choices):
            rank, index = divmod(rank, len(options))
            permuted.append(options[index])
        return permuted[::-1]
