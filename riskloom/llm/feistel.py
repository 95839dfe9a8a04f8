"""A keyed permutation of mixed-radix numbers, implemented entirely in Spark SQL expressions.

This is an FFX-style alternating Feistel network (Bellare, Rogaway and Spies, 2010) with symbol-wise addition and a
keyed SHA-256 round function. It is not a certified FF1 implementation, and a chosen-plaintext attacker can enumerate
a small domain, such as dates, without the key.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import evaluate_once

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation, or its inverse, determined by the key, tweak and list of radices."""

    key: str = field(repr=False)
    tweak: str
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column) -> Column:
        """Map an array of integers, each less than the radix at its index, to another array in the same domain."""
        round_range = (ROUNDS - 1, 0) if self.inverse else (0, ROUNDS - 1)
        return evaluate_once(
            radices,
            lambda evaluated_radices: F.aggregate(
                F.sequence(*map(F.lit, round_range)),
                symbols.cast("array<int>"),
                lambda state, round_num: self._round(
                    state, evaluated_radices, round_num
                ),
            ),
        )

    def _round(self, symbols: Column, radices: Column, round_num: Column) -> Column:
        """Apply one Feistel round: shift the symbols at alternating indices by a keyed hash of the other half."""
        secret = F.lit(hashlib.sha256(f"{self.tweak}\0{self.key}".encode()).hexdigest())
        fixed_half = F.filter(symbols, lambda _, index: (index + round_num) % 2 == 1)
        message = F.concat_ws(
            ",",
            secret,
            F.concat(F.array(round_num), radices, fixed_half).cast("array<string>"),
        )

        def shift(digest: Column, symbol: Column, index: Column) -> Column:
            offset = F.pmod(F.xxhash64(digest, index), radices[index])
            shifted = F.pmod(
                symbol - offset if self.inverse else symbol + offset, radices[index]
            ).cast("int")
            return F.when((index + round_num) % 2 == 0, shifted).otherwise(symbol)

        def shift_all(digest: Column) -> Column:
            return F.transform(
                symbols, lambda symbol, index: shift(digest, symbol, index)
            )

        return evaluate_once(F.sha2(message, 256), shift_all)
