"""A pseudorandom permutation of 0..n-1 as a column expression, for any n."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 24


def permuted(index: Column, n: Column, *seed: Column) -> Column:
    """Where the permutation of ``0..n-1`` chosen by ``seed`` sends ``index``.

    Each round pairs the indexes by a random reflection and swaps a random half of the pairs
    (a "swap-or-not" shuffle), so every round is a permutation, and so is their composition.
    """

    def swap_or_not(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.xxhash64(turn, *seed) % n - x, n)
        swap = F.xxhash64(F.greatest(x, mirror), turn, *seed) % 2 == 0
        return F.when(swap, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap_or_not)
