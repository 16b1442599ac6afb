"""Hashes of any spans of an array from one running sum (Karp-Rabin)."""

from __future__ import annotations

import numpy as np

from taxonspark.llm.words import mix

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def _powers(factor: int, n: int) -> np.ndarray:
    table = _tables.get(factor)
    if table is None or len(table) < n:
        table = np.full(n, factor, np.uint64)
        table[:1] = 1
        table = _tables[factor] = np.multiply.accumulate(table)
    return table[:n]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span; ``values`` are 64-bit numbers above zero."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers(_FACTOR, len(values)), dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values))[starts])
