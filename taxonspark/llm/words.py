"""Vectorised word hashing for Arrow batches of texts.

A word is a run of characters other than the six ASCII white-space characters.
Texts are hashed straight from the Arrow buffers: one polynomial prefix sum over
the bytes gives every word's 64-bit hash at once, so no Python string is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once. Working arrays take about 40 times as much memory.
CHUNK_BYTES = 1 << 21

_ascii = np.arange(256)
#: Bytes that belong to words when only white space separates them.
NOT_SPACE = ~((_ascii == 32) | ((_ascii >= 9) & (_ascii <= 13)))
#: Bytes that belong to words when punctuation separates them too: ASCII letters and digits, and all of non-ASCII.
ALPHANUMERIC = (_ascii >= 128) | np.array([chr(b).isalnum() for b in _ascii])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that their low bits are usable on their own."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    table = _tables.get(name)
    if table is None or len(table) < n:
        table = _tables[name] = _powers(base, max(n, CHUNK_BYTES + 1))
    return table[:n]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``CHUNK_BYTES`` of text each (one row at least)."""
    if not len(batch):
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    group = np.cumsum(sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
        yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each text starts (with a final end). Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data_buffer is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data_buffer, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(
    texts: pa.Array, fold_case: bool = False, word_bytes: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and each text's first word's index (with a final end).

    ``word_bytes`` says which bytes belong to words. A null text has no words. ``fold_case`` takes A-Z as a-z and leaves all other letters as they are.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = word_bytes[data]
    if fold_case:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    # A word starts where the byte before is white space or belongs to another text.
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    values = (data.astype(np.uint64) + np.uint64(1)) * _power_table("up", _BASE, len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    words = (sums[ends] - sums[starts]) * _power_table("down", _BASE_INVERSE, len(data))[starts]
    return mix(words), np.searchsorted(starts, offsets).astype(np.int64)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words; entry i covers words i to i + size - 1."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Like ``hash_windows``, with other values, in a time that doesn't depend on ``size`` (Karp-Rabin)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _power_table("up", _BASE, len(words)), dtype=np.uint64)))
    return mix((sums[size:] - sums[:-size]) * _power_table("down", _BASE_INVERSE, n))
