"""Benchmark decontamination by greedy string tiling.

A document that holds a test item in another order, or with parts left out, has no long run in common
with it, but its pieces still cover the item. So items and documents that share a run of a few words
are compared by tiles: the longest common run is marked in both, then the longest that is left, and
so on. The share of an item's words under tiles tells whether a document gives it away.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonspark.llm import bitmaps
from taxonspark.llm.words import ALPHANUMERIC, hash_runs, hash_words, text_slices
from taxonspark.session import materialize

#: Words of the shortest tile.
MIN_TILE = 5
#: Share of an item's words that a document must cover.
MIN_COVERAGE = 0.6
#: Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _spaced(text: Column) -> Column:
    """The text in lower case, with each letter of an unspaced script as a word of its own."""
    return F.regexp_replace(F.lower(text.cast("string")), _UNSPACED, " $0 ")


def _free_runs(words: np.ndarray, marked: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the runs of ``size`` words without a marked one."""
    sums = np.concatenate(([0], np.cumsum(marked)))
    free = np.flatnonzero(sums[size:] == sums[:-size]) if len(words) >= size else np.empty(0, np.int64)
    return hash_runs(words, size)[free], free


def tile(item: np.ndarray, text: np.ndarray, breaks: np.ndarray, min_tile: int = MIN_TILE) -> np.ndarray:
    """Which words of ``item`` lie under tiles shared with ``text``; no tile spans a word that ``breaks`` marks."""
    in_item, in_text = np.zeros(len(item), bool), breaks.copy()
    longest = min(len(item), len(text))
    while longest >= min_tile:
        # The longest run in common, by bisection: every part of a common run is one too.
        low, high = min_tile - 1, longest
        while low < high:
            size = (low + high + 1) // 2
            if len(np.intersect1d(_free_runs(item, in_item, size)[0], _free_runs(text, in_text, size)[0])):
                low = size
            else:
                high = size - 1
        if low < min_tile:
            break
        ours, at = _free_runs(item, in_item, low)
        theirs, there = _free_runs(text, in_text, low)
        where: dict[int, list[int]] = {}
        for h, i in zip(theirs[known := np.isin(theirs, ours)].tolist(), there[known].tolist(), strict=True):
            where.setdefault(h, []).append(i)
        for h, i in zip(ours.tolist(), at.tolist(), strict=True):
            if h not in where or in_item[i : i + low].any():
                continue
            for k, j in enumerate(where[h]):
                if not in_text[j : j + low].any():
                    in_item[i : i + low] = in_text[j : j + low] = True
                    del where[h][: k + 1]
                    break
        longest = low
    return in_item


def _least_covered(n: int, min_coverage: float) -> int:
    """The smallest number of ``n`` words that is ``min_coverage`` of them; 1 at least."""
    share = np.arange(1, n + 1) / n
    return int(np.searchsorted(share, min_coverage)) + 1


def _rarest(seeds: np.ndarray, held_by: np.ndarray, size: int, min_coverage: float) -> np.ndarray:
    """The seeds of which a document that covers an item must hold one.

    ``seeds`` are the item's runs of ``size`` words in order, and ``held_by`` says how many documents hold each. The
    commonest seeds are left out, as many as can't cover ``min_coverage`` of the item between them.
    """
    n = len(seeds) + size - 1
    need = _least_covered(n, min_coverage)
    if need > n:
        return seeds[:0]
    order = np.lexsort((seeds, -held_by))
    rank = np.empty(len(seeds), np.int64)
    rank[order] = np.arange(len(seeds))
    # A word is covered as soon as the commonest seed over it counts.
    covered = np.full(n, len(seeds))
    for k in range(size):
        covered[k : k + len(seeds)] = np.minimum(covered[k : k + len(seeds)], rank)
    return np.unique(seeds[rank >= np.sort(covered)[need - 1]])


def _items(min_tile: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, at = hash_words(part.column("text"), word_bytes=ALPHANUMERIC)
                rows = [words[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
                sizes = [max(1, min(len(w), min_tile)) for w in rows]
                seeds = [hash_runs(w, n).view(np.int64) for w, n in zip(rows, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), pa.array([w.tobytes() for w in rows], pa.binary()), pa.array(sizes, pa.int32()), pa.array(seeds, pa.list_(pa.int64()))],
                    ["item_id", "item_words", "seed_words", "seeds"],
                )

    return run


def _telling_seeds(min_coverage: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for size, found in zip(batch.column("seed_words").to_pylist(), batch.column("found").to_pylist(), strict=True):
                found.sort(key=lambda s: s["at"])
                seeds, held_by = (np.array([s[k] for s in found], np.int64) for k in ("seed", "held_by"))
                kept.append(_rarest(seeds, held_by, size, min_coverage))
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(kept, pa.list_(pa.int64()))], ["item", "seeds"])

    return run


def _passages(seeds: np.ndarray, sizes: list[int]) -> Callable:
    """Of each document, the words in runs of these sizes that the bitmap of seeds knows, with a zero between passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, at = hash_words(part.column("text"), word_bytes=ALPHANUMERIC)
                text_of = np.repeat(np.arange(len(part)), np.diff(at))
                edges = np.zeros(len(words) + 1, np.int64)
                owners, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
                for size in sizes:
                    runs = hash_runs(words, size)
                    if len(runs):
                        hits = np.flatnonzero(bitmaps.contains(seeds, runs) & (text_of[: len(runs)] == text_of[size - 1 :]))
                        edges[hits] += 1
                        edges[hits + size] -= 1
                        owners.append(text_of[hits])
                        hashes.append(runs[hits])
                owner, run = np.concatenate(owners), np.concatenate(hashes)
                order = np.argsort(owner, kind="stable")
                owner, run = owner[order], run[order]
                found = np.unique(owner)
                inside = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                gap = np.zeros(1, np.uint64)
                rows, keys = [], []
                for i in found.tolist():
                    own = inside[np.searchsorted(inside, at[i]) : np.searchsorted(inside, at[i + 1])]
                    parts = np.split(own, np.flatnonzero(np.diff(own) > 1) + 1)
                    rows.append(np.concatenate([x for p in parts for x in (words[p], gap)]).tobytes())
                    keys.append(np.unique(run[np.searchsorted(owner, i) : np.searchsorted(owner, i, "right")]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(found, pa.int64())), pa.array(rows, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "passages", "seeds"],
                )

    return run


def _tile_pairs(min_tile: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered, total = [], []
            for item, text in zip(batch.column("item_words"), batch.column("passages"), strict=True):
                item, text = (np.frombuffer(x.as_py(), np.uint64) for x in (item, text))
                covered.append(int(tile(item, text, text == 0, min(min_tile, len(item))).sum()))
                total.append(len(item))
            columns = [batch.column("doc_id"), batch.column("item"), pa.array(covered, pa.int64()), pa.array(total, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item", "covered_words", "item_words"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, item_id, covered_words, item_words, coverage`` for each test item that a document gives away.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``; other columns are ignored.
    Words are compared without case and ASCII punctuation. An item leaks when tiles of ``min_tile``
    words or more cover ``min_coverage`` of its words; an item of fewer words leaks where it stands whole.
    In scripts without spaces each letter is a word. Null and empty texts match nothing. Repeated items
    each have their own row.

    Documents are read once, while this function runs. Only their passages that may occur in an item are
    stored and shuffled. An item meets those documents only that hold one of its rarer runs, so a phrase
    that many items and documents share pairs none of them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _spaced(F.col("text")).alias("text"))
    tests = benchmark.select(F.col("item_id").cast("long").alias("item_id"), _spaced(F.col("text")).alias("text"))
    made = tests.mapInArrow(_items(min_tile), "item_id long, item_words binary, seed_words int, seeds array<long>")
    named = materialize(made.where(F.size("seeds") > 0).withColumn("item", F.sha2("item_words", 256)), "items")
    items = named.drop("item_id").dropDuplicates(["item"])  # equal items are compared once
    item_seeds = items.select("item", "seed_words", F.posexplode("seeds").alias("at", "seed"))
    known = bitmaps.build(item_seeds, "seed")
    sizes = sorted(r["seed_words"] for r in items.select("seed_words").distinct().collect())
    # Stored, as the joins below need it and it takes a pass over all texts.
    passages = materialize(texts.mapInArrow(_passages(known, sizes), "doc_id long, passages binary, seeds array<long>"), "passages")
    held = passages.select("doc_id", F.explode("seeds").alias("seed"))
    counts = held.groupBy("seed").agg(F.count("*").alias("held_by"))
    found = item_seeds.join(counts, "seed", "left").groupBy("item", "seed_words").agg(
        F.collect_list(F.struct("at", "seed", F.coalesce("held_by", F.lit(0)).alias("held_by"))).alias("found")
    )
    telling = found.mapInArrow(_telling_seeds(min_coverage), "item string, seeds array<long>").select("item", F.explode("seeds").alias("seed"))
    pairs = held.join(telling, "seed").select("doc_id", "item").distinct()
    both = pairs.join(passages.drop("seeds"), "doc_id").join(items.select("item", "item_words"), "item")
    tiled = both.mapInArrow(_tile_pairs(min_tile), "doc_id long, item string, covered_words long, item_words long")
    leaks = tiled.withColumn("coverage", F.col("covered_words") / F.col("item_words")).where(F.col("coverage") >= min_coverage)
    return leaks.join(named.select("item", "item_id"), "item").select("doc_id", "item_id", "covered_words", "item_words", "coverage")


def without_leaks(docs: DataFrame, leaks: DataFrame, min_item_words: int = MIN_TILE) -> DataFrame:
    """The documents that give no test item away, with all their columns.

    Items of fewer than ``min_item_words`` words remove nothing, as every text with such a word or phrase holds them.
    """
    telling = leaks.where(F.col("item_words") >= min_item_words).select("doc_id").distinct()
    return docs.join(telling, "doc_id", "left_anti").select(docs.columns)
