"""Corpus operators against plain versions that try every case, on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taxonspark.llm import jaccard_join, mixing, sharding, string_tiling
from taxonspark.llm.line_crf import LineModel, read_lines
from taxonspark.llm.quality_rules import apply_quality_rules
from taxonspark.llm.words import hash_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tiled_words(item, text, least):
    """How many words of ``item`` greedy tiles cover, by comparing every pair of places in every round."""
    ours, theirs = [False] * len(item), [False] * len(text)
    least = min(least, len(item))
    for size in range(min(len(item), len(text)), least - 1, -1):
        for i in range(len(item) - size + 1):
            for j in range(len(text) - size + 1):
                if any(ours[i : i + size]):
                    break
                if item[i : i + size] == text[j : j + size] and not any(theirs[j : j + size]):
                    ours[i : i + size] = theirs[j : j + size] = [True] * size
    return sum(ours)


def test_leaks_match_tiles_of_all_pairs(spark):
    rng = random.Random(5)
    opening = "in which of these cases is it true that".split()
    items = [opening + rng.choices([f"w{i}" for i in range(60)], k=rng.randrange(3, 25)) for _ in range(30)]
    items += [items[0], ["fern"], ["green", "moss"], [], opening]
    texts = [[], opening, ["fern"]]
    for item in items:
        parts = [item[a : a + 6] for a in range(0, len(item), 6)]
        for keep in (len(parts), max(1, len(parts) // 2)):
            some = rng.sample(parts, min(keep, len(parts)))
            texts.append([w for p in some for w in [*p, rng.choice(["and", "w1", "w2"])]])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(-1, None)], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(-1, None)], "item_id long, text string")
    want = set()
    for (d, text), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        covered = tiled_words(item, text, string_tiling.MIN_TILE) if item else 0
        if item and covered / len(item) >= string_tiling.MIN_COVERAGE:
            want.add((d, i, covered, len(item)))
    got = string_tiling.find_leaks(docs, tests)
    assert {tuple(r)[:4] for r in got.collect()} == want and len(want) > 40
    # A text that says "fern" gives away only an item of one word, which removes nothing.
    left = {r["doc_id"] for r in string_tiling.without_leaks(docs, got).collect()}
    assert left == {-1, *range(len(texts))} - {d for d, _, _, n in want if n >= string_tiling.MIN_TILE} and 2 in left


def test_a_document_that_covers_an_item_holds_one_of_its_rarest_seeds():
    rng = np.random.default_rng(6)
    for _ in range(200):
        words = rng.integers(1, 30, rng.integers(5, 30)).astype(np.uint64)
        seeds = hash_runs(words, 5).view(np.int64)
        held_by = np.array([hash(int(s)) % 7 for s in seeds])
        rarest = string_tiling._rarest(seeds, held_by, 5, 0.6)
        covered = np.zeros(len(words), bool)
        for i in np.flatnonzero(~np.isin(seeds, rarest)):
            covered[i : i + 5] = True
        assert covered.mean() < 0.6
    # What many documents share, at the start of an item of 20 words, isn't among them.
    seeds = np.arange(16)
    assert string_tiling._rarest(seeds, np.where(seeds < 6, 10**6, 1), 5, 0.6).min() >= 6


def test_blocks_hold_the_words_and_sources_that_were_drawn(spark):
    rng = random.Random(7)
    texts = [" ".join(f"d{d}w{i}" for i in range(rng.randrange(0, 90))) for d in range(60)] + [None, "", " \n"]
    source = [rng.choice(["a", "a", "a", "b", None]) for _ in texts]
    docs = spark.createDataFrame([(i, t, source[i], 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, shard int")
    spans, _ = mixing.mix_sources(docs, block_words=16, shard_slots=32)
    drawn, words = collections.defaultdict(set), collections.defaultdict(list)
    for r in spans.collect():
        drawn[r["shard"]].add((r["slot"], source[r["doc_id"]]))
        words[r["shard"], r["slot"]] += WORD.findall(texts[r["doc_id"]])[r["from_word"] : r["to_word"]]
    blocks = mixing.mixed_blocks(docs, spans).collect()
    by_shard = collections.defaultdict(list)
    for r in blocks:
        by_shard[r["shard"]].append(r)
        assert sorted(WORD.findall(r["text"])) == sorted(words[r["shard"], r["slot"]]) and len(WORD.findall(r["text"])) <= 16
    assert len(by_shard) > 2 and by_shard.keys() == drawn.keys()
    for shard, rows in by_shard.items():
        assert [r["slot"] for r in rows] == list(range(len(rows)))
        assert collections.Counter(r["source"] for r in rows) == collections.Counter(s for _, s in drawn[shard])
    assert mixing.mixed_blocks(docs.limit(0), spans.limit(0)).count() == 0


def test_slots_go_to_the_lightest_shard(spark):
    rng = random.Random(8)
    loads = [(i, rng.choice([0, 5, 7, 100, rng.randrange(1000)])) for i in range(200)]
    held, want = [0] * 7, {}
    for size, slot in sorted(((b, s) for s, b in loads), reverse=True):
        want[slot] = held.index(min(held))
        held[want[slot]] += size
    got = sharding.assign_slots(spark.createDataFrame(loads, "virtual_slot int, bytes long"), 7)
    assert dict(map(tuple, got.collect())) == want


@pytest.fixture(scope="module")
def marked():
    """Made-up texts with symbols, repeated lines and repeated runs of words."""
    rng = random.Random(9)
    line = lambda: " ".join(rng.choices(["ab", "é", "#x", "$", "y<z>", "Q", "1&2", "植物"], k=rng.randrange(0, 12)))
    texts = [None, "", "\n", " \t\n \t", "one", "a b c d e f g h " * 3]
    for _ in range(300):
        lines = [line() for _ in range(rng.randrange(1, 8))]
        texts.append(rng.choice(["\n", "\n", "\r\n", " "]).join(lines + rng.choices(lines, k=rng.randrange(0, 3))))
    return texts


def test_quality_counts_match_a_plain_count(spark, marked):
    def count(text):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = collections.Counter(windows)
        again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed

    docs = spark.createDataFrame(list(enumerate(marked)), "doc_id long, text string")
    model = LineModel(np.zeros(37), np.zeros((2, 2)))
    got = {r[0]: tuple(r[1:7]) for r in apply_quality_rules(docs, model).collect()}
    assert got == {i: count(t) for i, t in enumerate(marked)}


def test_line_labels_and_marginals_match_all_sequences(marked):
    rng = np.random.default_rng(10)
    lines = read_lines(pa.array([t for t in marked if (t or "").count("\n") < 7][:80]))
    model = LineModel(rng.normal(0, 1, lines.features.shape[1]), rng.normal(0, 1, (2, 2)))
    best, (good, _) = model.best_labels(lines), model.marginals(lines)
    scores = lines.features @ model.weights
    for a, b in zip(lines.at[:-1], lines.at[1:], strict=True):
        options = np.array(list(itertools.product((0, 1), repeat=b - a)))
        total = options @ scores[a:b] + model.follows[options[:, :-1], options[:, 1:]].sum(axis=1)
        weight = np.exp(total - total.max())
        assert np.allclose(weight @ options / weight.sum(), good[a:b])
        assert np.isclose(total[(options == best[a:b]).all(axis=1)][0], total.max())


def test_models_learn_though_some_labelled_texts_are_very_long(spark):
    from taxonspark.llm.labelled import training_features
    from taxonspark.llm.line_crf import _features

    texts = [(i, "a good line\n" * (3000 if i % 10 == 0 else 3)) for i in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    table = training_features(docs, labels, "quality", _features, "features binary, length binary, label int", max_bytes=64 * 1000)
    size = [len(f) + len(n) for f, n in zip(table.column("features").to_pylist(), table.column("length").to_pylist(), strict=True)]
    assert len(size) > 50 and max(size) <= 1000 and sum(size) <= 64 * 1000


def test_unlike_cells_of_a_large_partition_do_not_count_as_frequent(monkeypatch):
    """Texts of made-up words share one line; few slots stand for far more cells, as in a large file."""
    monkeypatch.setattr(jaccard_join, "_COUNTER_BITS", 12)
    line = " ".join(f"same{i}" for i in range(30))
    texts = [" ".join(f"w{n}x{i}" for i in range(300)) + " " + line for n in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    (counted,) = jaccard_join._count_cells(5, 75)(iter([batch]))
    assert 10 <= counted.num_rows <= 100


def test_shared_cells_meet_in_few_rows_whatever_tasks_and_buckets_they_come_from():
    rng = random.Random(3)
    made = [(i, rng.randrange(500) * 10**15) for i in range(1, 400) for _ in range(5)]
    rows = [jaccard_join._deal([np.array([i for i, _ in part])], [np.array([c for _, c in part], np.uint64)], 7) for part in (made[:900], made[900:])]
    assert sum(r.num_rows for r in rows) == 14
    order = sorted((b, n, k) for n, r in enumerate(rows) for k, b in enumerate(r.column("bucket").to_pylist()))
    got = {pair for m in jaccard_join._meet(rows[n].slice(k, 1) for _, n, k in order) for pair in zip(*(c.to_pylist() for c in m.columns), strict=True)}
    sets = collections.defaultdict(set)
    for i, cell in made:
        sets[cell].add(i)
    assert got == {(min(s), i) for s in sets.values() if len(s) > 1 for i in s}


def test_close_sketches_match_all_pairs_though_tiles_span_batches(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PAIRS", 50)
    rng = np.random.default_rng(4)
    rows = []
    for tile in range(12):
        base = np.unique(rng.integers(0, 2**63, 90).astype(np.uint64))
        for _ in range(int(rng.integers(1, 30))):
            kept = base[rng.random(len(base)) < rng.choice([0.6, 0.95])]
            rows.append((tile // 3, tile % 3, len(rows), int(rng.integers(0, 4)), kept))
    table = [pa.array(c) for c in zip(*[(*r[:4], jaccard_join._sketch(r[4])) for r in rows], strict=True)]
    batch = pa.RecordBatch.from_arrays(table, ["center", "tile", "set_id", "root", "sketch"])
    got = {i for m in jaccard_join._close_sketches(75)(batch.slice(k, 17) for k in range(0, len(rows), 17)) for i in m.column("set_id").to_pylist()}

    def odd(s, bits):
        return np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1

    close = set()
    for a, b in itertools.combinations(rows, 2):
        n, m = sorted((len(a[4]), len(b[4])))
        bits = max(64, 1 << (n - 1).bit_length())
        if a[:2] == b[:2] and a[3] != b[3] and 100 * n >= 75 * m and 175 * int((odd(a[4], bits) ^ odd(b[4], bits)).sum()) <= 25 * (n + m):
            close |= {a[2], b[2]}
    assert got == close and 0 < len(close) < len(rows)
