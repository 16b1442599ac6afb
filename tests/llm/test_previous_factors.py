"""Removal of repeated strings against a set of all strings, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from taxonspark.llm.previous_factors import drop_repeated_strings


def brute_force(rows: list[tuple], length: int, keep_first: bool) -> dict:
    """Kept bytes and removed spans by id."""
    texts = [(i, (t or "").encode()) for i, t in sorted(rows, key=lambda r: r[0])]
    counts = Counter(t[s : s + length] for _, t in texts for s in range(len(t) - length + 1))
    seen: set[bytes] = set()
    out = {}
    for i, t in texts:
        gone = [False] * len(t)
        for s in range(len(t) - length + 1):
            string = t[s : s + length]
            if (string in seen) if keep_first else counts[string] > 1:
                gone[s : s + length] = [True] * length
            seen.add(string)
        edges = [s for s in range(len(t) + 1) if (s < len(t) and gone[s]) != (s > 0 and gone[s - 1])]
        out[i] = (bytes(c for c, g in zip(t, gone, strict=True) if not g), list(zip(edges[::2], edges[1::2], strict=True)))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    letters = "abcdefgh é中\n"
    passages = ["".join(rng.choices(letters, k=n)) for n in (19, 20, 21, 60, 300)]

    def noise() -> str:
        return "".join(rng.choices(letters, k=rng.choice([0, 1, 15, 40])))

    texts = [noise() + rng.choice(passages) + noise() + rng.choice(passages) + noise() for _ in range(60)]
    texts += [None, "", "short", "x" * 500, "xy" * 300, "x" * 20, passages[4], passages[4], passages[4] * 3]
    # One run of bytes in many places, each time between other text.
    texts += [noise() + "the same few words" + noise() for _ in range(40)]
    return list(enumerate(texts))


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("bucket_stretches", [20_000, 2])  # the second compares most strings by their hashes
def test_cuts_match_a_set_of_all_strings(spark, rows, keep_first, bucket_stretches):
    docs = spark.createDataFrame([(*r, "k", 7) for r in rows], "doc_id long, text string, kept string, start int").repartition(5)
    got = drop_repeated_strings(docs, 20, keep_first, bucket_stretches)
    assert got.columns == ["doc_id", "text", "start", "kept", "removed"]
    found = {r["doc_id"]: (bytes(r["kept"]), [tuple(s) for s in r["removed"]]) for r in got.collect()}
    assert found == brute_force(rows, 20, keep_first)


def test_rows_without_an_id_come_first(spark):
    text = "a passage that is long enough to count"
    docs = spark.createDataFrame([(1, text), (None, text), (2, text), (2, text)], "doc_id long, text string")
    left = [(r["doc_id"], bytes(r["kept"]).decode()) for r in drop_repeated_strings(docs, 20).collect()]
    assert sorted(left, key=str) == [(1, ""), (2, ""), (2, ""), (None, text)]


def test_an_empty_table_stays_empty(spark):
    assert drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
