"""Phrase mining against counts of every phrase, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from taxonspark.llm import collocations
from taxonspark.llm.collocations import mine_phrases


def brute_force(rows, min_count: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        size = sum(n for p, n in found.items() if len(p) == 1)
        covered = {q for p, a in found.items() if len(p) == 3 and a >= min_count for q in (p[:2], p[1:]) if 100 * a >= 50 * found[q]}
        scored = []
        for p, a in found.items():
            if len(p) > 1 and a >= min_count and p not in covered:
                score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, size, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return out


@pytest.mark.parametrize("entries", [collocations.ENTRIES, 50])  # the second passes stripes on early
def test_phrases_match_counts_of_every_phrase(spark, monkeypatch, entries):
    monkeypatch.setattr(collocations, "ENTRIES", entries)
    rng = random.Random(3)
    words = ["a", "B", "c", "Ünï", "d-e", "中文", "of", "THE", "x"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " "]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.choice([0, 1, 2, 3, 60]))) for _ in range(150)]
    rows = [(rng.choice(["en", "de", "und", None]), t) for t in [*texts, None, "", "...", "new york city " * 40, "new york"]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, first int")
    got = [tuple(r) for r in mine_phrases(docs, min_count=4, top=50).collect()]
    assert sorted(got) == sorted(brute_force(rows, 4, 50))
    assert len(got) > 50


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(3_000_000_019, 3_000_000_021, 3_000_000_077)], "a long, l long, r long")
    a, l, r = row.first()
    assert row.select(collocations._score(*[row[c] for c in "alr"])).first()[0] == 1_000_000 * a * a // (l * r)


def test_an_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
