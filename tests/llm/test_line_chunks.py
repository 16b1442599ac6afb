"""Removal of repeated passages against a set of all runs of words, on made-up texts."""

from __future__ import annotations

import random

from taxonspark.llm.line_chunks import drop_repeated_passages, repeated_passages

SIZE = 20


def repeated_words(texts: dict[int, str]) -> dict[int, list[bool]]:
    """Which words lie in a run of ``SIZE`` that stands earlier without overlapping it."""
    seen: dict[tuple, tuple[int, int]] = {}
    out = {}
    for i, text in sorted(texts.items()):
        words = text.split()
        out[i] = [False] * len(words)
        for at in range(len(words) - SIZE + 1):
            run = tuple(words[at : at + SIZE])
            if run in seen and (seen[run][0] < i or seen[run][1] + SIZE <= at):
                out[i][at : at + SIZE] = [True] * SIZE
            seen.setdefault(run, (i, at))
    return out


def made_up_texts() -> dict[int, str]:
    rng = random.Random(7)

    def prose(n: int) -> str:
        return " ".join(f"w{rng.randrange(3000)}" + rng.choice(["", "", "", ",", ".", ".\n", "\n\n"]) for _ in range(n))

    passages = [prose(n) for n in (SIZE - 1, SIZE, 30, 60, 200)]
    texts = [prose(rng.randrange(30)) + " " + rng.choice(passages) + " " + prose(rng.randrange(30)) for _ in range(120)]
    texts += [passages[4], passages[4], f"{passages[3]} {passages[3]}", "over and " * 200, "again " * 70, "one. two. three. " * 30, "", " \n "]
    return dict(enumerate(texts))


def test_only_repeated_runs_go_and_nearly_all_of_them(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([*texts.items(), (None, texts[0]), (10_000, None)], "doc_id long, text string").repartition(4)
    gone = {i: [False] * len(t.split()) for i, t in texts.items()}
    for doc_id, first, last in repeated_passages(docs, SIZE).collect():
        gone[doc_id][first:last] = [True] * (last - first)
    want = repeated_words(texts)
    both = [(w, g) for i in texts for w, g in zip(want[i], gone[i], strict=True)]
    assert not any(g and not w for w, g in both)
    assert sum(w and g for w, g in both) > 0.95 * sum(w for w, _ in both)

    for row in drop_repeated_passages(docs, SIZE).collect():
        if row["doc_id"] in texts:
            words, flags = texts[row["doc_id"]].split(), gone[row["doc_id"]]
            assert row["text"].split() == [w for w, g in zip(words, flags, strict=True) if not g]
            assert row["words_removed"] == sum(flags)
        else:
            assert row["text"] == (texts[0] if row["doc_id"] is None else None) and row["words_removed"] == 0


def test_one_shuffle_of_the_texts_serves_comparing_and_cutting(spark, tmp_path):
    spark.createDataFrame([*made_up_texts().items()], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = drop_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"), SIZE)
        kept.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ReusedExchange" in kept._jdf.queryExecution().executedPlan().toString()
