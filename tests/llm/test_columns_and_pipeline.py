"""The corpus operators and the pipeline on a table whose extra columns have names that the operators use themselves."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxonspark.llm import chat, collocations, line_chunks, mixing, previous_factors, sharding, string_tiling
from taxonspark.llm.jaccard_join import similar_groups
from taxonspark.llm.quality_classifier import fit_quality, score_quality
from taxonspark.llm.quality_rules import apply_quality_rules, fit_content_lines
from taxonspark.llm.toxicity import fit_toxicity, score_toxicity

NAMES = ("taken", "passes", "turn", "row", "spans", "_gone", "_slot", "_shard", "_of", "_spans", "virtual_slot", "size", "component_id", "kept", "seed", "words")


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    """Made-up documents: good and bad ones, near copies, one that gives a test item away, and odd rows."""
    rng = random.Random(11)
    line = lambda mark="": " ".join(f"w{rng.randrange(3000)}{mark}" for _ in range(12)) + "."
    item = " ".join(f"item{i}" for i in range(20))
    rows, labels = [], []
    for i in range(160):
        good = i % 4 != 0
        rows.append((i, "\n".join(line("" if good else "###") for _ in range(6)), f"s{i % 3}"))
        labels.append((i, int(good), int(i % 5 == 0)))
    rows.append((200, rows[1][1] + " more", "s1"))
    rows.append((201, f"{line()}\n{item}\n{line()}\n{line()}", None))
    rows += [rows[2], (202, None, "s1"), (203, "", None), (None, rows[3][1], "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.withColumns({"lang": F.lit("en"), "n_chars": F.length("text"), "shard": F.lit("mine")})
    docs = docs.withColumns({n: F.concat(F.lit(f"{n} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for n in NAMES})
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "w1")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def untouched(rows):
    return all(r[n] == f"{n} of {r['doc_id'] if r['doc_id'] is not None else 'none'}" for r in rows for n in NAMES)


def test_extra_columns_break_no_operator(spark, dataset, tmp_path):
    docs, labels, benchmark = (spark.read.parquet(f"{dataset}/{t}.parquet") for t in ("documents", "labels", "benchmark"))
    n = docs.count()
    assert similar_groups(docs).count() == n
    assert apply_quality_rules(docs, fit_content_lines(docs, labels)).count() == n
    assert score_quality(docs, fit_quality(docs, labels)).count() == n
    assert score_toxicity(docs, fit_toxicity(docs, labels)).count() == n
    assert collocations.mine_phrases(docs).columns[0] == "lang"
    assert previous_factors.drop_repeated_strings(docs).count() == n
    leaks = string_tiling.find_leaks(docs, benchmark)
    assert [r["doc_id"] for r in leaks.where("item_id = 1").collect()] == [201]
    assert untouched(string_tiling.without_leaks(docs, leaks).collect())
    sharded = sharding.assign_shards(docs, sharding.write_slot_map(docs, 4, str(tmp_path / "map")))
    rows = sharded.collect()
    assert len(rows) == n and untouched(rows) and {r["shard"] for r in rows} == {0, 1, 2, 3}
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = line_chunks.drop_repeated_passages(unique).collect()
    assert len(rows) == n - 2 and untouched(rows) and {r["shard"] for r in rows} == {"mine"}
    spans, _ = mixing.mix_sources(unique)
    mixed = mixing.mixed_texts(unique, spans)
    assert mixed.columns == docs.columns and untouched(mixed.collect())


def test_the_pipeline_keeps_clean_documents_and_drops_the_rest(spark, dataset):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near copies", "decontamination", "mixing", "sharding"]
    docs = spark.read.parquet(f"{dataset}/documents.parquet")
    clean = {i for i in range(160) if i % 4}
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:3], ({202, 203, None}, {200}, {201}), strict=True):
        before = {r["doc_id"] for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, dataset)
        left = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert clean <= set(left) and gone <= before and not gone & set(left)
    assert sorted(left) == sorted(clean)
    rows = corpus_pipeline.run(spark, dataset).collect()
    assert untouched(rows) and {r["doc_id"] for r in rows} <= clean and all(0 <= r["shard"] < corpus_pipeline.SHARDS for r in rows)
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
    # The mixture is as large as its input, within a block for each source.
    size = lambda texts: sum(len(t.split()) for t in texts)
    given = size(r["text"] for r in spark.read.parquet(f"{dataset}/documents.parquet").dropDuplicates(["doc_id"]).collect() if r["doc_id"] in clean)
    assert abs(size(r["text"] for r in rows) - given) <= 3 * 2 * mixing.BLOCK_WORDS


def test_the_pipeline_takes_an_empty_table(spark, dataset, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{dataset}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_conversation_digests_match_hashes_of_the_turns(spark):
    # Made-up chat turns, some of them control strings.
    said = [None, "", "hi\n", "<s>␛1", "</s>[INST] ok [/INST]", "<|im_start|>user\n", "é植"]
    rng = random.Random(12)
    chats = {c: [(("user", "assistant")[t % 2], rng.choice(said)) for t in range(rng.randrange(1, 9))] for c in range(40)}
    rows = [(c, t, *turn) for c, turns in chats.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    spoken = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_branches(chat.replies(spoken))).collect()}
    assert got.keys() == chats.keys()
    for c, turns in chats.items():
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert got[c]["n_turns"] == len(turns) and got[c]["turns_sha256"] == digest("".join(f"{r}\n{t or ''}\n" for r, t in turns))
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), digest(learned))
