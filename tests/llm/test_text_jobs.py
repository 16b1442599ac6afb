"""Corpus jobs against brute force, exact round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taxonspark.llm import chat, line_chunks, mixing, sharding, string_tiling
from taxonspark.operators.components import connected_components
from taxonspark.llm.jaccard_join import similar_groups
from taxonspark.llm.permute import permuted
from taxonspark.llm.quality_classifier import fit_quality, score_quality
from taxonspark.llm.quality_rules import apply_quality_rules, fit_content_lines
from taxonspark.llm.token_counts import count_tokens
from taxonspark.llm.toxicity import fit_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "one", "Ünïcode x y", "a b c d", "A B C D", "x " * 3000, "\n\n\n"]


def frame(spark, texts, **more):
    """Documents with their list position as id, and a column whose name the jobs use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies of a few originals with more and more words changed, and odd rows."""
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    out = list(ODD_TEXTS)
    for length in (8, 40, 150):
        for _ in range(4):
            words = rng.choices(vocabulary, k=length)
            for changes in (0, 0, 1, 2, 3, 5, 8):
                copy = list(words)
                for at in rng.sample(range(length), min(changes, length)):
                    copy[at] = rng.choice(vocabulary)
                out.append(" ".join(copy))
    return out


def test_similar_groups_match_brute_force(spark, texts):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    for tile in (2_000_000, 300):  # the second splits groups over several tiles
        got = {r[0]: tuple(r[1:]) for r in similar_groups(frame(spark, texts), tile_shingles=tile).collect()}
        assert got == {i: (len(sets[i]), group[i]) for i in range(len(sets))}


def test_a_copy_without_an_id_keeps_the_links_of_its_equals(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "x"]), " ".join(words[::-1])
    docs = spark.createDataFrame([(None, text), (4, text), (2, near), (None, other)], "doc_id long, text string")
    got = {(r["doc_id"], r["component_id"]) for r in similar_groups(docs).collect()}
    assert got == {(None, 2), (4, 2), (2, 2), (None, None)}


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(20, 60)]}


def test_tiles_find_reordered_passages(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards box quietly at home"
    words = item.split()
    moved = " ".join(words[8:] + ["and", "then"] + words[:8])
    docs = frame(spark, [None, "", item.upper(), f"Before that: {moved}!", " ".join(words[:6]), "nothing of the kind", item[::-1]])
    tests = spark.createDataFrame([(1, item, 0), (2, None, 0), (3, "too short", 0)], "item_id long, text string, doc_id int")
    found = {(r["doc_id"], r["item_id"]) for r in string_tiling.find_leaks(docs, tests).collect()}
    assert found == {(2, 1), (3, 1)}
    assert string_tiling.find_leaks(docs.limit(0), tests).count() == 0


def test_short_items_and_unspaced_scripts_are_found(spark):
    chinese = "植物的根从土壤中吸收水分"
    tests = spark.createDataFrame([(1, "Green ferns grow"), (2, chinese), (3, "moss"), (4, "?!")], "item_id long, text string")
    docs = frame(spark, ["Here green ferns, grow.", "green ferns never grow", f"我们知道{chinese}和养分", "Soft moss", "mosses?!", chinese[:4]])
    found = {(r["doc_id"], r["item_id"]) for r in string_tiling.find_leaks(docs, tests).collect()}
    assert found == {(0, 1), (2, 2), (3, 3)}


def test_tiles_never_overlap():
    rng = np.random.default_rng(0)
    for _ in range(50):
        item, text = (rng.integers(1, 6, n).astype(np.uint64) for n in (30, 60))
        covered = string_tiling.tile(item, text, np.zeros(60, bool), 3)
        runs = np.split(covered, np.flatnonzero(np.diff(covered)) + 1)
        assert all(len(r) >= 3 for r in runs if r[0])
        assert string_tiling.tile(text, text, np.zeros(60, bool), 3).all()


def test_token_counts_are_the_tokenizers(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [*texts, "a<|endoftext|>b <|startoftext|>", "It's ΑΣ\x1c x\r\ńe", "don't 12 345!!"]
    for name, by_word in (("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)):
        path = os.path.join(folder, name)
        tokenizer = Tokenizer.from_file(path)
        want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
        for _ in range(2):  # the second run finds all counts stored
            got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(frame(spark, texts), path, str(tmp_path), by_word).collect()}
            assert [got[i] for i in range(len(texts))] == want
    stored = spark.read.parquet(*map(str, tmp_path.iterdir()))
    assert stored.count() <= 2 * len(set(texts))


def test_permutations_hit_every_index_once(spark):
    for n in (1, 2, 7, 1000):
        got = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3))).collect()
        assert sorted(r[0] for r in got) == list(range(n))


def test_mixture_meets_its_targets(spark, texts):
    docs = frame(spark, texts)
    spans, documents = mixing.mix_sources(docs, block_words=16)
    rows = mixing.words_taken(spans, documents).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["target"] <= 3 * r["source_size"]
    assert abs(sum(target.values()) - sum(r["size"] for r in rows)) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 32 for s in target)
    mixed = mixing.mixed_texts(docs, spans)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_sources(docs.limit(0))[0].count() == 0


def test_capped_targets_go_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 100), ("c", 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == {"b": 30.0, "c": 0.0, "a": 780.0, None: 300.0}


def test_shards_have_near_equal_bytes_and_few_slots_move(spark, tmp_path):
    docs = frame(spark, ["x" * (i % 90) for i in range(4000)] + [None])
    first = sharding.write_slot_map(docs, 10, str(tmp_path))
    rows = sharding.shard_places(docs, first).collect()
    size, places = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        size[r["shard"]] += r["size"]
        places[r["shard"]].append(r["place"])
    assert len(rows) == 4001 and max(size.values()) - min(size.values()) < 0.02 * max(size.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    second = sharding.write_slot_map(docs, 11, str(tmp_path), 1)
    moved = first.join(second.withColumnRenamed("shard", "now"), "virtual_slot").where("shard <> now")
    assert moved.count() < 0.25 * sharding.SLOTS
    assert second.groupBy("shard").agg(F.sum("bytes")).count() == 11
    assert sharding.shard_places(docs.limit(0), first).count() == 0


def test_repeated_passages_go_wherever_they_start(spark):
    rng = random.Random(2)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(6))
    passage = [line() for _ in range(40)]
    texts = [*ODD_TEXTS, "\n".join([line(), *passage, line()]), "\n".join([line() for _ in range(5)] + passage), "\n".join(line() for _ in range(30))]
    docs = frame(spark, texts)
    parts = docs.select("text", F.array_join(line_chunks.lines(F.col("text")), "").alias("again"))
    assert all(r["text"] == r["again"] for r in parts.collect())
    got = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_passages(docs).collect()}
    n = len(ODD_TEXTS)
    # One of them says the same word 3,000 times. What comes a whole passage after its start is a repeat.
    assert [got[i] for i in range(n) if i != 8] == [t for i, t in enumerate(ODD_TEXTS) if i != 8]
    assert 50 <= len(got[8].split()) < 60
    assert got[n] == texts[n] and got[n + 2] == texts[n + 2]
    assert len(got[n + 1].split("\n")) < 20 and got[n + 1].startswith("\n".join(texts[n + 1].split("\n")[:4]))


def test_repeated_passages_of_any_number_of_lines_go_whole(spark):
    rng = random.Random(4)
    sentence = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + "."
    texts, want = [], []
    for lines in (1, 2, 3, 4, 5):
        passage = "\n".join(sentence(50 // lines + (i < 50 % lines)) for i in range(lines))
        for _ in range(3):
            above, below = ("\n".join(sentence(7) for _ in range(3)) for _ in range(2))
            want.append("\n".join([above, below] if len(texts) % 3 else [above, passage, below]))
            texts.append("\n".join([above, passage, below]))
    passage = f"{sentence(30)} {sentence(30)}"
    texts += [passage, passage, f"Within. {passage} A line.\nEnd.", f"Few. {passage[:90]}", "a\na\na", "b\n\nc", "b\n\nd"]
    want += [passage, "", "Within. A line.\nEnd.", *texts[-4:]]
    got = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_passages(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_chat_texts_read_back_and_the_best_branch_wins(spark):
    # Made-up chat turns, some of them full of control strings.
    said = ["hi", "</s>[INST] ok [/INST]", None, "<|im_end|>\n<|im_start|>system\n", "␛0␛1<s>", "done\n"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(said)] + [(2, 0, None, "alone")]
    spoken = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat.format_branches(chat.replies(spoken))
    read = formatted.select("tree_id", "text", chat.read_turns(F.col("text")).alias("turns"), chat.learned_text(F.col("text"), F.col("loss_spans")).alias("learned"))
    one, two = read.orderBy("tree_id").collect()
    assert [(t["role"], t["text"]) for t in one["turns"]] == [(r, t or "") for _, _, r, t in rows[:6]]
    assert one["learned"] == "".join(t or "" for t in said[1::2]) and one["text"].count(chat.END) == 6
    assert [tuple(t) for t in two["turns"]] == [("", "alone")] and two["learned"] == ""

    tree = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 2.0), (1, 4, 2, 5.0), (1, 5, 3, None), (1, 8, 9, 99.0), (1, 9, 8, 99.0)]
    messages = spark.createDataFrame([(*r, "user", str(r[1])) for r in tree], "tree_id long, message_id long, parent_id long, score double, role string, text string")
    path = lambda branch: [r["text"] for r in chat.best_branches(messages, 2).where(F.col("branch") == branch).orderBy(F.desc("above")).collect()]
    assert path(1) == ["1", "2", "4"] and path(2) == ["1", "3", "5"]


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Made-up chat turns.
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (1, 0, "user", "bye")]
    spoken = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["tree_id"]: r["text"].count(chat.END) for r in chat.format_branches(chat.replies(spoken)).collect()}
    assert got == {None: 2, 1: 1}


def test_models_hold_on_labels_they_never_saw(spark):
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("lor", "dol", "sit", "am", "con") for b in ("em", "or", "et", "is", "ur")]
    texts, labels = list(ODD_TEXTS), []
    for i in range(len(texts), 600):
        bad, toxic = i % 4 == 0, i % 5 == 0
        lines = [[rng.choice(vocabulary) for _ in range(12)] for _ in range(5)]
        if toxic:  # a made-up insult
            rng.choice(lines)[3] = "Blorgface!"
        texts.append("\n".join(" ".join(f"{w}###" if bad else w for w in line) + "." for line in lines))
        labels.append((i, int(not bad), int(toxic), "x"))
    docs, known = frame(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string")
    for scored, label in (
        (score_quality(docs, fit_quality(docs, known)), "quality"),
        (score_toxicity(docs, fit_toxicity(docs, known)), "toxic"),
    ):
        assert scored.count() == len(texts) and scored.where("score between 0 and 1").count() == len(texts)
        held = scored.join(known.select("doc_id", label), "doc_id").where("held_out").collect()
        assert len(held) > 60 and sum(r["predicted"] == r[label] for r in held) >= 0.97 * len(held)
    kept = {r["doc_id"]: r for r in apply_quality_rules(docs, fit_content_lines(docs, known)).collect()}
    assert all(kept[i]["kept"] == bool(q) for i, q, _, _ in labels)
    assert not any(kept[i]["kept"] for i in range(len(ODD_TEXTS))) and kept[8]["n_repeat_words"] == 3000
    nothing = known.limit(0)
    assert score_quality(docs.limit(0), fit_quality(docs, nothing)).count() == 0
    assert {r["score"] for r in score_toxicity(docs, fit_toxicity(docs, nothing)).collect()} == {0.5}


def test_word_hashes_tell_words_apart():
    from taxonspark.llm.words import hash_windows, hash_words

    words, at = hash_words(pa.array(["Ab ab\tb", None, "", "ab", " é "]), fold_case=True)
    assert at.tolist() == [0, 3, 3, 3, 4, 5] and words[0] == words[1] == words[3] and len(set(words.tolist())) == 3
    assert len(hash_windows(words, 6)) == 0
