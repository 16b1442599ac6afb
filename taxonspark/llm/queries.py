"""Corpus jobs over a dataset folder; each takes (spark, dataset folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonspark.llm import sharding
from taxonspark.llm.collocations import mine_phrases
from taxonspark.llm.jaccard_join import similar_groups
from taxonspark.llm.line_chunks import drop_repeated_passages
from taxonspark.llm.mixing import mix_sources, words_taken
from taxonspark.llm.previous_factors import drop_repeated_strings
from taxonspark.llm.quality_classifier import fit_quality, score_quality
from taxonspark.llm.quality_rules import apply_quality_rules, fit_content_lines
from taxonspark.llm.string_tiling import find_leaks
from taxonspark.llm.token_counts import count_tokens
from taxonspark.llm.toxicity import fit_toxicity, score_toxicity
from taxonspark.session import new_output_dir

SHARDS = 40


def _table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{dataset}/{name}.parquet")


def token_counts(spark: SparkSession, dataset: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Tokens of each document, for budgets and for finding texts that don't fit a context window.

    ``tokenizer`` must drop white space; by default it is ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    Give a ``cache`` folder to keep counts between runs; without one, each run has its own.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache = cache or new_output_dir(spark, "token-cache")
    return count_tokens(_table(spark, dataset, "documents"), tokenizer, cache, by_word=True)


def repeated_passages(spark: SparkSession, dataset: str) -> DataFrame:
    """The documents without passages of 50 words that the corpus holds before, and how many words each lost."""
    return drop_repeated_passages(_table(spark, dataset, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, dataset: str) -> DataFrame:
    """Documents that give away items of the benchmark, with the share of each item that they hold."""
    return find_leaks(_table(spark, dataset, "documents"), _table(spark, dataset, "benchmark"))


def quality_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Each document's probability of being good text, learned from the labelled ones."""
    docs = _table(spark, dataset, "documents")
    return score_quality(docs, fit_quality(docs, _table(spark, dataset, "labels")))


def source_mixture(spark: SparkSession, dataset: str) -> DataFrame:
    """How many words a mixture of the sources by weight takes from each document, and the output shards they go to."""
    spans, documents = mix_sources(_table(spark, dataset, "documents"))
    return words_taken(spans, documents).select("doc_id", "size", "source_size", "target", "taken", "shards")


def shard_assignment(spark: SparkSession, dataset: str) -> DataFrame:
    """Each document's shard, of 40 with near-equal bytes, and its place there."""
    docs = _table(spark, dataset, "documents")
    slot_map = sharding.write_slot_map(docs, SHARDS, new_output_dir(spark, "slot-map"))
    placed = sharding.shard_places(docs, slot_map)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def near_copies(spark: SparkSession, dataset: str) -> DataFrame:
    """Each document's group of near copies: 5-word shingles, Jaccard similarity of 0.75 or more."""
    return similar_groups(_table(spark, dataset, "documents"))


def quality_verdicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Counts of what marks bad text, and whether each document is worth keeping."""
    docs = _table(spark, dataset, "documents")
    return apply_quality_rules(docs, fit_content_lines(docs, _table(spark, dataset, "labels")))


def toxicity_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Each document's probability of being toxic, learned from the labelled ones."""
    docs = _table(spark, dataset, "documents")
    return score_toxicity(docs, fit_toxicity(docs, _table(spark, dataset, "labels")))


def repeated_strings(spark: SparkSession, dataset: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that the corpus holds more than once."""
    docs = _table(spark, dataset, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return drop_repeated_strings(docs, keep_first=False).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrases(spark: SparkSession, dataset: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, dataset, "documents"))
