"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard, stage by stage.

Documents need ``doc_id, text, source, n_chars``. All other columns are carried along, whatever their names; only
``shard`` is replaced in the end. The first stage drops null and empty texts, as they have no content, and rows
without a ``doc_id``, as nothing could be said about them later. Of rows that repeat a ``doc_id``, one stays. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonspark.llm import sharding
from taxonspark.llm.jaccard_join import similar_groups
from taxonspark.llm.mixing import mix_sources, mixed_texts
from taxonspark.llm.quality_rules import apply_quality_rules, fit_content_lines
from taxonspark.llm.string_tiling import find_leaks, without_leaks
from taxonspark.session import materialize, new_output_dir

SHARDS = 40


def keep_content(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """Documents that are mostly content, by line labels learned from the dataset's labelled documents."""
    model = fit_content_lines(docs, spark.read.parquet(f"{dataset}/labels.parquet"))
    kept = apply_quality_rules(docs, model).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once if its row is repeated."""
    first = similar_groups(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    first = materialize(first, "first-copies")
    once = docs.join(first.where("rows = 1").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    repeated = docs.join(first.where("rows > 1").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return once.unionAll(repeated.dropDuplicates(["doc_id"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """Documents that give away no item of the dataset's benchmark. Items of one to four words remove nothing."""
    return without_leaks(docs, find_leaks(docs, spark.read.parquet(f"{dataset}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """The words that the mixture takes from each document; a document taken again has another row."""
    spans, _ = mix_sources(docs)
    return mixed_texts(docs, spans).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def shard(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """The documents with the shard that each belongs to. All rows of a document share one."""
    return sharding.assign_shards(docs, sharding.write_slot_map(docs, SHARDS, new_output_dir(spark, "slot-map")))


STAGES = [
    ("quality rules", keep_content),
    ("near copies", keep_one_copy),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply all stages to the dataset's documents. Each stage's result is stored once and read by the next."""
    out = new_output_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{dataset}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, dataset).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
