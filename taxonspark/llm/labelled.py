"""Training samples of labelled documents, and the split that keeps some labels for measuring."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from taxonspark.session import materialize, remove_own_outputs

#: Labelled documents that a model is fitted on, at most.
MAX_TRAINING_DOCS = 10_000
#: Bytes that their features take on the Spark driver, at most. A document needing over 1/64 of this isn't learned from.
MAX_TRAINING_BYTES = 1 << 28


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by their id, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_features(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    features: Callable,
    schema: str,
    limit: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> pa.Table:
    """Features of up to ``limit`` labelled documents that aren't held out, picked by a hash of their ids.

    ``features`` maps Arrow batches of ``doc_id, text, label`` to batches of ``doc_id, bytes`` and the
    columns of ``schema``; ``bytes`` says how large these are. Features are stored by the executors,
    and only ``max_bytes`` of them are fetched. Labels that are null are ignored.
    """
    known = labels.where(F.col(label).isNotNull() & ~is_held_out())
    chosen = known.select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    folders: list[str] = []
    made = materialize(rows.mapInArrow(features, f"doc_id long, bytes long, {schema}"), "training-features", folders)
    # One row for each chosen document, so one task can add them up.
    sizes = made.groupBy("doc_id").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") <= max_bytes // 64)
    upto = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fits = sizes.select("doc_id", F.sum("bytes").over(upto).alias("upto")).where(F.col("upto") <= max_bytes)
    table = made.join(F.broadcast(fits.select("doc_id")), "doc_id", "left_semi").drop("doc_id", "bytes").toArrow()
    remove_own_outputs(docs.sparkSession, folders)
    return table
