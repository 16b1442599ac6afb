"""Record construction and field-level changes: ids, defaults and status patches.

Generated ids come from Spark's ``uuid()``, which is drawn again whenever the
expression is recomputed; callers persist the result (see the jobs) before
anything refers to the new ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonspark.functions.ids import canonical_id, is_valid_id, valid_canonical_id


def new_taxa(changes: DataFrame) -> DataFrame:
    """Record ids for insert changes: the canonical id when valid, a fresh v4 UUID when null.

    Inserts with a non-null but invalid id get no row.
    """
    ins = changes.where(F.col("op") == "insert")
    return ins.where(F.col("id").isNull() | is_valid_id("id")).select(
        "seq",
        F.when(F.col("id").isNull(), F.expr("uuid()")).otherwise(canonical_id("id")).alias("id"),
        F.col("id").isNull().alias("is_new"),
    )


def new_cultivation(records: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Fill defaults: a fresh id, an empty photo list, and the job's start time when missing."""
    start = now or dt.datetime.now(dt.timezone.utc)
    return records.select(
        F.coalesce(F.col("id"), F.expr("uuid()")).alias("id"),
        "species_id",
        "growth_stage",
        "environment_id",
        "notes",
        F.coalesce(F.col("photos"), F.array().cast("array<string>")).alias("photos"),
        F.coalesce(F.col("recorded_at"), F.lit(start).cast("timestamp")).alias("recorded_at"),
        "cultivator",
    )


def species_attributes(species: DataFrame) -> DataFrame:
    return species.withColumn("has_conservation_status", F.col("conservation_status").isNotNull())


def set_conservation_status(changes: DataFrame, species: DataFrame) -> DataFrame:
    """Apply the latest status-only patch per species id; every other field stays as stored.

    Patches are species updates with a valid id; the highest seq per canonical id
    wins, and its status (null clears) replaces the status of rows whose stored
    id equals that canonical id.
    """
    patches = (
        changes.where((F.col("rank") == "species") & (F.col("op") == "update"))
        .select(valid_canonical_id("id").alias("_pid"), "seq", "conservation_status")
        .where(F.col("_pid").isNotNull())
        .groupBy("_pid")
        .agg(F.max_by(F.struct("conservation_status"), F.col("seq")).alias("_patch"))
    )
    joined = species.join(patches, species["id"] == patches["_pid"], "left")
    return joined.select(
        "id",
        "genus_id",
        "specific_epithet",
        "authority",
        "publication_year",
        F.when(F.col("_pid").isNotNull(), F.col("_patch.conservation_status"))
        .otherwise(F.col("conservation_status"))
        .alias("conservation_status"),
    )


def newest_assessments(assessments: DataFrame, species: DataFrame) -> DataFrame:
    """Per assessed species id that the species table holds: its newest assessment.

    Newest is the latest assessed_at, ties broken by the highest seq. This is a
    partial aggregate, so a species assessed a million times costs one row.
    """
    newest = assessments.groupBy("species_id").agg(
        F.max_by(F.struct("status", "assessed_at", "seq"), F.struct("assessed_at", "seq")).alias("a")
    )
    known = species.select(F.col("id").alias("species_id")).distinct()
    return newest.join(known, "species_id", "left_semi").select(
        "species_id", F.col("a.status").alias("status"), F.col("a.assessed_at").alias("assessed_at"), F.col("a.seq").alias("seq")
    )


def refresh_conservation(assessments: DataFrame, species: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns (updates, new species table): each assessed species takes its newest status."""
    updates = newest_assessments(assessments, species)
    u = updates.select(F.col("species_id").alias("_sid"), F.col("status").alias("_status"))
    joined = species.join(u, species["id"] == u["_sid"], "left")
    table = joined.select(
        "id",
        "genus_id",
        "specific_epithet",
        "authority",
        "publication_year",
        F.when(F.col("_sid").isNotNull(), F.col("_status")).otherwise(F.col("conservation_status")).alias(
            "conservation_status"
        ),
    )
    return updates, table
