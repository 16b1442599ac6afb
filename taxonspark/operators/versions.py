"""The taxonomy over time: every version of each taxon through a change batch, and what follows from them.

A version stands from the change that made it until the change that ended it. Questions about a moment or
about taxa that belong together join on ids, and only then compare these intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonspark.functions.ids import valid_canonical_id
from taxonspark.operators.changes import RANKS, SUCCESS
from taxonspark.operators.joins import left_join_keyed
from taxonspark.operators.scan import plan_ranges, previous_row
from taxonspark.schemas import RANK_NAME_COLUMN, RANK_PARENT_COLUMN, RANK_TABLE, SCHEMAS

VERSION_COLUMNS = (
    "rank", "id", "valid_from", "valid_to", "parent_id", "name", "authority", "publication_year", "conservation_status"
)


def _id(column: str) -> Column:
    """The canonical id, or an invalid one as it is stored."""
    return F.coalesce(valid_canonical_id(column), F.col(column))


def _stored_rows(table: DataFrame, rank: str) -> DataFrame:
    def own(column: str | None) -> Column:
        return F.col(column) if column in table.columns else F.lit(None)

    parent = RANK_PARENT_COLUMN[rank]
    return table.select(
        F.lit(rank).alias("rank"),
        valid_canonical_id("id").alias("_key"),
        _id("id").alias("id"),
        (_id(parent) if parent else F.lit(None)).cast("string").alias("parent_id"),
        F.col(RANK_NAME_COLUMN[rank]).alias("name"),
        "authority",
        own("publication_year").cast("int").alias("publication_year"),
        own("conservation_status").cast("string").alias("conservation_status"),
    ).distinct()


def taxon_versions(outcomes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per version of a taxon, from a batch's outcomes and the taxonomy stored before it.

    ``valid_from`` is the ``seq`` of the insert or update that made the version, null if it was stored before.
    ``valid_to`` is that of the update or delete that ended it, null if it still stands. Rejected changes leave no
    trace. A stored id with differing rows has several versions until its first change.
    """
    done = outcomes.where(F.col("outcome").isin(*SUCCESS)).withColumn("_back", -F.col("seq"))
    # Going backwards, the row before a change is the next change of the same taxon.
    back = F.col("_back")
    changes = previous_row(done, ["rank", "cid"], back, [back], ["seq"], plan_ranges(done, back), "_next")
    of_species = F.col("rank") == "species"
    made = changes.where(F.col("outcome") != "deleted").select(
        "rank",
        F.col("cid").alias("id"),
        F.col("seq").alias("valid_from"),
        F.col("_next.seq").alias("valid_to"),
        F.col("cparent").alias("parent_id"),
        "name",
        "authority",
        F.when(of_species, F.col("publication_year")).alias("publication_year"),
        F.when(of_species, F.col("conservation_status")).alias("conservation_status"),
    )
    stored = _stored_rows(tables[RANK_TABLE[RANKS[0]]], RANKS[0])
    for rank in RANKS[1:]:
        stored = stored.unionByName(_stored_rows(tables[RANK_TABLE[rank]], rank))
    first = done.groupBy(F.col("rank").alias("_rank"), F.col("cid").alias("_cid")).agg(F.min("seq").alias("valid_to"))
    kept = left_join_keyed(stored, first, [(stored["rank"], first["_rank"]), (stored["_key"], first["_cid"])])
    return kept.withColumn("valid_from", F.lit(None).cast("long")).select(*VERSION_COLUMNS).unionByName(made)


def stands_after(seq: Column | int) -> Column:
    """Whether a version stands once change ``seq`` is applied."""
    seq = seq if isinstance(seq, Column) else F.lit(seq)
    return (F.col("valid_from").isNull() | (F.col("valid_from") <= seq)) & (F.col("valid_to").isNull() | (F.col("valid_to") > seq))


def taxonomy_at(versions: DataFrame, seq: int) -> dict[str, DataFrame]:
    """Families, genera and species as they stood after change ``seq``, with their declared columns."""
    standing = versions.where(stands_after(seq))
    out = {}
    for rank in RANKS:
        names = {"id": "id", RANK_NAME_COLUMN[rank]: "name", RANK_PARENT_COLUMN[rank]: "parent_id"}
        schema = SCHEMAS[RANK_TABLE[rank]]
        out[RANK_TABLE[rank]] = standing.where(F.col("rank") == rank).select(*[F.col(names.get(c, c)).alias(c) for c in schema.names])
    return out


def versions_at(versions: DataFrame, moments: DataFrame) -> DataFrame:
    """The versions that stood at each of many moments: ``moments`` has ``rank``, a canonical ``id`` and ``seq``."""
    return versions.join(moments.select("rank", "id", "seq"), ["rank", "id"]).where(stands_after(F.col("seq")))


def synonyms(versions: DataFrame) -> DataFrame:
    """Former full names of each species that is still stored: ``species_id, former_name, present_name, lost_at``.

    A full name is the genus name, a space and the epithet. It changes when a species is renamed or moved, and when
    its genus is renamed. ``lost_at`` is the change that last took the name away.
    """
    species = versions.where(F.col("rank") == "species")
    genera = versions.where(F.col("rank") == "genus").select(
        F.col("id").alias("parent_id"), F.col("name").alias("_genus"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")
    )
    # Nulls are open ends, which greatest and least pass over.
    start, end = F.greatest("valid_from", "_from"), F.least("valid_to", "_to")
    names = species.join(genera, "parent_id").where(start.isNull() | end.isNull() | (start < end))
    full = F.when(F.col("name").isNotNull() & F.col("_genus").isNotNull(), F.concat_ws(" ", "_genus", "name"))
    held = names.select("id", full.alias("full"), end.alias("end")).where(F.col("full").isNotNull())
    held = held.groupBy("id", "full").agg(F.max("end").alias("lost_at"), F.max(F.col("end").isNull()).alias("present"))
    per_species = held.where("present").groupBy("id").agg(F.min("full").alias("present_name"))
    stored = species.where(F.col("valid_to").isNull()).select("id").distinct().join(per_species, "id", "left")
    return held.where("not present").join(stored, "id").select(
        F.col("id").alias("species_id"), F.col("full").alias("former_name"), "present_name", "lost_at"
    )
