"""Key and value checks that report offending rows.

Parquet tables enforce no primary key, NOT NULL or foreign key, so each rule is
an operator returning the rows that break it. Every check is one scan per table
plus partial aggregation; child keys are aggregated before they are joined, so a
parent that owns most children costs one row in the join, not millions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonspark.functions.ids import is_valid_id, valid_canonical_id
from taxonspark.schemas import GROWTH_STAGES, SPECS


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids held by two or more rows of a table, with row and distinct-version counts.

    Ids are counted alone first, so only rows of repeated ids are compared in full.
    """
    parts = []
    for name, df in tables.items():
        repeated = df.where(F.col("id").isNotNull()).groupBy("id").count().where("count > 1").select("id")
        versions = df.join(repeated, "id", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            versions.groupBy("id")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .select(F.lit(name).alias("table_name"), "id", "rows", "versions")
        )
    return union_all(parts)


def missing_required(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row and required column that is null; empty text is present."""
    parts = []
    for name, df in tables.items():
        required = SPECS[name].required
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
        parts.append(
            df.select(F.lit(name).alias("table_name"), F.col("id"), F.explode(missing).alias("column"))
        )
    return union_all(parts)


def orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null parent id matches no parent id exactly."""
    parts = []
    for name, spec in SPECS.items():
        for link in spec.links:
            if name not in tables or link.parent not in tables:
                continue
            child = tables[name]
            parent_ids = tables[link.parent].select(F.col("id").alias("_pid")).where(F.col("_pid").isNotNull())
            parent_ids = parent_ids.distinct()
            parts.append(
                child.where(F.col(link.column).isNotNull())
                .join(parent_ids, F.col(link.column) == F.col("_pid"), "left_anti")
                .select(F.lit(name).alias("table_name"), F.col("id"), F.col(link.column).alias("parent_id"))
            )
    return union_all(parts)


# Child tables that block the delete of a taxon, by the taxon's rank.
CHILD_LINKS = {
    "family": (("genera", "family_id"),),
    "genus": (("species", "genus_id"),),
    "species": (("specimens", "species_id"), ("cultivation_records", "species_id")),
}


def child_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows referring to each canonical parent id, per parent rank: (rank, pid, children).

    Aggregated per child table before any join, so it is one row per parent.
    """
    parts = []
    for rank, links in CHILD_LINKS.items():
        for child, column in links:
            parts.append(
                tables[child]
                .groupBy(column)
                .agg(F.count(F.lit(1)).alias("children"))
                .select(F.lit(rank).alias("rank"), valid_canonical_id(column).alias("pid"), "children")
                .where(F.col("pid").isNotNull())
            )
    return union_all(parts).groupBy("rank", "pid").agg(F.sum("children").alias("children"))


def blocked_deletes(changes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Delete requests refused because children still refer to the target."""
    requests = changes.where(F.col("op") == "delete").select(
        "seq", "rank", valid_canonical_id("id").alias("pid")
    )
    return (
        requests.where(F.col("pid").isNotNull())
        .join(child_counts(tables), ["rank", "pid"], "inner")
        .select("seq", "rank", F.col("children").cast("bigint").alias("children"))
    )


# Id columns checked per table, besides ``id`` itself.
ID_COLUMNS = {
    "families": ("id",),
    "genera": ("id", "family_id"),
    "species": ("id", "genus_id"),
    "specimens": ("id", "species_id"),
    "environments": ("id",),
    "cultivation_records": ("id", "species_id", "environment_id"),
    "taxon_changes": ("id", "parent_id"),
}


def invalid_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null id values that are not UUIDs in any accepted spelling, with row counts."""
    parts = []
    for name, df in tables.items():
        columns = ID_COLUMNS[name]
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
        parts.append(
            df.select(F.explode(pairs).alias("p"))
            .select("p.column", "p.value")
            .where(F.col("value").isNotNull() & ~is_valid_id("value"))
            .groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "column", "value", "rows")
        )
    return union_all(parts)


def is_valid_stage(c: str = "growth_stage"):
    return F.col(c).isin(*GROWTH_STAGES)


def invalid_stages(records: DataFrame) -> DataFrame:
    """Each non-null growth stage that is not one of the eight, with the records holding it."""
    return (
        records.where(F.col("growth_stage").isNotNull() & ~is_valid_stage())
        .groupBy("growth_stage")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
