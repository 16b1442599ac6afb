"""Steps towards a clean release of the taxonomy: merge repeated taxa, retire taxa, compare releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonspark.functions.dates import readable_date
from taxonspark.functions.ids import canonical_id, valid_canonical_id
from taxonspark.functions.text import is_blank
from taxonspark.operators.components import connected_components
from taxonspark.operators.integrity import union_all
from taxonspark.operators.joins import left_join_keyed
from taxonspark.schemas import RANK_NAME_COLUMN, RANK_PARENT, RANK_PARENT_COLUMN, RANK_TABLE


def merged_ids(table: DataFrame, rank: str) -> DataFrame:
    """``id, merged_into`` for each taxon id that stands for the same taxon as a smaller one.

    Ids are the same taxon if rows of theirs share parent and name, directly or through other ids.
    Rows with a null or blank name, or a malformed id or parent id, link nothing.
    """
    parent = RANK_PARENT_COLUMN[rank]
    named = table.select(
        valid_canonical_id("id").alias("b"),
        (valid_canonical_id(parent) if parent else F.lit("")).alias("parent"),
        F.col(RANK_NAME_COLUMN[rank]).alias("name"),
    ).where(F.col("b").isNotNull() & F.col("parent").isNotNull() & ~is_blank("name"))
    shared = named.groupBy("parent", "name").agg(F.min("b").alias("a"), F.max("b").alias("_last")).where("a <> _last")
    roots = connected_components(named.join(shared, ["parent", "name"]).select("a", "b"))
    return roots.where("node <> root").select(F.col("node").alias("id"), F.col("root").alias("merged_into"))


def point_to_survivors(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """The rows with each merged id in ``column`` replaced by its survivor; other values stay as stored."""
    columns = rows.columns
    keyed = rows.withColumn("_parent", valid_canonical_id(column))
    to = merged.select(F.col("id").alias("_old"), "merged_into")
    joined = left_join_keyed(keyed, to, [(keyed["_parent"], to["_old"])])
    return joined.select(*[F.coalesce("merged_into", c).alias(c) if c == column else keyed[c] for c in columns])


def without_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose canonical id isn't in ``ids``; rows with a malformed id stay."""
    gone = ids.select(F.col("id").alias("_gone"))
    return table.join(gone, valid_canonical_id(table["id"]) == gone["_gone"], "left_anti")


def _keys(rows: DataFrame, column: str) -> DataFrame:
    """Distinct canonical ids in a column. Repeats go before ids are put into canonical form."""
    keys = rows.select(column).distinct().select(valid_canonical_id(column).alias("id"))
    return keys.where(F.col("id").isNotNull()).distinct()


def requested_taxa(changes: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Canonical ids of the stored taxa that delete changes ask for, with all that is below them, by rank."""
    deletes = changes.where(F.col("op") == "delete")
    out: dict[str, DataFrame] = {}
    for rank, name in RANK_TABLE.items():
        ids = _keys(tables[name], "id").join(_keys(deletes.where(F.col("rank") == rank), "id"), "id", "left_semi")
        parent = RANK_PARENT_COLUMN[rank]
        if parent:
            links = tables[name].select(valid_canonical_id("id").alias("id"), valid_canonical_id(parent).alias("_parent"))
            above = out[RANK_PARENT[rank]].select(F.col("id").alias("_above"))
            below = links.join(above, links["_parent"] == above["_above"], "left_semi").select("id")
            ids = ids.unionAll(below.where(F.col("id").isNotNull())).distinct()
        out[rank] = ids
    return out


def deletion_outcomes(requested: DataFrame, children: list[tuple[DataFrame, str]]) -> DataFrame:
    """``id, outcome``: has_children if a row of ``children`` (rows, parent column) still refers to the taxon, else deleted."""
    used = union_all([_keys(rows, column) for rows, column in children]).distinct().withColumn("_used", F.lit(True))
    outcome = F.when(F.col("_used"), "has_children").otherwise("deleted")
    return requested.join(used, "id", "left").select("id", outcome.alias("outcome"))


def _id_as_compared(column: str) -> Column:
    return F.coalesce(valid_canonical_id(column), F.col(column))


def release_changes(before: DataFrame, after: DataFrame, rank: str) -> DataFrame:
    """``rank, id, change, fields`` for each taxon that was added, removed or changed between two tables of a rank.

    A taxon's rows are compared as sets of values per column, ids in canonical form. ``fields`` lists
    the columns that differ, in table order; it is empty for added and removed taxa.
    """
    parent = RANK_PARENT_COLUMN[rank]
    fields = [c for c in before.columns if c != "id"]

    def side(table: DataFrame, name: str) -> DataFrame:
        values = [F.struct((_id_as_compared(c) if c == parent else F.col(c)).alias("v")).alias(c) for c in fields]
        return table.select(_id_as_compared("id").alias("id"), F.lit(name).alias("_side"), *values)

    def seen(column: str, name: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("_side") == name, F.col(column))))

    both = side(before, "before").unionAll(side(after, "after")).groupBy("id").agg(
        F.count_if(F.col("_side") == "before").alias("_before"),
        F.count_if(F.col("_side") == "after").alias("_after"),
        F.array_compact(F.array(*[F.when(seen(c, "before") != seen(c, "after"), F.lit(c)) for c in fields])).alias("fields"),
    )
    change = F.when(F.col("_before") == 0, "added").when(F.col("_after") == 0, "removed").when(F.size("fields") > 0, "changed")
    listed = F.when(F.col("change") == "changed", F.col("fields")).otherwise(F.array().cast("array<string>"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        F.lit(rank).alias("rank"), "id", "change", listed.alias("fields")
    )


def event_date(text: Column | str) -> Column:
    """A collection date as yyyy-mm-dd, or as a year where only that is known; null if it can't be read."""
    trimmed = F.trim(text)
    day_first = F.regexp_extract(trimmed, r"^(\d{2}/\d{2}/\d{4})\z", 1)
    return F.coalesce(
        readable_date(text).cast("string"),
        F.when(day_first != "", F.try_to_date(day_first, "dd/MM/yyyy")).cast("string"),
        F.when(trimmed.rlike(r"^\d{4}\z"), trimmed),
    )


def occurrences(specimens: DataFrame, species: DataFrame, genera: DataFrame, families: DataFrame) -> DataFrame:
    """Darwin Core occurrence records of specimens whose species, genus and family are all given, under unique ids."""
    s = species.select(F.col("id").alias("species_id"), "genus_id", "specific_epithet", F.col("authority").alias("_author"))
    g = genera.select(F.col("id").alias("genus_id"), "family_id", F.col("name").alias("_genus"))
    f = families.select(F.col("id").alias("family_id"), F.col("name").alias("_family"))
    author = F.when(F.col("_author") != "", F.col("_author"))
    return specimens.join(s.join(g, "genus_id").join(f, "family_id"), "species_id").select(
        canonical_id("id").alias("occurrenceID"),
        F.lit("PreservedSpecimen").alias("basisOfRecord"),
        F.concat_ws(" ", "_genus", "specific_epithet", author).alias("scientificName"),
        F.col("_family").alias("family"),
        F.col("_genus").alias("genus"),
        F.col("specific_epithet").alias("specificEpithet"),
        F.col("collector").alias("recordedBy"),
        event_date("collection_date").alias("eventDate"),
        F.col("location").alias("locality"),
        F.col("notes").alias("occurrenceRemarks"),
    )
