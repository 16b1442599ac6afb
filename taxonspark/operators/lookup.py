"""Key lookups, name searches and name-ordered listings.

Lookups take a DataFrame of ids instead of one id, and are semi joins, so a
lookup batch of any size is one distributed join; Spark broadcasts the batch
when its measured size allows and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonspark.functions.text import name_matches

# Most family rows the pattern join broadcasts at once; the families table
# normally holds far fewer, and a larger one is broadcast in chunks of this size.
FAMILY_BROADCAST_LIMIT = 100_000


def rows_by_id(table: DataFrame, ids: DataFrame, id_column: str = "id") -> DataFrame:
    """Every stored row whose id equals a lookup id exactly; repeats kept as stored."""
    keys = ids.select(F.col(id_column).alias("_lookup")).where(F.col("_lookup").isNotNull()).distinct()
    return table.join(keys, table["id"] == keys["_lookup"], "left_semi")


def by_name(table: DataFrame, term: str, column: str = "name") -> DataFrame:
    """Rows whose ``column`` contains ``term`` as a search pattern."""
    return table.where(name_matches(column, term))


def families_by_name(families: DataFrame, term: str = "ACEAE") -> DataFrame:
    """Matching families in code-point order of name, ties by id."""
    return by_name(families, term).orderBy("name", "id")


def species_by_name(species: DataFrame, term: str = "ENS") -> DataFrame:
    return by_name(species, term, "specific_epithet")


def genera_by_family(families: DataFrame, genera: DataFrame) -> DataFrame:
    """Each family's genera, ordered by family, genus name (null names last) and genus id."""
    family_ids = families.select(F.col("id").alias("_fid")).distinct()
    return (
        genera.join(family_ids, genera["family_id"] == family_ids["_fid"], "left_semi")
        .select("family_id", F.col("id").alias("genus_id"), "name", "authority")
        .orderBy("family_id", F.col("name").asc_nulls_last(), "genus_id")
    )


def search_species(species: DataFrame, genera: DataFrame, term: str = "a %ica") -> DataFrame:
    """Species whose full name, genus name and epithet, contains ``term``."""
    g = genera.select(F.col("id").alias("_gid"), F.col("name").alias("_gname")).where(
        F.col("_gname").isNotNull()
    )
    full = species.where(F.col("specific_epithet").isNotNull()).join(
        g, species["genus_id"] == g["_gid"], "inner"
    )
    return (
        full.select(
            F.col("id").alias("species_id"),
            F.concat_ws(" ", "_gname", "specific_epithet").alias("full_name"),
        )
        .where(name_matches("full_name", term))
        .distinct()
    )


def named_taxa(families: DataFrame, genera: DataFrame, species: DataFrame) -> DataFrame:
    """(rank, id, name) for all three ranks."""
    return (
        families.select(F.lit("family").alias("rank"), "id", "name")
        .unionByName(genera.select(F.lit("genus").alias("rank"), "id", "name"))
        .unionByName(species.select(F.lit("species").alias("rank"), "id", F.col("specific_epithet").alias("name")))
    )


def search_taxa(families: DataFrame, genera: DataFrame, species: DataFrame, term: str = "ION") -> DataFrame:
    return named_taxa(families, genera, species).where(name_matches("name", term)).distinct()


def order_by_name(families: DataFrame, genera: DataFrame) -> DataFrame:
    """Families then genera, each by name in code-point order (nulls last), ties by id."""
    both = families.select(F.lit("family").alias("rank"), "id", "name").unionByName(
        genera.select(F.lit("genus").alias("rank"), "id", "name")
    )
    return both.orderBy(F.col("rank"), F.col("name").asc_nulls_last(), F.col("id"))


def name_matches_families(
    terms: DataFrame, families: DataFrame, broadcast_limit: int = FAMILY_BROADCAST_LIMIT
) -> DataFrame:
    """(term, family_id, family_name) for each term and stored family whose name contains it.

    A pattern join has no equality key, so it runs as a broadcast nested-loop
    join, spread over the terms. Families are dealt by hash into chunks of about half
    ``broadcast_limit`` rows, one chunk unless there are more, and each chunk is broadcast in turn.
    """
    fams = families.select(F.col("id").alias("family_id"), F.col("name").alias("family_name")).where(
        F.col("family_name").isNotNull()
    )
    t = terms.select(F.col("term")).where(F.col("term").isNotNull()).distinct()

    def matched(side: DataFrame) -> DataFrame:
        return t.join(F.broadcast(side), name_matches(F.col("family_name"), F.col("term")), "inner").select(
            "term", "family_id", "family_name"
        )

    chunks = 1 + 2 * fams.count() // broadcast_limit
    chunk = F.pmod(F.xxhash64("family_id", "family_name"), F.lit(chunks))
    return reduce(DataFrame.unionByName, [matched(fams.where(chunk == c)) for c in range(chunks)])
