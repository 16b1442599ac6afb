"""Jobs that prepare and publish a release of the taxonomy. Each writes new tables and leaves the given ones as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonspark.operators import releases
from taxonspark.operators.integrity import child_counts, union_all
from taxonspark.plans.common import load, output_dir, persist, write_tables
from taxonspark.plans.writes import apply_taxon_changes, load_taxonomy, refresh_conservation
from taxonspark.schemas import RANK_TABLE
from taxonspark.sources.delimited import read_delimited, write_delimited
from taxonspark.sources.tables import read_table

# Tables that refer to each rank's taxa, with the column that does.
CHILDREN = {
    "family": (("genera", "family_id"),),
    "genus": (("species", "genus_id"),),
    "species": (("specimens", "species_id"), ("cultivation_records", "species_id")),
}


def merge_duplicate_taxa(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge taxa stored under several ids into the smallest one; report each id merged away.

    Families come first, then genera under the merged families, then species. The five new tables
    hold no rows of merged ids, and refer to the survivors. Running the job on them merges nothing.
    """
    folder = output_dir(spark, "merge_duplicate_taxa", out_dir)
    given = load(spark, dataset_dir, "families", "genera", "species", "specimens", "cultivation_records")
    tables, merged = dict(given), {}
    for rank, name in RANK_TABLE.items():
        merged[rank] = persist(releases.merged_ids(tables[name], rank), f"{folder}/merged/{rank}")
        tables[name] = releases.without_ids(tables[name], merged[rank])
        for child, column in CHILDREN[rank]:
            tables[child] = releases.point_to_survivors(tables[child], column, merged[rank])
    write_tables(tables, folder)
    gone = union_all([ids.select(F.lit(rank).alias("rank"), "id", "merged_into") for rank, ids in merged.items()])
    counts = child_counts(given).withColumnRenamed("pid", "id")
    report = gone.join(counts, ["rank", "id"], "left").select(
        "rank", "id", "merged_into", F.coalesce("children", F.lit(0)).cast("long").alias("children")
    )
    return persist(report, f"{folder}/report")


def retire_taxa(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete the taxa that delete changes name, and those below them, unless something still refers to them.

    Species go first, then genera, then families; each step reads the table that the last one wrote.
    Specimens and cultivation records stay, and keep their species.
    """
    folder = output_dir(spark, "retire_taxa", out_dir)
    tables = load(
        spark, dataset_dir, "taxon_changes", "families", "genera", "species", "specimens", "cultivation_records"
    )
    requested = releases.requested_taxa(tables.pop("taxon_changes"), tables)
    outcomes = []
    for rank in ("species", "genus", "family"):
        name = RANK_TABLE[rank]
        children = [(tables[child], column) for child, column in CHILDREN[rank]]
        found = persist(releases.deletion_outcomes(requested[rank], children), f"{folder}/outcomes/{rank}")
        write_tables({name: releases.without_ids(tables[name], found.where(F.col("outcome") == "deleted"))}, folder)
        tables[name] = read_table(spark, folder, name)
        outcomes.append(found.select(F.lit(rank).alias("rank"), "id", "outcome"))
    return union_all(outcomes)


def taxonomy_release(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change batch, then the newest conservation assessments; report each taxon that differs from before.

    The new families and genera are under ``<out>/changed``, the new species under ``<out>/assessed``.
    Give later jobs ``[<out>/assessed, <out>/changed, dataset]`` to carry on from this release.
    """
    folder = output_dir(spark, "taxonomy_release", out_dir)
    changed, assessed = f"{folder}/changed", f"{folder}/assessed"
    given = [dataset_dir] if isinstance(dataset_dir, str) else list(dataset_dir)
    apply_taxon_changes(spark, dataset_dir, changed)
    refresh_conservation(spark, [changed, *given], assessed)
    before = load(spark, dataset_dir, *RANK_TABLE.values())
    after = load(spark, [assessed, changed, *given], *RANK_TABLE.values())
    changes = [releases.release_changes(before[name], after[name], rank) for rank, name in RANK_TABLE.items()]
    return persist(union_all(changes), f"{folder}/report")


def publish_occurrences(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish all valid specimens as Darwin Core occurrence records in delimited text, and return them as read back.

    The text is under ``<out>/occurrences``. Specimens left out are under
    ``<out>/checked/quarantine/specimens``, with the reason.
    """
    folder = output_dir(spark, "publish_occurrences", out_dir)
    load_taxonomy(spark, dataset_dir, f"{folder}/checked")
    clean = load(spark, f"{folder}/checked/clean", "specimens", "species", "genera", "families")
    records = releases.occurrences(clean["specimens"], clean["species"], clean["genera"], clean["families"])
    write_delimited(records, f"{folder}/occurrences")
    return read_delimited(spark, f"{folder}/occurrences", records.schema)
