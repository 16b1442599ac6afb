"""Jobs that change tables: checked inserts, updates, deletes and bulk loads.

Parquet tables cannot be changed in place, so every job writes the new tables
to an output folder (by default a fresh folder under the shared checkpoint
folder) and returns the persisted per-change or per-outcome report. The stored
dataset is never modified.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxonspark.functions.ids import UUID_PATTERN, canonical_id, is_valid_id, valid_canonical_id
from taxonspark.operators import changes as ch
from taxonspark.operators.integrity import is_valid_stage
from taxonspark.operators.joins import left_join_keyed
from taxonspark.operators.records import new_cultivation as fill_cultivation_defaults
from taxonspark.operators.records import new_taxa as assign_taxon_ids
from taxonspark.operators.records import refresh_conservation as merge_assessments
from taxonspark.plans.common import load, output_dir, persist, write_tables
from taxonspark.schemas import RANK_TABLE, SCHEMAS
from taxonspark.session import remove_own_outputs
from taxonspark.sources.tables import conform, read_table, table_exists


def _report(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("seq", "outcome")


def _run_batch(
    spark: SparkSession,
    dataset_dir: str,
    job: str,
    changes: DataFrame,
    tables: dict[str, DataFrame],
    ranks: tuple[str, ...],
    out_dir: str | None,
    pos=None,
    atomic: bool = False,
    strict: bool = False,
    foreign_keys: bool = True,
) -> DataFrame:
    folder = output_dir(spark, job, out_dir)
    outcomes = ch.resolve(changes, tables, pos, foreign_keys=foreign_keys)
    report = persist(_report(outcomes), f"{folder}/outcomes")
    rejected = report.where(~F.col("outcome").isin(*ch.SUCCESS, "not_found")).limit(1).count() > 0
    if strict and rejected:
        raise ch.ChangesRejected(f"{job}: some changes were rejected; see {folder}/outcomes")
    if not (atomic and rejected):
        write_tables({RANK_TABLE[r]: ch.apply_outcomes(outcomes, tables[RANK_TABLE[r]], r) for r in ranks}, folder)
    return report


def _single(rank: str, op: str, reads: tuple[str, ...]):
    table = RANK_TABLE[rank]

    def job(
        spark: SparkSession,
        dataset_dir: str,
        out_dir: str | None = None,
        strict: bool = False,
        foreign_keys: bool = True,
    ) -> DataFrame:
        t = load(spark, dataset_dir, "taxon_changes", *reads)
        batch = ch.batch(t.pop("taxon_changes"), rank, op)
        return _run_batch(
            spark, dataset_dir, f"{op}_{table}", batch, t, (rank,), out_dir, strict=strict, foreign_keys=foreign_keys
        )

    job.__name__ = f"{op}_{table}"
    job.__doc__ = (
        f"Apply the {rank} {op}s of the change batch to {table} in seq order; one outcome per change.\n\n"
        f"Writes the new {table} table to ``out_dir``; ``strict`` raises if any change is rejected;\n"
        f"``foreign_keys=False`` skips the parent and child checks."
    )
    return job


insert_families = _single("family", "insert", ("families",))
insert_genera = _single("genus", "insert", ("genera", "families"))
insert_species = _single("species", "insert", ("species", "genera"))
update_families = _single("family", "update", ("families",))
update_genera = _single("genus", "update", ("genera", "families"))
update_species = _single("species", "update", ("species", "genera"))
delete_families = _single("family", "delete", ("families", "genera"))
delete_genera = _single("genus", "delete", ("genera", "species"))
delete_species = _single("species", "delete", ("species", "specimens", "cultivation_records"))


def apply_taxon_changes(
    spark: SparkSession,
    dataset_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    foreign_keys: bool = True,
) -> DataFrame:
    """Apply the whole mixed change batch in seq order across all three ranks.

    ``strict`` raises if any change is rejected; ``foreign_keys=False`` skips
    the parent and child checks.
    """
    t = load(
        spark, dataset_dir, "taxon_changes", "families", "genera", "species", "specimens", "cultivation_records"
    )
    batch = t.pop("taxon_changes")
    return _run_batch(
        spark, dataset_dir, "apply_taxon_changes", batch, t, ("family", "genus", "species"), out_dir,
        strict=strict, foreign_keys=foreign_keys,
    )


def load_hierarchy(
    spark: SparkSession,
    dataset_dir: str,
    out_dir: str | None = None,
    atomic: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Insert families, then genera, then species, each rank checked against the ranks loaded before it.

    With ``atomic`` no table is written when any insert is rejected; outcomes
    are reported either way.
    """
    t = load(spark, dataset_dir, "taxon_changes", "families", "genera", "species")
    batch = t.pop("taxon_changes").where(F.col("op") == "insert")
    pos = ch.hierarchy_position(batch)
    return _run_batch(
        spark, dataset_dir, "load_hierarchy", batch, t, ("family", "genus", "species"), out_dir,
        pos=pos, atomic=atomic, strict=strict,
    )


SUBTREE_TABLES = ("families", "genera", "species", "specimens", "cultivation_records")


def delete_subtrees(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove each deleted taxon with everything below it; report (table_name, id) removed.

    Another version of a removed id stays if it hangs from a parent that stays.
    """
    folder = output_dir(spark, "delete_subtrees", out_dir)
    t = load(spark, dataset_dir, "taxon_changes", *SUBTREE_TABLES)
    made: list[str] = []
    marked = ch.mark_subtrees(t.pop("taxon_changes"), t, made)
    report = persist(
        ch._union(
            [df.where("_gone").select(F.lit(name).alias("table_name"), "id") for name, df in marked.items()]
        )
        .where(F.col("id").isNotNull())
        .distinct(),
        f"{folder}/removed",
    )
    write_tables({name: df.where("not _gone") for name, df in marked.items()}, folder)
    remove_own_outputs(spark, made)
    return report


# Snapshot loads and checked inserts of whole tables

# Required columns and parent link per loaded table: (table, required, parent column, parent table).
LOAD_ORDER = (
    ("families", ("id", "name"), None, None),
    ("genera", ("id", "family_id", "name"), "family_id", "families"),
    ("species", ("id", "genus_id", "specific_epithet"), "genus_id", "genera"),
    ("specimens", ("id", "species_id"), "species_id", "species"),
)


def _classify(rows: DataFrame, required: tuple[str, ...], id_columns: tuple[str, ...]) -> DataFrame:
    """Rows with the outcome their own fields decide (null when they pass)."""
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    invalid = F.lit(False)
    for c in id_columns:
        invalid = invalid | (F.col(c).isNotNull() & ~is_valid_id(c))
    return rows.withColumn("outcome", F.when(missing, F.lit("missing_required")).when(invalid, F.lit("invalid_id")))


def _mark_duplicates(rows: DataFrame) -> DataFrame:
    """Distinct rows; those still unrejected that share a canonical id with another such row become duplicate_id.

    Rows are shuffled once for both, by canonical id. Rejected rows share theirs with nobody, so their content spreads them.
    One sort then brings copies of a row together and rows that share an id, without a table of all rows in memory.
    """
    passed = F.col("outcome").isNull()
    place = F.when(passed, F.col("_cid")).otherwise(F.xxhash64(*rows.columns).cast("string"))
    rows = rows.withColumn("_cid", canonical_id("id"))
    copies = Window.partitionBy("_place", *rows.columns).orderBy("_place")
    rows = rows.withColumn("_place", place).repartition("_place").withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    # Copies may differ in the sign of a zero; the row that stays has none.
    numbers = [f for f in rows.schema if f.dataType.typeName() in ("float", "double")]
    rows = rows.withColumns({f.name: F.col(f.name) + F.lit(0).cast(f.dataType) for f in numbers})
    sharing = F.count("*").over(Window.partitionBy("_place"))
    return rows.withColumn("_n", sharing).withColumn(
        "outcome", F.when(passed & (F.col("_n") > 1), F.lit("duplicate_id")).otherwise(F.col("outcome"))
    ).drop("_place", "_copy", "_n")


def _mark_orphans(rows: DataFrame, column: str, parent_keys: DataFrame, outcome: str = "missing_parent") -> DataFrame:
    """Unrejected rows whose canonical parent id is not among ``parent_keys`` (column ``_key``)."""
    keyed = rows.withColumn("_cp", valid_canonical_id(column))
    keys = parent_keys.withColumn("_found", F.lit(True))
    found = left_join_keyed(keyed, keys, [(keyed["_cp"], keys["_key"])])
    return found.withColumn(
        "outcome",
        F.when(F.col("outcome").isNull() & F.col("_found").isNull(), F.lit(outcome)).otherwise(F.col("outcome")),
    ).drop("_cp", "_key", "_found")


def _canonical_rows(rows: DataFrame, name: str, parent_column: str | None) -> DataFrame:
    out = rows.withColumn("id", canonical_id("id"))
    if parent_column:
        out = out.withColumn(parent_column, canonical_id(parent_column))
    return conform(out, SCHEMAS[name])


def _counts(classified: dict[str, DataFrame]) -> DataFrame:
    return ch._union(
        [
            df.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "outcome", "rows")
            for name, df in classified.items()
        ]
    )


def load_taxonomy(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the taxonomy and specimen snapshots, quarantine bad rows, write clean tables.

    Per table and distinct row, the first outcome that applies: missing_required,
    invalid_id, duplicate_id (shares a canonical id with another surviving row),
    missing_parent (parent not accepted, decided top-down), accepted.
    Clean tables go to ``<out>/clean``, rejected rows with their outcome to
    ``<out>/quarantine``. The outcome depends only on the input rows, so a
    rerun into a new folder gives the same tables.
    """
    folder = output_dir(spark, "load_taxonomy", out_dir)
    t = load(spark, dataset_dir, *[name for name, *_ in LOAD_ORDER])
    classified: dict[str, DataFrame] = {}
    accepted_keys: dict[str, DataFrame] = {}
    for name, required, parent_column, parent in LOAD_ORDER:
        ids = ("id",) + ((parent_column,) if parent_column else ())
        rows = _mark_duplicates(_classify(t[name], required, ids))
        if parent_column:
            rows = _mark_orphans(rows, parent_column, accepted_keys[parent])
        rows = rows.withColumn("outcome", F.coalesce("outcome", F.lit("accepted"))).drop("_cid")
        rows = persist(rows, f"{folder}/classified/{name}")
        classified[name] = rows
        accepted_keys[name] = (
            rows.where(F.col("outcome") == "accepted").select(canonical_id("id").alias("_key")).distinct()
        )
        accepted = rows.where(F.col("outcome") == "accepted").drop("outcome")
        _canonical_rows(accepted, name, parent_column).write.mode("errorifexists").parquet(f"{folder}/clean/{name}.parquet")
        rows.where(F.col("outcome") != "accepted").write.mode("errorifexists").parquet(f"{folder}/quarantine/{name}")
    return persist(_counts(classified), f"{folder}/report")


def _canonical_ids(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows with these ids in canonical spelling; most arrive in it and are kept, as respelling costs far more than a look."""
    return rows.withColumns({c: F.when(F.col(c).rlike(UUID_PATTERN), F.col(c)).otherwise(canonical_id(c)) for c in columns})


def _mark_stored(rows: DataFrame, folder: str, name: str, ids: tuple[str, ...]) -> DataFrame:
    """Rows to insert whose id the target table holds with other content become duplicate_id."""
    spark = rows.sparkSession
    if not table_exists(spark, folder, name):
        return rows
    columns = SCHEMAS[name].fieldNames()
    stored = read_table(spark, folder, name).select(F.col("id").alias("_have"), F.struct(*columns).alias("_old"))
    new = F.struct(*[canonical_id(c).alias(c) if c in ids else F.col(c) for c in columns])
    conflict = (F.col("outcome") == "inserted") & F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(new)
    joined = rows.join(stored, canonical_id(rows["id"]) == stored["_have"], "left")
    return joined.withColumn("outcome", F.when(conflict, F.lit("duplicate_id")).otherwise(F.col("outcome"))).drop("_have", "_old")


def _append_new(rows: DataFrame, folder: str, name: str) -> None:
    """Append rows whose canonical id the target table does not hold yet (so a rerun adds nothing)."""
    spark = rows.sparkSession
    if table_exists(spark, folder, name):
        have = read_table(spark, folder, name).select(F.col("id").alias("_have")).distinct()
        rows = rows.join(have, rows["id"] == have["_have"], "left_anti")
    conform(rows, SCHEMAS[name]).write.mode("append").parquet(f"{folder}/{name}.parquet")


def insert_specimens(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked insert of the specimen batch; each specimen's species must be stored.

    Outcomes per distinct row: missing_required, invalid_id, duplicate_id,
    missing_parent, inserted. Inserted rows are appended with canonical ids to
    ``<out>/specimens.parquet``. A row that this table already holds counts as
    inserted and isn't added again; one with other content for a stored id is a
    duplicate_id. Each run's outcomes and rejected rows are under ``<out>/runs``.
    """
    target = output_dir(spark, "insert_specimens", out_dir)
    folder = f"{target}/runs/{uuid.uuid4().hex}"
    t = load(spark, dataset_dir, "specimens", "species")
    rows = _mark_duplicates(_classify(t["specimens"], ("id", "species_id"), ("id", "species_id")))
    species_keys = t["species"].select(valid_canonical_id("id").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    rows = _mark_orphans(rows, "species_id", species_keys)
    rows = rows.withColumn("outcome", F.coalesce("outcome", F.lit("inserted"))).drop("_cid")
    ids = ("id", "species_id")
    rows = persist(_mark_stored(rows, target, "specimens", ids), f"{folder}/classified")
    _append_new(_canonical_ids(rows.where(F.col("outcome") == "inserted"), ids), target, "specimens")
    rows.where(F.col("outcome") != "inserted").write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return persist(rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")), f"{folder}/report")


RECORD_IDS = ("id", "species_id", "environment_id")
RECORD_REQUIRED = ("id", "species_id", "growth_stage", "photos", "recorded_at", "cultivator")


def classify_records(records: DataFrame, reading_keys: DataFrame | None) -> DataFrame:
    """Outcome per distinct cultivation record, as in :func:`insert_cultivation`.

    With ``reading_keys`` (canonical ids of inserted readings, column ``_key``)
    a present environment id must be one of them; without it readings are not checked.
    """
    missing = F.lit(False)
    for c in RECORD_REQUIRED:
        missing = missing | F.col(c).isNull()
    invalid = (
        ~is_valid_id("id")
        | ~is_valid_id("species_id")
        | (F.col("environment_id").isNotNull() & ~is_valid_id("environment_id"))
    )
    rows = records.withColumn(
        "outcome",
        F.when(missing, F.lit("missing_required"))
        .when(invalid, F.lit("invalid_id"))
        .when(~is_valid_stage(), F.lit("invalid_stage")),
    )
    if reading_keys is not None:
        keyed = rows.withColumn("_cp", valid_canonical_id("environment_id"))
        keys = reading_keys.withColumn("_found", F.lit(True))
        # A quarter of records may have no reading; those skip the shuffle.
        found = left_join_keyed(keyed, keys, [(keyed["_cp"], keys["_key"])])
        rows = found.withColumn(
            "outcome",
            F.when(
                F.col("outcome").isNull() & F.col("environment_id").isNotNull() & F.col("_found").isNull(),
                F.lit("missing_parent"),
            ).otherwise(F.col("outcome")),
        ).drop("_cp", "_key", "_found")
    rows = _mark_duplicates(rows).drop("_cid")
    return rows.withColumn("outcome", F.coalesce("outcome", F.lit("inserted")))


def insert_cultivation(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked insert of environment readings, then of the cultivation records that point to them.

    Readings: missing_required, invalid_id, duplicate_id, inserted. Records:
    missing_required, invalid_id, invalid_stage, missing_parent (environment id
    present but not an inserted reading), duplicate_id, inserted. Inserted rows
    are appended with canonical ids, readings first. Rows that the target
    already holds count as inserted and aren't added again, so rerunning a batch
    into the same ``out_dir`` adds nothing twice; other content for a stored id
    is a duplicate_id. Each run's outcomes and quarantined rows go to a
    folder of their own under ``<out>/runs``.
    """
    target = output_dir(spark, "insert_cultivation", out_dir)
    folder = f"{target}/runs/{uuid.uuid4().hex}"
    t = load(spark, dataset_dir, "environments", "cultivation_records")
    readings = _mark_duplicates(_classify(t["environments"], ("id", "recorded_at"), ("id",))).drop("_cid")
    readings = readings.withColumn("outcome", F.coalesce("outcome", F.lit("inserted")))
    readings = persist(_mark_stored(readings, target, "environments", ("id",)), f"{folder}/classified/environments", partition_by=["outcome"])
    ok_readings = _canonical_ids(readings.where(F.col("outcome") == "inserted"), ("id",))
    _append_new(ok_readings, target, "environments")
    reading_keys = ok_readings.select(F.col("id").alias("_key"))
    recs = classify_records(t["cultivation_records"], reading_keys)
    recs = persist(_mark_stored(recs, target, "cultivation_records", RECORD_IDS), f"{folder}/classified/cultivation_records", partition_by=["outcome"])
    _append_new(_canonical_ids(recs.where(F.col("outcome") == "inserted"), RECORD_IDS), target, "cultivation_records")
    readings.where(F.col("outcome") != "inserted").write.parquet(f"{folder}/quarantine/environments")
    recs.where(F.col("outcome") != "inserted").write.parquet(f"{folder}/quarantine/cultivation_records")
    return persist(
        _counts({"environments": readings, "cultivation_records": recs}), f"{folder}/report"
    )


def refresh_conservation(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each assessed species takes the status of its newest assessment; writes the new species table."""
    folder = output_dir(spark, "refresh_conservation", out_dir)
    t = load(spark, dataset_dir, "conservation_assessments", "species")
    updates, table = merge_assessments(t["conservation_assessments"], t["species"])
    report = persist(updates, f"{folder}/updates")
    write_tables({"species": table}, folder)
    return report


def new_taxa(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record ids for every taxon insert, persisted before anything can refer to them.

    Generated ids are checked against each other and every stored id; a
    collision, which random v4 ids make practically impossible, raises.
    """
    folder = output_dir(spark, "new_taxa", out_dir)
    t = load(spark, dataset_dir, "taxon_changes", "families", "genera", "species")
    ids = persist(assign_taxon_ids(t["taxon_changes"]), f"{folder}/ids")
    fresh = ids.where(F.col("is_new")).select(F.col("id").alias("_new"))
    stored = ch._union([t[n].select(canonical_id("id").alias("_old")) for n in ("families", "genera", "species")])
    clash = fresh.join(stored, fresh["_new"] == stored["_old"], "left_semi").limit(1).count()
    repeated = fresh.groupBy("_new").count().where(F.col("count") > 1).limit(1).count()
    if clash or repeated:
        raise RuntimeError("generated taxon ids collided; rerun the job")
    return ids


def new_cultivation(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cultivation records with defaults filled in, persisted so generated ids stay fixed."""
    folder = output_dir(spark, "new_cultivation", out_dir)
    records = load(spark, dataset_dir, "cultivation_records")["cultivation_records"]
    return persist(fill_cultivation_defaults(records), f"{folder}/cultivation_records.parquet")
