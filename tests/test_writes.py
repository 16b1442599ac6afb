"""What the write jobs leave behind: new tables, quarantines, reruns and all-or-nothing loads."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from taxonspark.functions.ids import valid_canonical_id
from taxonspark.plans import writes
from taxonspark.schemas import SCHEMAS
from taxonspark.sources.tables import read_table, write_table


def test_insert_cultivation_rerun_adds_nothing_twice(spark, odd_dir, tmp_path):
    out = str(tmp_path / "cultivation")
    first = {(r["table_name"], r["outcome"]): r["rows"] for r in writes.insert_cultivation(spark, odd_dir, out).collect()}
    readings = spark.read.parquet(f"{out}/environments.parquet").count()
    records = spark.read.parquet(f"{out}/cultivation_records.parquet").count()
    assert readings == first[("environments", "inserted")]
    assert records == first[("cultivation_records", "inserted")]
    again = {(r["table_name"], r["outcome"]): r["rows"] for r in writes.insert_cultivation(spark, odd_dir, out).collect()}
    assert again == first
    assert spark.read.parquet(f"{out}/environments.parquet").count() == readings
    assert spark.read.parquet(f"{out}/cultivation_records.parquet").count() == records
    assert len(list(Path(out, "runs").iterdir())) == 2


def _store(spark, folder, **tables):
    """Write small made-up tables; every domain table exists, empty if not given."""
    for name in ("families", "genera", "species", "specimens", "environments", "cultivation_records", "taxon_changes"):
        rows = [tuple(r.get(c) for c in SCHEMAS[name].fieldNames()) for r in tables.get(name, [])]
        write_table(spark.createDataFrame(rows, SCHEMAS[name]), folder, name)


def _id(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def test_a_second_batch_of_specimens_is_appended(spark, tmp_path):
    species = [{"id": _id(1), "genus_id": _id(9), "specific_epithet": "a"}]
    batch = [{"id": _id(n), "species_id": _id(1).upper(), "notes": "first"} for n in (10, 11)]
    later = [batch[0], batch[1] | {"notes": "changed"}, {"id": _id(12), "species_id": _id(1)}]
    for name, rows in (("one", batch), ("two", later)):
        _store(spark, str(tmp_path / name), species=species, specimens=rows)
    out = str(tmp_path / "out")
    run = lambda name: {r["outcome"]: r["rows"] for r in writes.insert_specimens(spark, str(tmp_path / name), out).collect()}
    assert run("one") == {"inserted": 2}
    assert run("two") == {"inserted": 2, "duplicate_id": 1}
    assert run("two") == {"inserted": 2, "duplicate_id": 1}
    stored = {(r["id"], r["species_id"], r["notes"]) for r in read_table(spark, out, "specimens").collect()}
    assert stored == {(_id(10), _id(1), "first"), (_id(11), _id(1), "first"), (_id(12), _id(1), None)}
    assert read_table(spark, out, "specimens").count() == 3


def test_a_reading_with_other_content_for_a_stored_id_is_a_duplicate(spark, tmp_path):
    at = dt.datetime(2024, 5, 1)
    for name, humidity in (("one", 40.0), ("two", 41.0)):
        _store(spark, str(tmp_path / name), environments=[{"id": _id(1), "humidity_percent": humidity, "recorded_at": at}])
    out = str(tmp_path / "out")
    outcomes = [writes.insert_cultivation(spark, str(tmp_path / n), out).first()["outcome"] for n in ("one", "two", "one")]
    assert outcomes == ["inserted", "duplicate_id", "inserted"]
    assert [r["humidity_percent"] for r in read_table(spark, out, "environments").collect()] == [40.0]


def test_checked_rows_are_stored_by_outcome_and_copies_count_once(spark, tmp_path):
    """Copies with nulls or another sign of zero are one row; ids in other spellings become canonical."""
    at, source, out = dt.datetime(2024, 5, 1), str(tmp_path / "source"), str(tmp_path / "out")
    reading = {"id": "{" + _id(1) + "}", "ph_level": None, "recorded_at": at}
    readings = [reading | {"humidity_percent": n} for n in (0.0, -0.0, -0.0)] + [{"id": _id(2), "humidity_percent": -0.0, "recorded_at": at}]
    record = {"id": _id(3), "species_id": _id(4), "growth_stage": "Seed", "photos": [None], "recorded_at": at, "cultivator": "ann"}
    records = [record, record, record | {"id": _id(5), "environment_id": _id(1)}, record | {"id": None}, record | {"id": None}, record | {"id": _id(6), "environment_id": _id(9)}]
    _store(spark, source, environments=readings, cultivation_records=records)
    assert {tuple(r) for r in writes.insert_cultivation(spark, source, out).collect()} == {
        ("environments", "inserted", 2), ("cultivation_records", "inserted", 2),
        ("cultivation_records", "missing_required", 1), ("cultivation_records", "missing_parent", 1),
    }
    stored = {r["id"]: str(r["humidity_percent"]) for r in read_table(spark, out, "environments").collect()}
    assert stored == {_id(1): "0.0", _id(2): "0.0"}
    assert {p.parent.name + "/" + p.name for p in Path(out).glob("runs/*/classified/*/outcome=*")} == {
        "environments/outcome=inserted", *[f"cultivation_records/outcome={o}" for o in ("inserted", "missing_required", "missing_parent")]
    }


def test_subtree_deletes_keep_the_version_under_another_parent(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    _store(
        spark,
        source,
        families=[{"id": _id(1), "name": "A"}, {"id": _id(2), "name": "B"}],
        genera=[{"id": _id(n), "family_id": _id(f), "name": "g"} for n, f in ((11, 1), (12, 2), (13, 1), (13, 2))],
        species=[{"id": _id(21), "genus_id": _id(11), "specific_epithet": "s"}, {"id": _id(22), "genus_id": _id(12), "specific_epithet": "s"}],
        specimens=[{"id": _id(31), "species_id": _id(21)}, {"id": _id(31), "species_id": _id(22)}, {"id": _id(32), "species_id": None}],
        taxon_changes=[{"seq": 1, "rank": "family", "op": "delete", "id": _id(1), "submitted_at": dt.datetime(2024, 1, 1)}],
    )
    removed = {(r["table_name"], r["id"]) for r in writes.delete_subtrees(spark, source, out).collect()}
    assert removed == {("families", _id(1)), ("genera", _id(11)), ("genera", _id(13)), ("species", _id(21)), ("specimens", _id(31))}
    left = {t: sorted(map(tuple, read_table(spark, out, t).select("id", c).collect())) for t, c in (("genera", "family_id"), ("specimens", "species_id"))}
    assert left == {"genera": [(_id(12), _id(2)), (_id(13), _id(2))], "specimens": [(_id(31), _id(22)), (_id(32), None)]}
    assert [r["id"] for r in read_table(spark, out, "species").collect()] == [_id(22)]
    assert read_table(spark, out, "cultivation_records").count() == 0


def test_jobs_carry_on_from_what_earlier_ones_wrote(spark, tmp_path):
    base = str(tmp_path / "base")
    deletes = [("family", 1), ("genus", 11), ("species", 21)]
    _store(
        spark,
        base,
        families=[{"id": _id(1), "name": "A"}],
        genera=[{"id": _id(11), "family_id": _id(1), "name": "g"}],
        species=[{"id": _id(21), "genus_id": _id(11), "specific_epithet": "s"}],
        taxon_changes=[{"seq": n, "rank": r, "op": "delete", "id": _id(i), "submitted_at": dt.datetime(2024, 1, 1)} for n, (r, i) in enumerate(deletes)],
    )
    assert writes.delete_genera(spark, base).first()["outcome"] == "has_children"
    dataset = [base]
    for job in (writes.delete_species, writes.delete_genera, writes.delete_families):
        out = str(tmp_path / job.__name__)
        assert job(spark, dataset, out).first()["outcome"] == "deleted"
        dataset = [out, *dataset]


def test_new_ids_are_well_formed_distinct_and_stable(spark, odd_dir):
    changes = read_table(spark, odd_dir, "taxon_changes")
    taxa = writes.new_taxa(spark, odd_dir)
    assert taxa.count() == changes.where("op = 'insert'").count()
    fresh = [r["id"] for r in taxa.where("is_new").collect()]
    assert len(fresh) == len(set(fresh)) and all(uuid.UUID(i).version == 4 and str(uuid.UUID(i)) == i for i in fresh)
    assert sorted(fresh) == sorted(r["id"] for r in taxa.where("is_new").collect())
    records = writes.new_cultivation(spark, odd_dir)
    assert records.where("id is null or photos is null").count() == 0
    assert records.exceptAll(records).count() == 0


def test_load_taxonomy_writes_clean_canonical_tables_and_quarantine(spark, odd_dir, tmp_path):
    out = str(tmp_path / "load")
    report = {(r["table_name"], r["outcome"]): r["rows"] for r in writes.load_taxonomy(spark, odd_dir, out).collect()}
    for name in ("families", "genera", "species", "specimens"):
        clean = spark.read.parquet(f"{out}/clean/{name}.parquet")
        assert clean.count() == report[(name, "accepted")]
        assert clean.where(F.col("id") != valid_canonical_id("id")).count() == 0
        assert clean.groupBy("id").count().where("count > 1").count() == 0
        rejected = sum(v for (t, o), v in report.items() if t == name and o != "accepted")
        assert spark.read.parquet(f"{out}/quarantine/{name}").count() == rejected


def test_apply_taxon_changes_keeps_other_ranks_rows(spark, small_dir, tmp_path):
    out = str(tmp_path / "applied")
    outcomes = writes.apply_taxon_changes(spark, small_dir, out)
    assert outcomes.count() == read_table(spark, small_dir, "taxon_changes").count()
    done = {r["outcome"] for r in outcomes.collect()}
    assert {"inserted", "updated", "deleted"} <= done
    for name in ("families", "genera", "species"):
        new = read_table(spark, out, name)
        old = read_table(spark, small_dir, name)
        # Rows of ids no change touched are carried over unchanged.
        touched = read_table(spark, small_dir, "taxon_changes").select(valid_canonical_id("id").alias("_k"))
        kept_old = old.join(touched, valid_canonical_id(old["id"]) == touched["_k"], "left_anti")
        assert kept_old.exceptAll(new).count() == 0


def test_atomic_load_writes_nothing_when_a_row_is_rejected(spark, small_dir, tmp_path):
    out = str(tmp_path / "atomic")
    outcomes = writes.load_hierarchy(spark, small_dir, out, atomic=True)
    rejected = outcomes.where(~F.col("outcome").isin("inserted")).count()
    assert rejected > 0
    assert not Path(out, "families.parquet").exists()
    relaxed = writes.load_hierarchy(spark, small_dir, str(tmp_path / "relaxed"))
    inserted = relaxed.where(F.col("outcome") == "inserted").count()
    grown = sum(read_table(spark, str(tmp_path / "relaxed"), t).count() for t in ("families", "genera", "species"))
    stored = sum(read_table(spark, small_dir, t).count() for t in ("families", "genera", "species"))
    assert grown == stored + inserted


def test_refresh_conservation_rerun_changes_nothing(spark, small_dir, tmp_path):
    first_dir, second_dir = str(tmp_path / "r1"), str(tmp_path / "r2")
    updates = writes.refresh_conservation(spark, small_dir, first_dir)
    refreshed = read_table(spark, first_dir, "species")
    assert updates.count() > 0
    # Applying the same assessments to the refreshed table leaves it as it is.
    writes.refresh_conservation(spark, [first_dir, small_dir], second_dir)
    assert refreshed.exceptAll(read_table(spark, second_dir, "species")).count() == 0
