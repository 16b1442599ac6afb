"""Reports and checks on a few rows whose results were worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

from taxonspark import schemas
from taxonspark.operators import integrity, records, reports, trends


def at(day: int, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day)


def rows(spark, table: str, *values: dict):
    schema = schemas.SCHEMAS[table]
    return spark.createDataFrame([tuple(v.get(c) for c in schema.fieldNames()) for v in values], schema)


def got(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def record(id: str, stage: str | None, when: dt.datetime, species: str | None = "s", **more) -> dict:
    return {"id": id, "growth_stage": stage, "recorded_at": when, "species_id": species, **more}


def test_specimen_summary_reads_only_valid_dates(spark):
    found = [("p", "Ann", "1998-02-03"), ("p", "Ann", "1998-02-30"), ("p", None, "1990-01-01x"), (None, "Bo", "unknown")]
    specimens = rows(spark, "specimens", *[{"id": str(i), "species_id": "s", "location": p, "collector": c, "collection_date": d} for i, (p, c, d) in enumerate(found)])
    assert got(reports.specimen_summary(specimens)) == {
        ("s", "p", 3, 1, dt.date(1990, 1, 1), dt.date(1998, 2, 3)),
        ("s", None, 1, 1, None, None),
    }


def test_sensor_faults_include_no_boundary_value(spark):
    readings = rows(
        spark,
        "environments",
        {"id": "ok", "humidity_percent": 100.0, "ph_level": 0.0, "light_hours": 24.0, "co2_ppm": 0, "recorded_at": at(1)},
        {"id": "bad", "temperature_celsius": -999.0, "humidity_percent": 100.5, "co2_ppm": -1, "recorded_at": at(1)},
    )
    assert {r[0:3:2] for r in got(reports.sensor_faults(readings))} == {("bad", "temperature_celsius"), ("bad", "humidity_percent"), ("bad", "co2_ppm")}


def test_the_last_status_patch_wins_and_null_clears(spark):
    one, two = "0f8fad5b-d9cb-469f-a165-70867728950e", "7c9e6679-7425-40de-944b-e07fc1f90ae7"
    species = rows(spark, "species", {"id": one, "conservation_status": "LC"}, {"id": two, "conservation_status": "EN"})
    patch = {"rank": "species", "op": "update"}
    changes = rows(
        spark,
        "taxon_changes",
        {**patch, "seq": 2, "id": "{" + one.upper() + "}", "conservation_status": "VU"},
        {**patch, "seq": 1, "id": one, "conservation_status": "CR"},
        {**patch, "seq": 3, "id": two},
        {**patch, "seq": 4, "id": one, "op": "delete"},
    )
    patched = records.set_conservation_status(changes, species).select("id", "conservation_status")
    assert got(patched) == {(one, "VU"), (two, None)}


def test_repeated_names_count_only_under_one_parent(spark):
    genera = rows(
        spark,
        "genera",
        {"id": "a", "family_id": "f", "name": "Rosa", "authority": "L."},
        {"id": "b", "family_id": "f", "name": "Rosa", "authority": " "},
        {"id": "c", "family_id": "g", "name": "Rosa", "authority": "L."},
        {"id": "d", "family_id": "g", "name": " ", "authority": "L."},
    )
    none = [rows(spark, t) for t in ("families", "species")]
    assert got(reports.nomenclature_audit(none[0], genera, none[1])) == {
        ("genus", "a", "repeated_name"),
        ("genus", "b", "repeated_name"),
        ("genus", "b", "empty_authority"),
        ("genus", "d", "empty_name"),
    }


def test_invalid_stages_are_counted_as_written(spark):
    logs = rows(spark, "cultivation_records", *[record(str(i), s, at(1)) for i, s in enumerate(["Seed", "seed", " Seed", "", None])])
    assert {r[-1] for r in got(integrity.invalid_stages(logs).select("growth_stage"))} == {"seed", " Seed", ""}


def test_risk_index_follows_the_newest_status(spark):
    def seen(seq: int, species: str, status: str | None, year: int) -> dict:
        return {"seq": seq, "species_id": species, "status": status, "assessed_at": at(1, 6, year)}

    assessments = rows(
        spark,
        "conservation_assessments",
        seen(1, "s", "ex", 2020),
        seen(2, "s", " Vulnerable ", 2020),
        seen(3, "t", "LC", 2022),
        seen(4, "s", "DD", 2023),
        seen(5, "u", None, 2024),
    )
    species = rows(spark, "species", *[{"id": i, "genus_id": "g"} for i in "sstu"])
    genera, families = rows(spark, "genera", {"id": "g", "family_id": "f"}), rows(spark, "families", {"id": "f"})
    assert got(trends.red_list_index(assessments, species, genera, families)) == {
        ("f", 2020, 1, 0.6),
        ("f", 2021, 1, 0.6),
        ("f", 2022, 2, 0.8),
        ("f", 2023, 1, 1.0),
        ("f", 2024, 1, 1.0),
    }
