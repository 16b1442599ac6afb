"""Hand-made taxonomy cases: searches, listings, counts, flags, round trips and the care report."""

from __future__ import annotations

import datetime as dt

import pytest

from taxonspark.operators import care, lookup, records
from taxonspark.schemas import SCHEMAS

ROSACEAE, BRASSICACEAE, POACEAE, EMPTY = (f"00000001-0000-4000-8000-00000000000{i}" for i in range(4))
ROSA, PRUNUS, MALUS, PYRUS, TRITICUM = (f"00000002-0000-4000-8000-00000000000{i}" for i in range(5))


def frame(spark, name, rows):
    cols = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


@pytest.fixture(scope="module")
def families(spark):
    return frame(spark, "families", [
        {"id": ROSACEAE, "name": "Rosaceae", "authority": "Jussieu"},
        {"id": BRASSICACEAE, "name": "Brassicaceae", "authority": "Burnett"},
        {"id": POACEAE, "name": "Poaceae", "authority": "Barnhart"},
        {"id": EMPTY, "name": "Muscariaceae", "authority": ""},
    ])


@pytest.fixture(scope="module")
def genera(spark):
    return frame(spark, "genera", [
        {"id": ROSA, "family_id": ROSACEAE, "name": "Rosa", "authority": "Linnaeus"},
        {"id": PRUNUS, "family_id": ROSACEAE, "name": "Prunus", "authority": "Linnaeus"},
        {"id": MALUS, "family_id": ROSACEAE, "name": "Malus", "authority": "Miller"},
        {"id": PYRUS, "family_id": ROSACEAE, "name": "Pyrus", "authority": "Linnaeus"},
        {"id": TRITICUM, "family_id": POACEAE, "name": "Triticum", "authority": "Linnaeus"},
    ])


@pytest.fixture(scope="module")
def species(spark):
    rows = [
        ("rubiginosa", ROSA, "Linnaeus", 1753, "LC"),
        ("gallica", ROSA, "Linnaeus", 1753, None),
        ("canina", ROSA, "Linnaeus", 1753, None),
        ("dulcis", PRUNUS, "Mill.", 1768, "VU"),
        ("aestivum", TRITICUM, "Linnaeus", 1753, ""),
        ("prisca", TRITICUM, "Theophr.", -287, "EX"),
    ]
    return frame(spark, "species", [
        {"id": f"00000003-0000-4000-8000-00000000000{i}", "genus_id": g, "specific_epithet": e, "authority": a,
         "publication_year": y, "conservation_status": s}
        for i, (e, g, a, y, s) in enumerate(rows)
    ])


def test_family_search_is_sorted_by_name(families):
    assert [r["name"] for r in lookup.families_by_name(families, "aceae").collect()] == [
        "Brassicaceae", "Muscariaceae", "Poaceae", "Rosaceae"
    ]
    assert [r["name"] for r in lookup.families_by_name(families, "rosaceae").collect()] == ["Rosaceae"]
    assert lookup.families_by_name(families, "nonexistent").count() == 0


def test_genera_of_a_family_are_sorted_and_childless_families_list_nothing(families, genera):
    rows = lookup.genera_by_family(families, genera).collect()
    assert [r["name"] for r in rows if r["family_id"] == ROSACEAE] == ["Malus", "Prunus", "Pyrus", "Rosa"]
    assert not [r for r in rows if r["family_id"] in (EMPTY, BRASSICACEAE)]


def sylvatica_search_and_empty_term(species):
    assert sorted(r["specific_epithet"] for r in lookup.species_by_name(species, "a").collect()) == [
        "aestivum", "canina", "gallica", "prisca", "rubiginosa"
    ]
    assert lookup.species_by_name(species, "").count() == 6


def test_full_name_search_crosses_the_space(species, genera):
    got = {r["full_name"] for r in lookup.search_species(species, genera, "a %ica").collect()}
    assert got == {"Rosa gallica"}


def test_status_flag_counts_an_empty_status_as_present(species):
    flags = {r["specific_epithet"]: r["has_conservation_status"] for r in records.species_attributes(species).collect()}
    assert flags["rubiginosa"] and flags["aestivum"] and not flags["gallica"]


def test_unicode_long_text_and_negative_years_survive(spark, tmp_path):
    long_name = "L" * 1000
    df = frame(spark, "families", [
        {"id": ROSACEAE, "name": "ツバキ科", "authority": "Żeromska & Ångström"},
        {"id": POACEAE, "name": long_name, "authority": long_name},
    ])
    path = str(tmp_path / "families.parquet")
    df.write.parquet(path)
    back = {r["id"]: (r["name"], r["authority"]) for r in spark.read.schema(SCHEMAS["families"]).parquet(path).collect()}
    assert back == {ROSACEAE: ("ツバキ科", "Żeromska & Ångström"), POACEAE: (long_name, long_name)}


def test_care_report_for_a_species_with_one_record(spark):
    sid = "00000003-0000-4000-8000-000000000009"
    sp = frame(spark, "species", [{"id": sid, "genus_id": ROSA, "specific_epithet": "sylvatica", "authority": "L.",
                                   "publication_year": 1753}])
    # Made-up cultivation record and request for the test.
    recs = frame(spark, "cultivation_records", [{
        "id": "r1", "species_id": sid, "growth_stage": "Vegetative", "notes": "leaves show light stress, pH low",
        "photos": [], "recorded_at": dt.datetime(2024, 5, 1), "cultivator": "ann",
    }])
    req = frame(spark, "context_requests", [{
        "request_id": 1, "plant_id": sid, "query": "light stress", "include_cultivation_history": True,
        "include_species_data": True, "max_documents": 5, "max_tokens": 100,
    }])
    row = care.care_report(req, sp, recs).first()
    assert row["plant_id"] == sid
    assert row["context"] == "Context for sylvatica (light stress)"
    assert row["recommendations"] == ["Adjust lighting conditions", "Check and adjust soil/water pH levels"]
    assert [d["id"] for d in row["relevant_documents"]] == ["r1"]
    assert row["confidence_score"] == 1.0
    lines = care.plant_context(sp, recs).first()["lines"]
    assert lines == ["Species: sylvatica", "Authority: L.", f"Genus: {ROSA}", "Current stage: Vegetative",
                     "Notes: leaves show light stress, pH low"]
