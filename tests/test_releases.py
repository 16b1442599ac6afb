"""Merging, retiring, comparing and publishing taxa, on hand-worked rows and whole test tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import normalise
from taxonspark import schemas
from taxonspark.operators import releases
from taxonspark.operators.spelling import closest_names
from taxonspark.plans import releases as jobs
from taxonspark.plans.common import load
from taxonspark.sources.delimited import read_delimited, write_delimited
from taxonspark.sources.tables import write_table


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012x}"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_names_match_brute_force(spark):
    rng = random.Random(4)

    def changed(name: str, edits: int) -> str:
        for _ in range(edits):
            at, kind = rng.randrange(len(name) + 1), rng.randrange(3)
            name = name[:at] + rng.choice(["", "a", "é", "𝒳"][kind and 1 :]) + name[at + (kind < 2) :]
        return name

    stored = ["", "a", "é", "ab", *("".join(rng.choices("abé ", k=n)) for n in (3, 5, 9, 22, 23, 24, 25, 26, 27, 28, 60, 400) for _ in range(4))]
    sought = [changed(s, e) for s in stored for e in range(4)]
    species = spark.createDataFrame([(uid(i), f"g{i % 2}", s) for i, s in enumerate([*stored, None])], "id string, genus_id string, specific_epithet string")
    genera = spark.createDataFrame([(s,) for s in stored], "name string")
    rows = [(i, ("genus", "species", "family")[i % 3], "insert", f"g{i % 2}", s) for i, s in enumerate(sought)]
    changes = spark.createDataFrame([*rows, (-1, "genus", "insert", None, None), (-2, "genus", "update", None, "a")], "seq long, rank string, op string, parent_id string, name string")
    want = {}
    for seq, rank, _, genus, name in rows:
        near = {"genus": stored, "family": [], "species": [s for i, s in enumerate(stored) if f"g{i % 2}" == genus]}[rank]
        best = min(((_edits(name, s), s) for s in near if abs(len(s) - len(name)) < 3), default=(3, None))
        want[seq] = best[::-1] if best[0] <= 2 else (None, None)
    got = {r["seq"]: (r["closest_name"], r["distance"]) for r in closest_names(changes, genera.limit(0), genera, species).collect()}
    assert {k: v for k, v in got.items() if v != want[k]} == {} and got.keys() == want.keys()


@pytest.fixture(scope="module")
def doubles(spark, tmp_path_factory) -> str:
    """A small dataset in which two families, their genera and their species are stored twice."""
    folder = str(tmp_path_factory.mktemp("doubles"))
    rows = {
        "families": [(uid(1), "Rosaceae", None), (uid(2).upper(), "Rosaceae", "L."), (uid(3), " ", None), (uid(4), " ", None), ("bad", "Rosaceae", None)],
        "genera": [
            (uid(12), uid(1), "Rosa", None),
            (uid(11), "{" + uid(2) + "}", "Rosa", None),
            (uid(11), uid(2), "Rhosa", None),
            (uid(13), uid(1), "Rhosa", None),
            (uid(14), uid(3), "Rosa", None),
            (uid(15), None, "Rosa", None),
        ],
        "species": [(uid(21), uid(13), "canina", None, 1753, None), (uid(22), uid(12), "canina", None, 1753, None), (uid(23), uid(14), "canina", None, 1753, None)],
        "specimens": [(uid(31), uid(22), None, None, None, None), (uid(32), uid(22).upper(), None, None, None, None), (uid(33), "x", None, None, None, None)],
        "cultivation_records": [(uid(41), uid(22), None, None, None, None, None, None)],
    }
    for name, values in rows.items():
        write_table(spark.createDataFrame(values, schemas.SCHEMAS[name]), folder, name)
    return folder


def test_merged_taxa_leave_one_id_each(spark, doubles, tmp_path):
    got = {tuple(r) for r in jobs.merge_duplicate_taxa(spark, doubles, str(tmp_path / "one")).collect()}
    assert got == {
        ("family", uid(2), uid(1), 2),
        ("genus", uid(12), uid(11), 1),
        ("genus", uid(13), uid(11), 1),
        ("species", uid(22), uid(21), 3),
    }
    new = load(spark, str(tmp_path / "one"), "families", "genera", "species", "specimens", "cultivation_records")
    assert {r["id"] for r in new["families"].collect()} == {uid(1), uid(3), uid(4), "bad"}
    assert {(r["id"], r["genus_id"]) for r in new["species"].collect()} == {(uid(21), uid(11)), (uid(23), uid(14))}
    assert {r["species_id"] for r in new["specimens"].collect()} == {uid(21), "x"}
    assert jobs.merge_duplicate_taxa(spark, str(tmp_path / "one"), str(tmp_path / "two")).count() == 0


def test_merging_odd_tables_again_merges_nothing(spark, odd_dir, tmp_path):
    jobs.merge_duplicate_taxa(spark, odd_dir, str(tmp_path / "one"))
    assert jobs.merge_duplicate_taxa(spark, str(tmp_path / "one"), str(tmp_path / "two")).count() == 0


def test_release_changes(spark):
    before = [(uid(1), "A", None), (uid(2), "B", None), (uid(2), "B", "x"), (uid(3), "C", None), ("bad", "D", None)]
    after = [(uid(1).upper(), "A", None), (uid(2), "b", "x"), (uid(2), "b", "x"), (uid(4), "C", None), ("bad", "D", "")]
    frames = [spark.createDataFrame(rows, schemas.FAMILIES) for rows in (before, after)]
    got = {r["id"]: (r["change"], r["fields"]) for r in releases.release_changes(*frames, "family").collect()}
    assert got == {
        uid(2): ("changed", ["name", "authority"]),
        uid(3): ("removed", []),
        uid(4): ("added", []),
        "bad": ("changed", ["authority"]),
    }


def test_release_tables_agree_with_the_report(spark, odd_dir, tmp_path):
    report = jobs.taxonomy_release(spark, odd_dir, str(tmp_path)).where("rank = 'species'")
    old = load(spark, odd_dir, "species")["species"]
    new = load(spark, [f"{tmp_path}/assessed", f"{tmp_path}/changed", odd_dir], "species")["species"]
    removed = report.where("change = 'removed'").select("id")
    assert removed.count() > 0 and new.join(removed, "id", "left_semi").count() == 0
    assert old.join(report.where("change = 'added'"), "id", "left_semi").count() == 0


def test_delimited_text_reads_back(spark, tmp_path):
    texts = [None, "", " ", '"', '""', 'a "b", c', "a\nb", "a\r\nb\r", "\\", '\\"', ",", "#x", "null", " é ", "\n", '"\n"', "\t"]
    df = spark.createDataFrame([(i, t, texts[-i - 1]) for i, t in enumerate(texts)], "n int, a string, b string").coalesce(2)
    write_delimited(df, str(tmp_path / "t"))
    assert normalise(read_delimited(spark, str(tmp_path / "t"), df.schema).collect()) == normalise(df.collect())


def test_dates_of_occurrences(spark):
    dates = {
        " 1998-02-28T10:00 ": "1998-02-28",
        "1998-02-30": None,
        "28/02/1998": "1998-02-28",
        "31/02/1998": None,
        "28/02/1998 x": None,
        "1998": "1998",
        "1998\n": None,
        "unknown": None,
        "": None,
    }
    got = spark.createDataFrame([(d,) for d in dates], "d string").select("d", releases.event_date(F.col("d"))).collect()
    assert dict(map(tuple, got)) == dates


def test_published_occurrences_are_the_accepted_specimens(spark, odd_dir, tmp_path):
    published = jobs.publish_occurrences(spark, odd_dir, str(tmp_path))
    clean = load(spark, f"{tmp_path}/checked/clean", "specimens", "species", "genera", "families")
    assert published.count() == clean["specimens"].count() > 0
    built = releases.occurrences(clean["specimens"], clean["species"], clean["genera"], clean["families"])
    assert normalise(published.collect()) == normalise(built.collect())
    assert spark.read.parquet(f"{tmp_path}/checked/quarantine/specimens").where("outcome is null").count() == 0
