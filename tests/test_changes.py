"""Change batches: hand-made cases, and random mixed batches against the row-by-row model."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import sequential_model
from taxonspark.operators import changes as ch
from taxonspark.schemas import SCHEMAS, TAXON_CHANGES

FAM = ["00000001-0000-4000-8000-00000000000" + str(i) for i in range(4)]
GEN = ["00000002-0000-4000-8000-00000000000" + str(i) for i in range(4)]
SPE = ["00000003-0000-4000-8000-00000000000" + str(i) for i in range(4)]


def spellings(uid: str) -> list[str]:
    """The accepted spellings of one id, as batches and snapshots may carry them."""
    return [uid, uid.upper(), "{" + uid + "}", "urn:uuid:" + uid, uid.replace("-", ""), " " + uid + " "]


def frame(spark, name, rows):
    cols = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def change(seq, rank, op, id, parent_id=None, name="n", **extra):
    return {"seq": seq, "rank": rank, "op": op, "id": id, "parent_id": parent_id, "name": name, **extra}


def tables(spark, families=(), genera=(), species=(), specimens=(), records=()):
    return {
        "families": frame(spark, "families", families),
        "genera": frame(spark, "genera", genera),
        "species": frame(spark, "species", species),
        "specimens": frame(spark, "specimens", specimens),
        "cultivation_records": frame(spark, "cultivation_records", records),
    }


def outcomes(spark, changes, t, pos=None):
    df = frame(spark, "taxon_changes", changes)
    res = ch.resolve(df, t, pos(df) if pos else None)
    return {r["seq"]: r["outcome"] for r in res.select("seq", "outcome").collect()}


BASE = dict(
    families=[{"id": FAM[0], "name": "Rosaceae", "authority": "Jussieu"}],
    genera=[{"id": GEN[0], "family_id": FAM[0], "name": "Rosa", "authority": "Linnaeus"}],
    species=[{"id": SPE[0], "genus_id": GEN[0], "specific_epithet": "rubiginosa", "authority": "Linnaeus",
              "publication_year": 1753, "conservation_status": "LC"}],
)


def test_delete_parent_refused_and_leaf_first_succeeds(spark):
    t = tables(spark, **BASE)
    got = outcomes(spark, [
        change(1, "family", "delete", FAM[0]),
        change(2, "genus", "delete", GEN[0]),
        change(3, "species", "delete", SPE[0]),
        change(4, "genus", "delete", GEN[0]),
        change(5, "family", "delete", FAM[0]),
        change(6, "family", "delete", FAM[0]),
    ], t)
    assert got == {1: "has_children", 2: "has_children", 3: "deleted", 4: "deleted", 5: "deleted", 6: "not_found"}


def test_inserts_updates_and_moves(spark):
    t = tables(spark, **BASE)
    batch = [
        change(1, "family", "insert", FAM[1].upper(), name="Poaceae"),
        change(2, "genus", "update", GEN[0], parent_id=FAM[1], name="Rosa"),
        change(3, "genus", "insert", GEN[1], parent_id=FAM[2], name="Orphan"),
        change(4, "species", "update", SPE[0], parent_id=GEN[0], name="rubiginosa", publication_year=1754,
               conservation_status=None),
        change(5, "species", "update", SPE[1], parent_id=GEN[3], name="missing"),
        change(6, "family", "insert", FAM[1], name="Poaceae again"),
        change(7, "family", "insert", "not-a-uuid", name="Bad"),
        change(8, "family", "insert", FAM[3], name=None),
        change(9, "family", "delete", FAM[0]),
    ]
    got = outcomes(spark, batch, t)
    assert got == {1: "inserted", 2: "updated", 3: "missing_parent", 4: "updated", 5: "not_found",
                   6: "duplicate_id", 7: "invalid_id", 8: "missing_required", 9: "deleted"}
    res = ch.resolve(frame(spark, "taxon_changes", batch), t)
    fams = {r["id"]: r["name"] for r in ch.apply_outcomes(res, t["families"], "family").collect()}
    assert fams == {FAM[1]: "Poaceae"}
    gen = ch.apply_outcomes(res, t["genera"], "genus").collect()
    assert [(r["id"], r["family_id"]) for r in gen] == [(GEN[0], FAM[1])]
    sp = ch.apply_outcomes(res, t["species"], "species").collect()
    # The moved genus keeps its species; the update writes the null status.
    assert [(r["genus_id"], r["publication_year"], r["conservation_status"]) for r in sp] == [(GEN[0], 1754, None)]


def test_species_with_specimens_cannot_be_deleted(spark):
    t = tables(spark, **BASE, specimens=[{"id": "x", "species_id": SPE[0].upper()}])
    assert outcomes(spark, [change(1, "species", "delete", SPE[0])], t) == {1: "has_children"}


def test_load_order_takes_ranks_in_turn(spark):
    t = tables(spark)
    batch = [
        change(1, "species", "insert", SPE[0], parent_id=GEN[0], name="s"),
        change(2, "genus", "insert", GEN[0], parent_id=FAM[0], name="g"),
        change(3, "family", "insert", FAM[0], name="f"),
    ]
    assert outcomes(spark, batch, t) == {1: "missing_parent", 2: "missing_parent", 3: "inserted"}
    got = outcomes(spark, batch, t, pos=ch.hierarchy_position)
    assert got == {1: "inserted", 2: "inserted", 3: "inserted"}


# Random batches: ids from a small pool in any accepted spelling, plus null and malformed ones.

RANK_POOL = {"family": FAM, "genus": GEN, "species": SPE}
PARENT_POOL = {"family": None, "genus": FAM, "species": GEN}


def random_case(seed: int):
    rnd = random.Random(seed)

    def some_id(pool):
        r = rnd.random()
        if r < 0.04:
            return None
        if r < 0.08:
            return "not-a-uuid"
        return rnd.choice(spellings(rnd.choice(pool)))

    families = [{"id": some_id(FAM), "name": "f"} for _ in range(rnd.randint(0, 3))]
    genera = [{"id": some_id(GEN), "family_id": some_id(FAM), "name": "g"} for _ in range(rnd.randint(0, 4))]
    species = [{"id": some_id(SPE), "genus_id": some_id(GEN), "specific_epithet": "s"} for _ in range(rnd.randint(0, 4))]
    specimens = [{"id": "x%d" % i, "species_id": some_id(SPE)} for i in range(rnd.randint(0, 2))]
    changes = []
    seqs = rnd.sample(range(1, 200), rnd.randint(1, 24))
    for seq in seqs:
        rank = rnd.choice(list(RANK_POOL))
        op = rnd.choice(["insert", "insert", "update", "delete", "delete"])
        parent = some_id(PARENT_POOL[rank]) if PARENT_POOL[rank] else None
        name = None if rnd.random() < 0.05 else "n%d" % seq
        changes.append(change(seq, rank, op, some_id(RANK_POOL[rank]), parent, name))
    return families, genera, species, specimens, changes


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.integers(min_value=0, max_value=10**6))
def test_random_batches_match_row_by_row_model(spark, seed):
    families, genera, species, specimens, changes = random_case(seed)
    t = tables(spark, families, genera, species, specimens)
    want = sequential_model.run(changes, families, genera, species, specimens)
    assert outcomes(spark, changes, t) == want


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.integers(min_value=0, max_value=10**6))
def test_random_loads_match_row_by_row_model(spark, seed):
    families, genera, species, specimens, changes = random_case(seed)
    inserts = [c for c in changes if c["op"] == "insert"]
    if not inserts:
        return
    t = tables(spark, families, genera, species, specimens)
    rank_order = {"family": 0, "genus": 1, "species": 2}
    want = sequential_model.run(inserts, families, genera, species, specimens,
                                order=lambda c: (rank_order[c["rank"]], c["seq"]))
    assert outcomes(spark, inserts, t, pos=ch.hierarchy_position) == want


def test_changes_schema_is_declared():
    assert [f.name for f in TAXON_CHANGES.fields][:3] == ["seq", "rank", "op"]


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.integers(min_value=0, max_value=10**6))
def test_random_batches_across_many_ranges(spark, seed):
    """A tiny range width makes each key's changes cross many ranges, as a busy key does at scale."""
    from taxonspark.operators.scan import Ranges

    families, genera, species, specimens, changes = random_case(seed)
    t = tables(spark, families, genera, species, specimens)
    want = sequential_model.run(changes, families, genera, species, specimens)
    res = ch.resolve(frame(spark, "taxon_changes", changes), t, ranges=Ranges(0, 7))
    assert {r["seq"]: r["outcome"] for r in res.select("seq", "outcome").collect()} == want


def test_without_foreign_keys_parents_are_not_required_and_children_do_not_block(spark):
    t = tables(spark, **BASE)
    batch = [
        change(1, "family", "delete", FAM[0]),
        change(2, "genus", "insert", GEN[1], parent_id=FAM[3], name="Loose"),
        change(3, "species", "update", SPE[0], parent_id=GEN[2], name="moved"),
        change(4, "family", "delete", FAM[0]),
        change(5, "genus", "insert", "bad-id", parent_id=FAM[0], name="x"),
    ]
    df = frame(spark, "taxon_changes", batch)
    res = ch.resolve(df, t, foreign_keys=False)
    got = {r["seq"]: r["outcome"] for r in res.select("seq", "outcome").collect()}
    assert got == {1: "deleted", 2: "inserted", 3: "updated", 4: "not_found", 5: "invalid_id"}


def test_strict_mode_raises_on_a_rejected_change(spark, small_dir, tmp_path):
    from taxonspark.plans import writes

    with pytest.raises(ch.ChangesRejected):
        writes.insert_genera(spark, small_dir, str(tmp_path / "strict"), strict=True)


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_change_tables_match_row_by_row_model(spark, data_root, folder, tmp_path):
    """The mixed batch and the ranked load over the stored test tables, against the model."""
    from taxonspark.plans import writes
    from taxonspark.sources.tables import read_table

    d = str(data_root / folder)
    t = {n: _rows(read_table(spark, d, n)) for n in
         ("taxon_changes", "families", "genera", "species", "specimens", "cultivation_records")}
    stored = (t["families"], t["genera"], t["species"], t["specimens"], t["cultivation_records"])
    want = sequential_model.run(t["taxon_changes"], *stored)
    got = {r["seq"]: r["outcome"] for r in writes.apply_taxon_changes(spark, d, str(tmp_path / "mixed")).collect()}
    assert got == want
    inserts = [c for c in t["taxon_changes"] if c["op"] == "insert"]
    order = {"family": 0, "genus": 1, "species": 2}
    want = sequential_model.run(inserts, *stored, order=lambda c: (order[c["rank"]], c["seq"]))
    got = {r["seq"]: r["outcome"] for r in writes.load_hierarchy(spark, d, str(tmp_path / "load")).collect()}
    assert got == want


def dependent_chain(times: int) -> list[dict]:
    """Each genus insert needs the family that the last delete left, and each family delete is refused because of that genus."""
    steps = [("genus", "delete", GEN[0]), ("genus", "insert", GEN[0]), ("family", "insert", FAM[0]), ("family", "delete", FAM[0])]
    steps = [("family", "insert", FAM[0]), *steps * times]
    return [change(i, rank, op, uid, FAM[0] if rank == "genus" else None) for i, (rank, op, uid) in enumerate(steps)]


def test_long_chains_of_dependent_changes_settle(spark):
    batch = dependent_chain(4)
    assert outcomes(spark, batch, tables(spark)) == sequential_model.run(batch, [], [], [], [])


def test_later_rounds_evaluate_only_keys_in_doubt(spark, monkeypatch):
    """Of 40 changes, only a genus waits for a family of the same batch."""
    evaluated = []
    evaluate = ch.evaluate

    def counted(events, ranges):
        evaluated.append({r["cid"] for r in events.select("cid").collect()})
        return evaluate(events, ranges)

    monkeypatch.setattr(ch, "evaluate", counted)
    unrelated = [change(i, "family", "update", FAM[0]) for i in range(38)]
    batch = [*unrelated, change(50, "family", "insert", FAM[1]), change(51, "genus", "insert", GEN[1], FAM[1])]
    t = tables(spark, **BASE)
    assert outcomes(spark, batch, t) == {**{i: "updated" for i in range(38)}, 50: "inserted", 51: "inserted"}
    assert evaluated == [{FAM[0], FAM[1], GEN[1]}, {GEN[1]}]
