"""Versions of the taxonomy against the row-by-row model, stopped after each change of random batches."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import sequential_model
from taxonspark.operators import changes, versions
from test_changes import FAM, GEN, SPE, change, frame, spellings, tables

POOLS = {"family": (FAM, None), "genus": (GEN, FAM), "species": (SPE, GEN)}


def random_batch(rng: random.Random, size: int) -> list[dict]:
    batch = []
    for seq in range(1, size + 1):
        rank = rng.choice(list(POOLS))
        own, above = POOLS[rank]
        batch.append(
            change(
                seq, rank, rng.choice(["insert", "update", "update", "delete"]), rng.choice(spellings(rng.choice(own)) + ["x"]),
                parent_id=above and rng.choice(spellings(rng.choice(above))), name=rng.choice(["a", "b", "c", None]), publication_year=rng.choice([None, 1800]),
            )
        )
    return batch


STORED = dict(
    families=[{"id": FAM[0], "name": "Rosaceae"}, {"id": "bad", "name": "Poaceae"}],
    genera=[{"id": GEN[0].upper(), "family_id": FAM[0], "name": "Rosa"}, {"id": GEN[0], "family_id": FAM[0], "name": "Rhodora"}],
    species=[{"id": SPE[0], "genus_id": GEN[0], "specific_epithet": "canina", "publication_year": 1753}] * 2,
)


def states(batch: list[dict]):
    """The distinct rows of each rank before the batch and after each change."""
    canon = sequential_model.canon
    model = sequential_model.Model(STORED["families"], STORED["genera"], STORED["species"])
    now = {
        "family": {(r["id"], None, r["name"]) for r in STORED["families"]},
        "genus": {(canon(r["id"]), canon(r["family_id"]), r["name"]) for r in STORED["genera"]},
        "species": {(canon(r["id"]), canon(r["genus_id"]), r["specific_epithet"]) for r in STORED["species"]},
    }
    yield 0, {r: set(rows) for r, rows in now.items()}
    for c in batch:
        if model.apply(c) in changes.SUCCESS:
            key, rows = canon(c["id"]), now[c["rank"]]
            rows -= {r for r in rows if r[0] == key}
            if c["op"] != "delete":
                rows.add((key, canon(c["parent_id"]), c["name"]))
        yield c["seq"], {r: set(rows) for r, rows in now.items()}


def test_versions_give_the_taxonomy_after_every_change(spark):
    rng = random.Random(11)
    for _ in range(3):
        batch = random_batch(rng, 60)
        stored = tables(spark, **STORED)
        found = versions.taxon_versions(changes.resolve(frame(spark, "taxon_changes", batch), stored), stored).cache()
        rows = found.collect()
        names: dict = {}
        for seq, want in states(batch):
            standing = [r for r in rows if (r["valid_from"] is None or r["valid_from"] <= seq) and (r["valid_to"] is None or r["valid_to"] > seq)]
            got = {rank: [(r["id"], r["parent_id"], r["name"]) for r in standing if r["rank"] == rank] for rank in POOLS}
            assert {rank: set(v) for rank, v in got.items()} == want
            for species, genus, epithet in want["species"]:
                for key, _, name in want["genus"]:
                    if key == genus:
                        names.setdefault(species, {})[f"{name} {epithet}"] = seq
        last, final = seq, want
        expected = set()
        for species, held in names.items():
            if any(r[0] == species for r in final["species"]):
                present = min((n for n, seen in held.items() if seen == last), default=None)
                expected |= {(species, n, present, seen + 1) for n, seen in held.items() if seen < last}
        assert {tuple(r) for r in versions.synonyms(found).collect()} == expected

        at = versions.taxonomy_at(found, 30)
        assert at["species"].columns == stored["species"].columns
        asked = found.select("rank", "id").distinct().withColumn("seq", F.lit(30))
        assert versions.versions_at(found, asked).count() == sum(t.count() for t in at.values())
