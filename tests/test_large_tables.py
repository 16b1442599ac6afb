"""Plans and methods that keep jobs within memory, disk and time on large tables."""

from __future__ import annotations

import contextlib
import io

import pytest

from taxonspark.operators import care, changes, spelling
from taxonspark.plans.writes import classify_records
from taxonspark.schemas import SCHEMAS
from taxonspark.streaming import cultivation


def _plan(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _tables(spark, *names):
    return {n: spark.createDataFrame([], SCHEMAS[n]) for n in names}


def test_keys_of_names_are_never_broadcast(spark):
    """A name has dozens of keys, so a table that looks small would fill the memory of the driver."""
    t = _tables(spark, "taxon_changes", "families", "genera", "species")
    t["taxon_changes"] = spark.range(3).selectExpr("id seq", "'family' rank", "'insert' op", "'Rosacea' name", "'' parent_id").localCheckpoint()
    t["families"] = spark.range(3).selectExpr("cast(id as string) id", "'Rosaceae' name").localCheckpoint()
    plan = _plan(spelling.closest_names(t["taxon_changes"], t["families"], t["genera"], t["species"]))
    joins = [line for line in plan if "Join [" in line and "_key" in line]
    assert joins and all("SortMergeJoin" in line for line in joins), joins


def test_subtrees_are_sorted_by_ready_keys(spark, no_broadcast):
    """A key that is an expression would be derived again at every comparison."""
    tables = _tables(spark, "families", "genera", "species", "specimens", "cultivation_records")
    tables = {n: spark.range(3).selectExpr(*[f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in SCHEMAS[n]]).localCheckpoint() for n in tables}
    batch = spark.range(3).selectExpr("'species' rank", "'delete' op", "cast(id as string) id")
    for marked in changes.mark_subtrees(batch, tables, []).values():
        sorts = [line for line in _plan(marked) if "Sort [" in line or "SortMergeJoin [" in line]
        assert sorts and not any("regexp" in line for line in sorts), sorts


def test_latest_statuses_shuffle_no_records(spark):
    """Made-up statuses: one row was decided twice, the second time by two attempts."""
    rows = [("a", "inserted", 0, "x"), ("b", "inserted", 0, "x"), ("b", "duplicate_id", 1, "y"), ("b", "duplicate_id", 1, "z")]
    status = spark.createDataFrame(rows, "_h string, outcome string, batch_id long, attempt string")
    latest = cultivation.latest_statuses(status)
    assert sorted(map(tuple, latest.collect())) == [("a", "inserted"), ("b", "duplicate_id")]
    assert not any("Exchange hashpartitioning" in line for line in _plan(latest))


def test_requests_meet_only_notes_that_can_be_among_their_best(spark):
    requests = spark.createDataFrame(
        [("r", "rose", "water daily", 5, 1000), ("s", "rose", "prune", 2, 1000)],
        "request_id string, plant_id string, query string, max_documents int, max_tokens int",
    )
    notes = "case when id % 100 = 7 then 'daily water' when id % 2 = 0 then 'water' else 'prune' end notes"
    records = spark.range(400).selectExpr("lpad(id, 3, '0') id", "'rose' species_id", notes)
    met = care.scored_notes(requests, records, best_only=True).groupBy("request_id").count().collect()
    assert {r["request_id"]: r["count"] for r in met} == {"r": 9, "s": 5}
    best = care.knowledge_search(requests, records).orderBy("request_id", "rank").collect()
    assert [r["record_id"] for r in best] == ["007", "107", "207", "307", "000", "001", "003"]


def test_records_are_shuffled_once_to_find_copies_and_shared_ids(spark, no_broadcast):
    columns = [f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in SCHEMAS["cultivation_records"]]
    plan = _plan(classify_records(spark.range(3).selectExpr(*columns).localCheckpoint(), None))
    assert sum("Exchange hashpartitioning" in line for line in plan) == 1, plan
