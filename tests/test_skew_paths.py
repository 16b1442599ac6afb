"""The range-split scans give the same results when a key spans many ranges.

With the default range size the small tables fit in one range; a tiny range
size makes every busy species cross many ranges, the path large tables take.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import differences, duckdb_rows
from taxonspark.operators.reports import status_history
from taxonspark.plans.sql import reference_sql
from taxonspark.sources.tables import read_table


def test_status_history_across_many_ranges(spark, odd_dir):
    assessments = read_table(spark, odd_dir, "conservation_assessments")
    got = status_history(assessments, rows_per_range=13).collect()
    assert not differences(got, duckdb_rows(odd_dir, reference_sql()["status_history"]))


def test_status_history_on_hand_made_rows(spark):
    day = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 6, 1)
    # Made-up assessments: a re-sent status, a tie on assessed_at broken by seq, a cleared status.
    rows = [
        (1, "s1", "LC", day, "a"),
        (2, "s1", "LC", day, "b"),
        (5, "s1", None, later, "c"),
        (4, "s1", "VU", later, "c"),
        (3, "s2", "EN", day, "a"),
    ]
    df = spark.createDataFrame(rows, "seq long, species_id string, status string, assessed_at timestamp, assessor string")
    got = sorted((r["species_id"], r["seq"], r["from_status"], r["to_status"], r["is_first"]) for r in status_history(df).collect())
    assert got == [("s1", 1, None, "LC", True), ("s1", 4, "LC", "VU", False), ("s1", 5, "VU", None, False), ("s2", 3, None, "EN", True)]


def test_ranges_over_one_crowded_instant_take_few_passes(spark, monkeypatch):

    from taxonspark.operators import scan

    at = F.when(F.col("id") < 9_000, F.lit(10**15)).otherwise(F.col("id") * 10**9)
    ranges = scan.plan_ranges(spark.range(10_000).select(at.alias("p")), F.col("p"), rows_per_range=100)
    assert ranges.width > 10**6


def test_name_matches_in_broadcast_chunks(spark, odd_dir):

    from taxonspark.operators.lookup import name_matches_families

    changes = read_table(spark, odd_dir, "taxon_changes")
    terms = changes.where((F.col("rank") == "family") & (F.col("op") == "insert")).select(F.col("name").alias("term"))
    # Short made-up terms that match many families, so every chunk contributes.
    terms = terms.unionByName(spark.createDataFrame([("ae",), ("_",), ("",)], "term string"))
    families = read_table(spark, odd_dir, "families")
    whole = name_matches_families(terms, families).collect()
    chunked = name_matches_families(terms, families, broadcast_limit=50).collect()
    assert len(whole) > 800
    assert not differences(chunked, whole)


def test_null_keys_spread_over_partitions_and_keep_join_results(spark):

    from taxonspark.operators.joins import left_join_keyed

    left = spark.range(3000).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise((F.col("id") % 50).cast("string")).alias("k"),
    )
    right = spark.range(40).select(F.col("id").cast("string").alias("rk"), (F.col("id") * 10).alias("v"))
    # A shuffle join with its partitions as planned: small inputs would be broadcast or coalesced.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        got = left_join_keyed(left, right, [(left["k"], right["rk"])])
        plain = left.join(right, left["k"] == right["rk"], "left")
        assert not differences(got.select("row", "k", "v").collect(), plain.select("row", "k", "v").collect())
        null_parts = got.where(F.col("k").isNull()).select(F.spark_partition_id().alias("p")).distinct().count()
        assert null_parts > 1
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def test_notes_of_one_species_are_scored_in_several_tasks(spark):
    """Without a broadcast, the join of notes and requests still deals a busy species to many partitions."""
    from taxonspark.operators import care

    requests = spark.createDataFrame(
        [("r", "rose", "water daily", 5, 1000)], "request_id string, plant_id string, query string, max_documents int, max_tokens int"
    )
    records = spark.range(400).selectExpr("cast(id as string) id", "'rose' species_id", "concat('water ', id) notes")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = care.scored_notes(requests, records).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 400
    assert len(tasks) > 4
