"""Range-split ordered scans against brute-force Python, on skewed random data and tiny ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from taxonspark.operators.scan import Ranges, last_value_before, plan_ranges, previous_row, running_sum


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    out = []
    for i in range(600):
        # One key holds about half of all rows; positions repeat, ties broken by a second column.
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 9)}"
        value = None if rnd.random() < 0.3 else rnd.randint(-5, 5)
        out.append((key, rnd.randint(0, 300), i, value))
    return out


def ordered(rows):
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    return by_key


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_previous_row(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, pos long, tie long, v int")
    got = previous_row(df, ["k"], F.col("pos"), [F.col("pos"), F.col("tie")], ["tie"], Ranges(0, width))
    got = {r["tie"]: (r["_prev"]["tie"] if r["_prev"] else None) for r in got.collect()}
    want = {}
    for seq in ordered(rows).values():
        for i, r in enumerate(seq):
            want[r[2]] = seq[i - 1][2] if i else None
    assert got == want


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_sum(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, pos long, tie long, v int")
    got = running_sum(df, ["k"], F.col("pos"), [F.col("pos"), F.col("tie")], "v", Ranges(0, width))
    got = {r["tie"]: r["_sum"] for r in got.collect()}
    want = {}
    for seq in ordered(rows).values():
        total = 0
        for r in seq:
            total += r[3] or 0
            want[r[2]] = total
    assert got == want


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_last_value_before(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, pos long, tie long, v int")
    got = last_value_before(df, ["k"], F.col("pos"), [F.col("pos"), F.col("tie")], "v", Ranges(0, width))
    got = {r["tie"]: r["_last"] for r in got.collect()}
    want = {}
    for seq in ordered(rows).values():
        last = None
        for r in seq:
            want[r[2]] = last
            if r[3] is not None:
                last = r[3]
    assert got == want


def test_plan_ranges_bounds_rows_per_range_when_positions_crowd(spark):
    rnd = random.Random(3)
    # Made-up positions: nine in ten rows fall in a stretch of 1% of the span.
    pos = [rnd.randint(0, 10_000) if rnd.random() < 0.9 else rnd.randint(0, 1_000_000) for _ in range(5000)]
    df = spark.createDataFrame([(p,) for p in pos], "pos long")
    ranges = plan_ranges(df, F.col("pos"), rows_per_range=100)
    fullest = df.groupBy(ranges.of(F.col("pos")).alias("r")).count().agg(F.max("count")).first()[0]
    assert fullest <= 100
