"""Stage orders, level shifts, species groups and collector sketches against brute force, on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter
from statistics import median

import numpy as np

from taxonspark.operators import level_shifts
from taxonspark.schemas import SCHEMAS


def rows(spark, table: str, values: list[dict]):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(v.get(c) for c in names) for v in values], SCHEMAS[table])


def contains(history, order) -> bool:
    rest = iter(history)
    return all(stage in rest for stage in order)


def test_cuts_cost_the_least():
    rng = np.random.default_rng(3)
    for _ in range(40):
        days = rng.integers(1, 13)
        n = rng.integers(1, 9, days)
        high = rng.binomial(n, np.where(np.arange(days) < days // 2, 0.1, 0.9))

        def cost(cuts) -> float:
            edges = [0, *cuts, days]
            periods = [(n[a:b].sum(), high[a:b].sum()) for a, b in itertools.pairwise(edges)]
            return sum(h * (k - h) / k for k, h in periods) + len(cuts) * 0.5 * math.log(n.sum())

        allowed = [
            cuts for size in range(days) for cuts in itertools.combinations(range(1, days), size)
            if not cuts or min(b - a for a, b in itertools.pairwise([0, *cuts, days])) >= 3
        ]
        least = min(map(cost, allowed))
        want = min((c for c in allowed if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))
        assert tuple(level_shifts.best_cuts(n, high, 3) if days >= 6 else ()) == want


def test_a_planted_shift_is_found_and_a_flat_series_has_none(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    readings = [
        {"id": f"{day}-{i}", "recorded_at": start + dt.timedelta(days=day, hours=i), "temperature_celsius": rng.gauss(20 if day < 30 else 23, 1), "ph_level": rng.gauss(6, 1)}
        for day in range(60) for i in range(5)
    ]
    found = level_shifts.environment_shifts(rows(spark, "environments", [*readings, {"id": "x", "recorded_at": start, "co2_ppm": 400}])).collect()
    levels = [median(np.float32(r["temperature_celsius"]).item() for r in readings if (r["recorded_at"] < dt.datetime(2024, 1, 31)) == early) for early in (True, False)]
    assert [tuple(r) for r in found] == [("temperature_celsius", dt.date(2024, 1, 31), *levels)]


def test_medians_are_exact(spark):
    rng = random.Random(8)
    values = [(k, rng.choice([-999.0, 0.1, 0.25, 1e-9, rng.random()])) for k in "ab" for _ in range(rng.choice([20, 21]))]
    got = dict(map(tuple, level_shifts.medians(spark.createDataFrame(values, "k string, value double"), ["k"]).collect()))
    assert got == {k: median(v for key, v in values if key == k) for k in "ab"}
