"""The estimates stay within their error bounds of exact values computed by DuckDB."""

from __future__ import annotations

import pytest

from compare import duckdb_rows
from taxonspark.plans import queries

EXACT_COLLECTORS = """
SELECT f.id, count(DISTINCT sp.collector)
FROM specimens sp JOIN species s ON sp.species_id = s.id JOIN genera g ON s.genus_id = g.id
JOIN families f ON g.family_id = f.id
GROUP BY f.id
"""

EXACT_QUANTILES = """
SELECT r.growth_stage,
       quantile_disc(CAST(e.temperature_celsius AS DOUBLE), 0.5), quantile_disc(CAST(e.temperature_celsius AS DOUBLE), 0.9),
       quantile_disc(CAST(e.humidity_percent AS DOUBLE), 0.5), quantile_disc(CAST(e.humidity_percent AS DOUBLE), 0.9)
FROM cultivation_records r JOIN environments e ON r.environment_id = e.id
WHERE r.growth_stage IN ('Seed', 'Germination', 'Seedling', 'Vegetative', 'Flowering', 'Harvest', 'Drying', 'Curing')
GROUP BY r.growth_stage
"""


def close(estimate, exact, tolerance):
    if exact is None or estimate is None:
        return exact is None and estimate is None
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= tolerance * abs(exact)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_collectors_estimate_within_five_percent(spark, data_root, folder):
    d = str(data_root / folder)
    exact = dict(duckdb_rows(d, EXACT_COLLECTORS))
    got = {r["family_id"]: r["collectors_estimate"] for r in queries.approx_collectors_per_family(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(close(got[k], exact[k], 0.05) for k in exact)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reading_quantiles_within_two_percent(spark, data_root, folder):
    d = str(data_root / folder)
    exact = {row[0]: row[1:] for row in duckdb_rows(d, EXACT_QUANTILES)}
    got = {
        r["growth_stage"]: (r["temp_p50"], r["temp_p90"], r["humidity_p50"], r["humidity_p90"])
        for r in queries.approx_reading_quantiles(spark, d).collect()
    }
    assert set(got) == set(exact)
    for stage, values in exact.items():
        assert all(close(g, e, 0.02) for g, e in zip(got[stage], values)), (stage, got[stage], values)
