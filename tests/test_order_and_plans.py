"""Row order of the sorted listings, and plan shape: no Python UDFs, no cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest
from taxonspark.plans import queries


def _key_nulls_last(v):
    return (v is None, v or "")


def test_families_by_name_is_in_code_point_order(spark, small_dir):
    rows = queries.families_by_name(spark, small_dir).collect()
    keys = [(r["name"], r["id"]) for r in rows]
    assert keys and keys == sorted(keys)


def test_genera_by_family_is_in_family_name_id_order(spark, odd_dir):
    rows = queries.genera_by_family(spark, odd_dir).collect()
    keys = [(r["family_id"], _key_nulls_last(r["name"]), r["genus_id"]) for r in rows]
    assert keys and keys == sorted(keys)


def test_order_by_name_puts_null_names_last(spark, odd_dir):
    rows = queries.order_by_name(spark, odd_dir).collect()
    keys = [(r["rank"], _key_nulls_last(r["name"]), r["id"]) for r in rows]
    assert keys == sorted(keys)
    assert [r["rank"] for r in rows][0] == "family"

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
