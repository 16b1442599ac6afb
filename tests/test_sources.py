"""Reading, creating and exporting tables: declared schemas, idempotent creation, exact JSON round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxonspark.plans import io as jobs
from taxonspark.schemas import DOMAIN_TABLES, SCHEMAS
from taxonspark.sources import json_records
from taxonspark.sources.tables import SchemaMismatch, read_table, table_path, write_table


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_create_tables_adds_only_absent_tables_and_reruns_as_no_op(spark, small_dir, tmp_path):
    folder = str(tmp_path / "dataset")
    write_table(read_table(spark, small_dir, "families"), folder, "families")
    first = {r["table_name"]: r["row_count"] for r in jobs.create_tables(spark, folder).collect()}
    assert first["families"] == read_table(spark, small_dir, "families").count()
    assert all(first[t] == 0 for t in DOMAIN_TABLES if t != "families")
    again = {r["table_name"]: r["row_count"] for r in jobs.create_tables(spark, folder).collect()}
    assert again == first
    assert same_rows(read_table(spark, folder, "families"), read_table(spark, small_dir, "families"))
    for t in DOMAIN_TABLES:
        assert read_table(spark, folder, t).schema == SCHEMAS[t]


def test_reading_a_table_with_other_column_types_fails(spark, tmp_path):
    folder = str(tmp_path / "bad")
    spark.createDataFrame([("a", 1, "b")], "id string, name int, authority string").write.parquet(
        table_path(folder, "families")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "families")


def test_json_round_trip_keeps_nulls_micros_lists_and_unicode(spark, tmp_path):
    # Made-up records for the test: a null field, a microsecond timestamp, an empty list, non-ASCII text.
    rows = [
        ("r1", None, "Seed", None, "葉 żółte, \"dry\"\ttips\nwatered", [], dt.datetime(2024, 1, 2, 3, 4, 5, 123456), "ann"),
        ("r2", "s", None, "e", None, None, dt.datetime(1999, 12, 31, 23, 59, 59, 1), None),
        ("r2", "s", None, "e", None, None, dt.datetime(1999, 12, 31, 23, 59, 59, 1), None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["cultivation_records"])
    path = str(tmp_path / "json")
    json_records.write_json(df, path)
    back = json_records.read_json(spark, path, SCHEMAS["cultivation_records"])
    assert same_rows(df, back)
    assert back.count() == 3


def test_export_json_records_round_trips_every_table(spark, odd_dir, tmp_path):
    out = str(tmp_path / "export")
    report = {r["table_name"]: r["rows_written"] for r in jobs.export_json_records(spark, odd_dir, out).collect()}
    for t in DOMAIN_TABLES:
        original = read_table(spark, odd_dir, t)
        back = json_records.read_json(spark, f"{out}/{t}", SCHEMAS[t])
        assert report[t] == original.count()
        assert same_rows(original, back), t


def test_run_sql_binds_parameters(spark, small_dir):
    df = jobs.run_sql(spark, small_dir, "SELECT count(*) AS n FROM families WHERE name = :name", {"name": "x' OR '1'='1"})
    assert df.first()["n"] == 0
    df = jobs.run_sql(spark, small_dir, "SELECT count(*) AS n FROM species WHERE publication_year >= ?", [0])
    assert df.first()["n"] == read_table(spark, small_dir, "species").where(F.col("publication_year") >= 0).count()


def test_columns_in_another_order_read_by_name(spark, tmp_path):
    folder = str(tmp_path / "reordered")
    spark.createDataFrame([("Jussieu", "f1", "Rosaceae")], "authority string, id string, name string").write.parquet(
        table_path(folder, "families")
    )
    row = read_table(spark, folder, "families").first()
    assert (row["id"], row["name"], row["authority"]) == ("f1", "Rosaceae", "Jussieu")


def test_a_missing_column_fails(spark, tmp_path):
    folder = str(tmp_path / "narrow")
    spark.createDataFrame([("f1", "Rosaceae")], "id string, name string").write.parquet(table_path(folder, "families"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "families")
