"""Jobs that open, create, export and query a dataset as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonspark.operators.care import index_documents as build_documents
from taxonspark.plans.common import load, output_dir, persist
from taxonspark.schemas import DOMAIN_TABLES, SCHEMAS
from taxonspark.sources import json_records
from taxonspark.sources.sql import register_tables, run_sql as run_user_sql
from taxonspark.sources.tables import create_tables as create_missing
from taxonspark.sources.tables import table_report

ALL_TABLES = DOMAIN_TABLES + ("taxon_changes", "conservation_assessments", "context_requests")


def create_tables(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Create each absent domain table empty with its declared schema; report row counts after.

    Present tables are not rewritten; running the job again creates nothing.
    """
    create_missing(spark, dataset_dir, DOMAIN_TABLES)
    return table_report(spark, dataset_dir, DOMAIN_TABLES).select("table_name", "row_count")


def read_tables(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read all nine tables with their declared schemas (failing on a mismatch) and count them."""
    return table_report(spark, dataset_dir, ALL_TABLES)


def export_json_records(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every domain table as JSON lines that read back to the same rows; report rows written."""
    folder = output_dir(spark, "export_json_records", out_dir)
    tables = load(spark, dataset_dir, *DOMAIN_TABLES)
    parts = []
    for name, df in tables.items():
        path = f"{folder}/{name}"
        json_records.write_json(df, path)
        written = json_records.read_json(spark, path, SCHEMAS[name])
        parts.append(written.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# A parameterised statement users might run: species per family with a
# publication year at or after a bound, using the registered table names.
EXAMPLE_SQL = """
SELECT g.family_id, count(DISTINCT s.id) AS species
FROM species s JOIN genera g ON s.genus_id = g.id
WHERE s.publication_year >= :since
GROUP BY g.family_id
"""


def run_sql(
    spark: SparkSession, dataset_dir: str, statement: str = EXAMPLE_SQL, args: dict | None = None
) -> DataFrame:
    """Run a caller's parameterised Spark SQL over the domain tables registered as views."""
    register_tables(spark, dataset_dir, DOMAIN_TABLES)
    return run_user_sql(spark, statement, args if args is not None else {"since": 1753})


def index_documents(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one searchable document per species (name and record count) as a table."""
    folder = output_dir(spark, "index_documents", out_dir)
    t = load(spark, dataset_dir, "species", "cultivation_records")
    return persist(build_documents(t["species"], t["cultivation_records"]), f"{folder}/documents.parquet")
