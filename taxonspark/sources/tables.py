"""Reading, creating and writing the domain tables as Parquet datasets.

A dataset is a folder holding one ``<table>.parquet`` entry per table. Tables
are always read with their declared schema; a stored file whose columns do
not have the declared names and types is an error, never a silently changed
schema (Spark would otherwise fill a missing column with nulls).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxonspark.schemas import DOMAIN_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns differ from its declared schema."""


def table_path(dataset_dir: str, name: str) -> str:
    return f"{dataset_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> dict[str, str]:
    """Column name to type; Parquet columns are read by name, so their order does not matter."""
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def read_table(spark: SparkSession, dataset_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema, after checking the stored file's footer."""
    schema = SCHEMAS[name]
    path = table_path(dataset_dir, name)
    if check:
        stored = spark.read.parquet(path).schema
        if _shape(stored) != _shape(schema):
            raise SchemaMismatch(f"{path}: stored columns {_shape(stored)} differ from declared {_shape(schema)}")
    return spark.read.schema(schema).parquet(path)


def table_exists(spark: SparkSession, dataset_dir: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(table_path(dataset_dir, name))
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_table(df: DataFrame, dataset_dir: str, name: str, mode: str = "errorifexists") -> str:
    """Write a table conformed to its declared schema; returns the path written."""
    schema = SCHEMAS[name]
    path = table_path(dataset_dir, name)
    conform(df, schema).write.mode(mode).parquet(path)
    return path


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the declared columns in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables of one dataset folder."""

    spark: SparkSession
    dataset_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dataset_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dataset_dir, name)


def open_dataset(spark: SparkSession, dataset_dir: str) -> Tables:
    return Tables(spark, dataset_dir)


def create_tables(spark: SparkSession, dataset_dir: str, tables: tuple[str, ...] = DOMAIN_TABLES) -> list[str]:
    """Create each absent table empty with its declared schema; present tables are left alone.

    Returns the names of the tables created. Running it again creates nothing.
    """
    created = []
    for name in tables:
        if table_exists(spark, dataset_dir, name):
            continue
        spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(table_path(dataset_dir, name))
        created.append(name)
    return created


def table_report(spark: SparkSession, dataset_dir: str, tables: tuple[str, ...]) -> DataFrame:
    """One row per table: its name, row count and rows whose first column is null.

    Each table is scanned once; the per-table counts are unioned, so the report
    is a small aggregate however large the tables are.
    """
    parts = []
    for name in tables:
        df = read_table(spark, dataset_dir, name)
        first = SCHEMAS[name].fields[0].name
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(first).isNull()).alias("null_id_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "null_id_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
