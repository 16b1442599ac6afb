"""Helpers shared by the jobs: reading a dataset and persisting results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from taxonspark.schemas import SCHEMAS
from taxonspark.session import checkpoint_dir, new_output_dir
from taxonspark.sources.tables import read_table, table_exists


def load(spark: SparkSession, dataset_dir: str | Sequence[str], *names: str) -> dict[str, DataFrame]:
    """Declared-schema handles on the named tables of a dataset.

    A dataset is a folder, or several, newest first: each table is read from the first folder that
    holds it. So ``[out_dir, dataset]`` is the dataset with the tables that a job wrote to ``out_dir``.
    """
    *newer, base = [dataset_dir] if isinstance(dataset_dir, str) else dataset_dir

    def folder(name: str) -> str:
        return next((d for d in newer if table_exists(spark, d, name)), base)

    return {name: read_table(spark, folder(name), name) for name in names}


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The folder a job writes to: the caller's, else a fresh one under the shared checkpoint folder.

    A caller's folder must not hold the job's outputs yet; jobs never replace
    existing files.
    """
    checkpoint_dir(spark)
    return out_dir.rstrip("/") if out_dir else new_output_dir(spark, job)


def persist(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a result and return a scan of what was written.

    Reading back makes generated values stable and lets callers reuse the
    result without recomputing its plan. Callers that reuse it by value of some
    column read only their part if the result is partitioned by it. An existing path is an error, never
    replaced: jobs write only into folders they create for the run.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(path)
    return spark.read.schema(df.schema).format(fmt).load(path)


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table conformed to its declared schema as ``<folder>/<name>.parquet``."""
    from taxonspark.sources.tables import conform

    paths = {}
    for name, df in tables.items():
        path = f"{folder}/{name}.parquet"
        conform(df, SCHEMAS[name]).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths
