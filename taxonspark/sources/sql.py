"""User SQL over the registered domain tables.

Tables are registered as temporary views under their own names, and
statements run with Spark's named or positional parameter markers, so values
are bound, never pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxonspark.sources.tables import read_table


def register_tables(spark: SparkSession, dataset_dir: str, names: tuple[str, ...]) -> None:
    for name in names:
        read_table(spark, dataset_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, statement: str, args: dict | list | None = None) -> DataFrame:
    return spark.sql(statement, args=args)
