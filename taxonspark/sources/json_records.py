"""JSON-lines export and import that round-trip every field.

Spark's JSON writer drops null fields and cuts timestamps to milliseconds by
default; nulls are written explicitly and timestamps keep microseconds with a
UTC offset, so reading back with the declared schema gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "compression": "none",
}

READ_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "multiLine": "false",
}


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**WRITE_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).json(path)
