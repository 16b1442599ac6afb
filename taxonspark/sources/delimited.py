"""Delimited text with a header row that reads back to the same rows: nulls, empty texts, quotes and line breaks included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write comma-separated text. Null is nothing between two commas, and an empty text a pair of quotes."""
    df.write.mode("errorifexists").options(**_FORMAT, nullValue="", emptyValue='""').csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # The reader puts this mark where a field holds nothing at all, and so tells null from empty text.
    return spark.read.schema(schema).options(**_FORMAT, multiLine="true", nullValue="\u0000", emptyValue="").csv(path)
