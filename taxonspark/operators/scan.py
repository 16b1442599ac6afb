"""Ordered scans per key that stay spread out when one key holds much of the data.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. Here
rows are first cut into ranges of the ordering position (``pos``), and the scan
runs in two levels: a window per (key, range) over the rows, then a window per
key over one summary row per range, joined back on (key, range). A key with a
third of all rows is then split over as many tasks as it has ranges, and the
per-key window sees only range summaries.

``pos`` is a numeric column that orders rows first (a sequence number or the
microseconds of a timestamp); ``order`` is the full ordering as plain columns,
ascending with nulls first (the order Spark gives both windows and structs),
starting with the column ``pos`` is made from. Rows with equal ``pos`` always
share a range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Rows per range across all keys; a range of one key never holds more.
DEFAULT_ROWS_PER_RANGE = 500_000


@dataclass(frozen=True)
class Ranges:
    """Cuts ``pos`` into ranges ``floor((pos - origin) / width)``."""

    origin: int
    width: int

    def of(self, pos: Column) -> Column:
        return F.floor((pos - F.lit(self.origin)) / F.lit(self.width)).cast("long")


def plan_ranges(df: DataFrame, pos: Column, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> Ranges:
    """Choose a range width so that no range holds more than ``rows_per_range`` rows.

    The first guess spreads the rows evenly over the position span. Positions
    may crowd a short stretch, so the fullest range is then measured (one small
    aggregate over the position column) and the width narrowed until it fits,
    or holds little more than the rows of one crowded position, which always share a range.
    """
    row = df.agg(F.min(pos).alias("lo"), F.max(pos).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row is None or row["n"] == 0 or row["lo"] is None:
        return Ranges(0, 1)
    lo, hi, n = int(row["lo"]), int(row["hi"]), int(row["n"])
    ranges = max(1, -(-n // rows_per_range))
    width = max(1, -(-(hi - lo + 1) // ranges))
    if n <= rows_per_range:
        return Ranges(lo, width)
    crowded = df.groupBy(pos.alias("_p")).count().agg(F.max("count")).first()[0]
    rows_per_range = max(rows_per_range, 2 * crowded)
    while width > 1:
        candidate = Ranges(lo, width)
        fullest = df.groupBy(candidate.of(pos).alias("_r")).count().agg(F.max("count")).first()[0]
        if fullest is None or fullest <= rows_per_range:
            break
        width = max(1, min(width // 2, width * rows_per_range // fullest))
    return Ranges(lo, width)


def _range_col(df: DataFrame, pos: Column, ranges: Ranges) -> DataFrame:
    return df.withColumn("_range", ranges.of(pos))


def previous_row(
    df: DataFrame,
    keys: list[str],
    pos: Column,
    order: list[Column],
    values: list[str],
    ranges: Ranges,
    out: str = "_prev",
) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the row just before, per key, or null for the first row."""
    d = _range_col(df, pos, ranges)
    payload = F.struct(*[F.col(v) for v in values])
    local_w = Window.partitionBy(*keys, "_range").orderBy(*order)
    d = d.withColumn("_local_prev", F.lag(payload, 1).over(local_w))
    order_key = F.struct(*order)
    last_in_range = d.groupBy(*keys, "_range").agg(F.max_by(payload, order_key).alias("_last"))
    carry_w = Window.partitionBy(*keys).orderBy("_range")
    carry = last_in_range.select(*keys, "_range", F.lag("_last", 1).over(carry_w).alias("_carry"))
    return (
        d.join(carry, [*keys, "_range"], "left")
        .withColumn(out, F.coalesce(F.col("_local_prev"), F.col("_carry")))
        .drop("_local_prev", "_carry", "_range")
    )


def running_sum(
    df: DataFrame,
    keys: list[str],
    pos: Column,
    order: list[Column],
    value: str,
    ranges: Ranges,
    out: str = "_sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one (or before it)."""
    d = _range_col(df, pos, ranges)
    v = F.coalesce(F.col(value), F.lit(0))
    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_local_sum", F.coalesce(F.sum(v).over(local_w), F.lit(0)))
    totals = d.groupBy(*keys, "_range").agg(F.sum(v).alias("_total"))
    carry_w = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_range", F.coalesce(F.sum("_total").over(carry_w), F.lit(0)).alias("_carry"))
    return (
        d.join(carry, [*keys, "_range"], "left")
        .withColumn(out, F.col("_local_sum") + F.col("_carry"))
        .drop("_local_sum", "_carry", "_range")
    )


def last_value_before(
    df: DataFrame,
    keys: list[str],
    pos: Column,
    order: list[Column],
    value: str,
    ranges: Ranges,
    out: str = "_last",
) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` among the key's earlier rows, else null."""
    d = _range_col(df, pos, ranges)
    local_w = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local_last", F.last(F.col(value), ignorenulls=True).over(local_w))
    # Rows with a null value get a null ordering, which max_by skips; every
    # range still yields a row, so each range finds its carry.
    order_key = F.when(F.col(value).isNotNull(), F.struct(*order))
    last_in_range = d.groupBy(*keys, "_range").agg(F.max_by(F.col(value), order_key).alias("_range_last"))
    carry_w = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_range.select(
        *keys, "_range", F.last("_range_last", ignorenulls=True).over(carry_w).alias("_carry")
    )
    return (
        d.join(carry, [*keys, "_range"], "left")
        .withColumn(out, F.coalesce(F.col("_local_last"), F.col("_carry")))
        .drop("_local_last", "_carry", "_range")
    )
