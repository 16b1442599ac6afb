"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonspark.session import materialize, remove_own_outputs


def _attach_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (only the larger ones, or only the smaller ones and itself) to its smallest one."""
    if larger_only:
        around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = around.join(least, "a")
    if larger_only:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        return out.where("a <> b").distinct()
    out = joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
    return out.unionAll(least.select("a", F.col("root").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links between ids -> ``(node, root)``, the smallest id that each linked node can reach.

    Nodes without links are not in the result, and self-links are ignored. Each contraction halves
    the distance to the root or better, and its links are written once to the shared folder. The
    loop ends when a contraction changes nothing. No node's links are gathered in one row, so hubs are fine.
    """
    spark = links.sparkSession
    made: list[str] = []
    current = materialize(links.where("a <> b").select("a", "b").distinct(), "links", made)
    mark = None
    while True:
        current = materialize(_attach_to_smallest(_attach_to_smallest(current, True), False), "links", made)
        remove_own_outputs(spark, made[:-1])
        del made[:-1]
        now = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())
        if now == mark:
            break
        mark = now
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionAll(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
