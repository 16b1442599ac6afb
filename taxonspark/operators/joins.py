"""Left joins that spread rows with null keys over the shuffle.

A left join must keep rows whose key is null, and Spark hashes every such
row to the same shuffle partition. When a key is often null (a quarter of
cultivation records have no reading, every family change has no parent),
that one partition holds all of them. Here both sides join on one struct
key: ``(absent, k1, k2, ...)``. A row with all keys present carries them
with ``absent`` false, as every right row does; a row missing a key carries
``absent`` true and a hash of its id (of the whole row, if it has none). It still matches nothing, but
it now hashes to any partition, in one pass over the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_keyed(
    left: DataFrame, right: DataFrame, pairs: list[tuple[Column, Column]], how: str = "left"
) -> DataFrame:
    """Left (or left anti) join on equality of each (left, right) column pair; rows lacking a key are spread."""
    present = reduce(lambda a, b: a & b, [lk.isNotNull() for lk, _ in pairs])
    own = [c for c in ("id", "seq") if c in left.columns][:1] or left.columns
    filler = F.xxhash64(*[left[c] for c in own]).cast("string")
    left_key = F.struct(
        (~present).alias("absent"),
        *[
            F.when(present, lk.cast("string")).otherwise(filler if i == 0 else F.lit(None).cast("string")).alias(f"k{i}")
            for i, (lk, _) in enumerate(pairs)
        ],
    )
    right_key = F.struct(F.lit(False).alias("absent"), *[rk.cast("string").alias(f"k{i}") for i, (_, rk) in enumerate(pairs)])
    keyed_left = left.withColumn("_lk", left_key)
    keyed_right = right.withColumn("_rk", right_key)
    joined = keyed_left.join(keyed_right, keyed_left["_lk"] == keyed_right["_rk"], how)
    return joined.drop("_lk", "_rk")
