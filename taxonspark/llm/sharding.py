"""Shards of near-equal size by fixed virtual slots.

Every record hashes to one of some thousand slots for good. A small table says which shard holds each
slot; it is all that changes when shards are rebalanced, and each edit is stored as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 8192
RECORD_BYTES = 16
#: A slot stays where it is while its shard holds no more than this share over the mean.
TOLERANCE = 0.001


def record_bytes(text: Column) -> Column:
    """Bytes a record takes: its text in UTF-8 (null: none) and ``RECORD_BYTES``."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def virtual_slot(doc_id: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def assign_slots(loads: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Map slots to shards: ``virtual_slot, shard`` from ``virtual_slot, bytes`` and the map in force, if any.

    Largest slots first. Each stays in its shard while that has room, and otherwise goes to the
    shard with the fewest bytes. Slots without records are empty but have a shard too.
    """
    slots = loads if current is None else loads.join(current.select("virtual_slot", F.col("shard").alias("was")), "virtual_slot", "left")
    was = F.lit(None).cast("int") if current is None else F.when(F.col("was") < shards, F.col("was"))
    entry = F.struct(F.col("bytes"), F.col("virtual_slot"), was.alias("was"))
    # One row with an entry for each slot, whose number is fixed.
    row = slots.agg(F.sort_array(F.collect_list(entry), asc=False).alias("slots"), F.sum("bytes").alias("all"), F.max("bytes").alias("most"))
    room = F.greatest(F.col("all") / shards * (1 + TOLERANCE), F.col("most").cast("double"))
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("held"),
        F.expr("cast(array() as array<struct<virtual_slot:int,shard:int>>)").alias("placed"),
    )

    def place(done: Column, slot: Column) -> Column:
        stays = slot["was"].isNotNull() & (F.get(done["held"], slot["was"]) + slot["bytes"] <= room)
        lightest = (F.array_position(done["held"], F.array_min(done["held"])) - 1).cast("int")

        def into(shard: Column) -> Column:
            held = F.transform(done["held"], lambda x, i: F.when(i == shard, x + slot["bytes"]).otherwise(x))
            entry = F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard"))
            return F.struct(held.alias("held"), F.array_append(done["placed"], entry).alias("placed"))

        return F.get(F.transform(F.array(F.when(stays, slot["was"]).otherwise(lightest)), into), F.lit(0))

    return row.select(F.explode(F.aggregate("slots", start, place)["placed"]).alias("m")).select("m.virtual_slot", "m.shard")


def slot_loads(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot, bytes, rows`` for every slot, those without records included."""
    found = docs.select(virtual_slot(F.col("doc_id"), slots).alias("virtual_slot"), record_bytes(F.col("text")).alias("size"))
    found = found.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(found, "virtual_slot", "left").na.fill(0, ["bytes", "rows"])


def write_slot_map(docs: DataFrame, shards: int, map_dir: str, version: int = 0, slots: int = SLOTS) -> DataFrame:
    """Map the slots for these documents, store the map as ``version`` and return it.

    From version 1 on, the map is an edit of the one before. A version is never replaced; storing
    one again raises an error.
    """
    spark = docs.sparkSession
    current = read_slot_map(spark, map_dir, version - 1) if version else None
    loads = slot_loads(docs, slots)
    mapped = assign_slots(loads.select("virtual_slot", "bytes"), shards, current).join(loads, "virtual_slot")
    mapped.coalesce(1).write.mode("errorifexists").parquet(f"{map_dir.rstrip('/')}/version={version}")
    return read_slot_map(spark, map_dir, version)


def read_slot_map(spark, map_dir: str, version: int) -> DataFrame:
    """``virtual_slot, shard, bytes, rows`` of a stored version."""
    return spark.read.schema("virtual_slot int, shard int, bytes long, rows long").parquet(f"{map_dir.rstrip('/')}/version={version}")


def assign_shards(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``shard``, in place of any column of that name. Other columns stay, whatever their names.

    The map has ``slots`` rows, so each task gets a copy and no document moves. Rows with equal ``doc_id``
    share a shard, and so do those without one. An empty table gives an empty result.
    """
    rows = docs.select(virtual_slot(F.col("doc_id"), slots).alias("virtual_slot"), F.struct("*").alias("row"))
    placed = rows.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "shard"], "shard")


def shard_places(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each document's place in its shard: ``doc_id, size, text_crc32, shard, place``.

    Places run from 0 without gaps, by virtual slot and doc_id. Texts aren't moved, and no task orders
    more than one slot. A null text has no bytes; its checksum is that of an empty text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        record_bytes(text).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(F.col("doc_id"), slots).alias("virtual_slot"),
    )
    upto = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = slot_map.select("virtual_slot", "shard", (F.sum("rows").over(upto) - F.col("rows")).alias("start"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id")) - 1
    placed = rows.withColumn("within", within).join(F.broadcast(starts), "virtual_slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("place"))
