"""Working sessions of cultivators from a stream of cultivation records, in any order of arrival.

Records less than ``gap`` apart belong to one session, so a cultivator's records are first summed up in cells of
that length. Each micro-batch stores its cells, and sessions are runs of neighbouring cells: however busy a
cultivator is, there are no more of them than the calendar has. A late row changes a cell, which may make a
session longer, join two or open one in the past. What a micro-batch changes is stored as new and withdrawn sessions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxonspark.plans.common import output_dir
from taxonspark.streaming.cultivation import exists, read_stream

GAP = dt.timedelta(minutes=30)
_CELLS = "cultivator string, cell long, first_at timestamp, last_at timestamp, records long, species array<string>, batch_id long, attempt string"
_SESSIONS = "cultivator string, started_at timestamp, ended_at timestamp, records long, species long"


def session_cells(records: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Records summed up per cultivator and cell of time; those without a cultivator are left out."""
    cell = F.floor(F.unix_micros("recorded_at") / (gap // dt.timedelta(microseconds=1))).alias("cell")
    return records.where(F.col("cultivator").isNotNull()).groupBy("cultivator", cell).agg(
        F.min("recorded_at").alias("first_at"), F.max("recorded_at").alias("last_at"), F.count("*").alias("records"), F.collect_set("species_id").alias("species")
    )


def sessions_of(cells: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """``cultivator, started_at, ended_at, records, species``: runs of cells whose pauses are no longer than ``gap``."""
    merged = cells.groupBy("cultivator", "cell").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("records").alias("records"),
        F.array_distinct(F.flatten(F.collect_list("species"))).alias("species"),
    )
    in_order = Window.partitionBy("cultivator").orderBy("cell")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_order))
    opened = merged.withColumn("opens", F.when(pause <= gap // dt.timedelta(microseconds=1), 0).otherwise(1))
    numbered = opened.withColumn("session", F.sum("opens").over(in_order))
    found = numbered.groupBy("cultivator", "session").agg(
        F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"), F.sum("records").alias("records")
    )
    tended = numbered.select("cultivator", "session", F.explode("species").alias("one")).distinct().groupBy("cultivator", "session").agg(F.count("*").alias("species"))
    return found.join(tended, ["cultivator", "session"], "left").select(
        "cultivator", "started_at", "ended_at", "records", F.coalesce("species", F.lit(0)).cast("long").alias("species")
    )


def tending_sessions(
    spark: SparkSession, dataset_dir: str, out_dir: str | None = None, gap: dt.timedelta = GAP, files_per_trigger: int | None = None
) -> DataFrame:
    """Each cultivator's working sessions, after all records that have arrived.

    Run again with the same ``out_dir``, the job goes on where it stopped, with the same ``gap``. ``changes/`` there has
    what each micro-batch changed: ``withdrawn`` sessions are no longer right, as a late row joined or extended them.
    A repeated attempt at a micro-batch stores the same rows again, which count once.
    """
    out_dir = output_dir(spark, "tending_sessions", out_dir)
    cells_dir = f"{out_dir}/cells"

    def stored(session: SparkSession) -> DataFrame:
        return session.read.schema(_CELLS).parquet(cells_dir).drop("attempt").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        attempt = f"batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        session_cells(batch, gap).withColumn("species", F.sort_array("species")).write.parquet(f"{cells_dir}/{attempt}")
        touched = session.read.parquet(f"{cells_dir}/{attempt}").select("cultivator").distinct()
        known = stored(session).where(F.col("batch_id") <= batch_id).join(touched, "cultivator", "left_semi")
        before, after = sessions_of(known.where(F.col("batch_id") < batch_id), gap), sessions_of(known, gap)
        new, gone = after.exceptAll(before).withColumn("withdrawn", F.lit(False)), before.exceptAll(after).withColumn("withdrawn", F.lit(True))
        new.unionByName(gone).write.parquet(f"{out_dir}/changes/{attempt}")

    stream = read_stream(spark, dataset_dir, "cultivation_records", files_per_trigger)
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    if not exists(spark, cells_dir):
        return spark.createDataFrame([], _SESSIONS)
    return sessions_of(stored(spark), gap)
