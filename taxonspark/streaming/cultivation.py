"""Structured Streaming jobs over cultivation records and environment readings.

Every job reads its table as a file stream with the declared schema and keeps
its state in Spark's state store under a checkpoint folder, so a stopped job
restarts where it left off. Late rows are never dropped: no watermark is set,
because a reading or record counts however late it arrives; the state is one
row per result key (species, day and stage, hour, or distinct record).

Results are written with ``foreachBatch`` as versioned updates: micro-batch N
writes the keys it changed to ``updates/batch_id=N/attempt=<id>``, a new folder
for every attempt, so nothing is ever replaced. The current result is the latest
version of each key; a batch replayed after a failure carries the same rows as
its earlier attempt, so it is counted once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from taxonspark.functions.dates import utc_day
from taxonspark.functions.ids import canonical_id
from taxonspark.operators.integrity import is_valid_stage
from taxonspark.schemas import SCHEMAS, CULTIVATION_RECORDS
from taxonspark.session import materialize, remove_own_outputs


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def read_stream(spark: SparkSession, dataset_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream with its declared schema (a folder, or one file in the dataset folder)."""
    path = f"{dataset_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jpath, fs = _hadoop_path(spark, path)
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(dataset_dir)
    return reader.parquet(path)


def write_versions(updates: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an update-mode stream, writing each micro-batch's changed keys as one version folder.

    Each attempt at a micro-batch gets its own folder under the batch id the
    checkpoint assigned; a replay adds an identical version, never a second count.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out_dir}/updates/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest_compaction(spark: SparkSession, out_dir: str) -> int | None:
    """The highest micro-batch folded into a finished compaction, if any."""
    jpath, fs = _hadoop_path(spark, f"{out_dir}/compacted")
    if not fs.exists(jpath):
        return None
    done = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_DONE")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def current_versions(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Latest version of every key written by :func:`write_versions`.

    The result is also kept as ``compacted/upto=<last batch>`` (a new folder,
    marked done last), so the next read starts from it and scans only the
    micro-batches written since, however long the stream has run.
    """
    path = f"{out_dir}/updates"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    upto = _latest_compaction(spark, out_dir)
    versions = spark.read.parquet(path).drop("attempt")
    if upto is not None:
        base = spark.read.parquet(f"{out_dir}/compacted/upto={upto}")
        versions = versions.where(F.col("batch_id") > upto).unionByName(
            base.withColumn("batch_id", F.lit(upto).cast(versions.schema["batch_id"].dataType))
        )
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    current = latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    top = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if top is None or (upto is not None and top <= upto):
        return current
    target = f"{out_dir}/compacted/upto={top}"
    if not exists(spark, f"{target}/_DONE"):
        if exists(spark, target):
            # An earlier run stopped before marking its compaction done.
            target = f"{out_dir}/compacted/upto={top}-{uuid.uuid4().hex}"
            current.write.parquet(target)
            return spark.read.parquet(target)
        current.write.parquet(target)
        spark.createDataFrame([(top,)], "upto long").write.json(f"{target}/_DONE")
    return spark.read.parquet(target)


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    from taxonspark.plans.common import output_dir

    return output_dir(spark, job, out_dir)


def _run(spark: SparkSession, updates: DataFrame, out_dir: str) -> None:
    query = write_versions(updates, out_dir, f"{out_dir}/checkpoint")
    query.awaitTermination()


def latest_stage_updates(records: DataFrame) -> DataFrame:
    """Streaming per-species latest record: greatest (recorded_at, id, notes, stage), nulls lowest."""
    return (
        records.where(F.col("species_id").isNotNull())
        .groupBy("species_id")
        .agg(
            F.max_by(
                F.struct("id", "growth_stage", "notes", "recorded_at"),
                F.struct("recorded_at", "id", "notes", "growth_stage"),
            ).alias("r")
        )
        .select(
            "species_id",
            F.col("r.id").alias("record_id"),
            F.col("r.growth_stage").alias("growth_stage"),
            F.col("r.notes").alias("notes"),
            F.col("r.recorded_at").alias("recorded_at"),
        )
    )


def stream_latest_stage(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep each species' current stage and notes as records stream in; returns the current table."""
    out_dir = _out(spark, "stream_latest_stage", out_dir)
    _run(spark, latest_stage_updates(read_stream(spark, dataset_dir, "cultivation_records")), out_dir)
    return current_versions(
        spark,
        out_dir,
        ["species_id"],
        "species_id string, record_id string, growth_stage string, notes string, recorded_at timestamp",
    )


def daily_stage_updates(records: DataFrame) -> DataFrame:
    """Streaming record counts per (UTC day, valid stage, species); species null is its own key."""
    return (
        records.where(is_valid_stage())
        .groupBy(utc_day("recorded_at").alias("day"), "growth_stage", "species_id")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def stream_daily_stage_counts(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records and distinct species per UTC day and stage, revised as late rows arrive."""
    out_dir = _out(spark, "stream_daily_stage_counts", out_dir)
    _run(spark, daily_stage_updates(read_stream(spark, dataset_dir, "cultivation_records")), out_dir)
    per_species = current_versions(
        spark, out_dir, ["day", "growth_stage", "species_id"], "day date, growth_stage string, species_id string, records long"
    )
    return per_species.groupBy("day", "growth_stage").agg(
        F.sum("records").cast("long").alias("records"), F.count("species_id").alias("species")
    )


def hourly_environment_updates(environments: DataFrame) -> DataFrame:
    """Streaming tumbling-hour windows of readings: count and means of temperature, humidity, CO2."""
    return (
        environments.groupBy(F.window("recorded_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(F.col("temperature_celsius").cast("double")).alias("temp_mean"),
            F.avg(F.col("humidity_percent").cast("double")).alias("humidity_mean"),
            F.avg(F.col("co2_ppm").cast("double")).alias("co2_mean"),
        )
        .select(F.col("w.start").alias("window_start"), "readings", "temp_mean", "humidity_mean", "co2_mean")
    )


def stream_hourly_environment(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings per tumbling UTC hour with mean temperature, humidity and CO2, late rows included."""
    out_dir = _out(spark, "stream_hourly_environment", out_dir)
    _run(spark, hourly_environment_updates(read_stream(spark, dataset_dir, "environments")), out_dir)
    return current_versions(
        spark,
        out_dir,
        ["window_start"],
        "window_start timestamp, readings long, temp_mean double, humidity_mean double, co2_mean double",
    )


RECORD_COLUMNS = [f.name for f in CULTIVATION_RECORDS.fields]


def row_hash(columns: list[str]) -> Column:
    """A 96-bit key of a whole row (xxHash64 and Murmur3) that tells null, an empty list and a list of nulls apart.

    Two independent hashes keep the chance that two distinct rows share a key
    negligible even at billions of rows.
    """
    times = {f.name for f in CULTIVATION_RECORDS.fields if f.dataType.typeName() == "timestamp"}
    row = F.struct(*[F.unix_micros(c).alias(c) if c in times else F.col(c) for c in columns])
    text = F.to_json(row, {"ignoreNullFields": "false"})
    return F.concat_ws(":", F.xxhash64(text).cast("string"), F.hash(text).cast("string"))


# Folders over which the keys of seen rows are spread by their id, so a micro-batch reads back only those it touches.
SEEN_BUCKETS = 64


def latest_statuses(status: DataFrame) -> DataFrame:
    """Each row with its outcome in the last micro-batch that decided it.

    Few rows have several versions. Those are told apart by their keys, so that no other row is shuffled for it.
    """
    version_of = F.struct("batch_id", "attempt")
    revised = status.groupBy("_h").agg(F.max(version_of).alias("_last"), F.count("*").alias("_n")).where("_n > 1")
    revised = materialize(revised.select("_h", "_last"), "revised")
    current = status.join(revised, "_h", "left").where(F.col("_last").isNull() | (F.col("_last") == version_of))
    return current.drop("_last", "batch_id", "attempt")


def _seen_keys(rows: DataFrame) -> DataFrame:
    """What is kept of a decided row to know it again: its hash, and its canonical id with the folder for that id."""
    keys = rows.select("_h", canonical_id("id").alias("_cid"))
    return keys.withColumn("bucket", F.pmod(F.xxhash64("_cid"), F.lit(SEEN_BUCKETS)).cast("int"))


def last_decided_batch(status: DataFrame, status_dir: str) -> int | None:
    """The last micro-batch that decided any row, found by folder names, without a scan of all statuses."""
    jpath, fs = _hadoop_path(status.sparkSession, status_dir)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)]
    batches = sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")), reverse=True)
    return next((b for b in batches if not status.where(F.col("batch_id") == b).isEmpty()), None)


def stream_insert_cultivation(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate records as they stream in; append accepted ones and withdraw them on conflict.

    Each micro-batch decides the outcome of its new distinct rows and again that
    of every earlier row sharing a canonical id with them, so a row accepted
    earlier turns into duplicate_id once a conflicting version arrives. The rows
    are kept with their ``status``, and ``seen`` holds only their keys. The
    statuses are versioned like the other streams, and the accepted table is
    the rows whose latest status is inserted, written with the quarantined
    rows as a snapshot under ``snapshots/version=<last micro-batch>/attempt=<id>``. Returns
    (outcome, rows).
    """
    out_dir = _out(spark, "stream_insert_cultivation", out_dir)
    from taxonspark.plans.writes import classify_records

    seen_dir = f"{out_dir}/seen"
    status_dir = f"{out_dir}/status"

    seen_schema = "_h string, _cid string, batch_id long, attempt string, bucket int"
    status_schema = StructType(list(CULTIVATION_RECORDS.fields)).add("outcome", "string").add("_h", "string")
    status_schema = status_schema.add("batch_id", "long").add("attempt", "string")

    def with_related(rows: DataFrame, batch_id: int, made: list[str]) -> DataFrame:
        """The rows not seen in earlier micro-batches, and the earlier rows that share a canonical id with them."""
        session = rows.sparkSession
        arrived = materialize(_seen_keys(rows).distinct(), "arrived", made)
        buckets = [r[0] for r in arrived.select("bucket").distinct().collect()]
        # Earlier batches may hold repeated attempts; their rows are the same.
        seen = session.read.schema(seen_schema).parquet(seen_dir).where((F.col("batch_id") < batch_id) & F.col("bucket").isin(buckets))
        new = materialize(arrived.join(seen.select("_h"), "_h", "left_anti"), "new", made)
        touched = new.select("_cid").where(F.col("_cid").isNotNull()).distinct()
        earlier = materialize(seen.join(touched, "_cid", "left_semi").select("_h", "batch_id").distinct(), "earlier", made)
        rows = rows.join(new.select("_h"), "_h", "left_semi")
        batches = [r[0] for r in earlier.select("batch_id").distinct().collect()]
        if not batches:
            return rows
        status = session.read.schema(status_schema).parquet(status_dir).where(F.col("batch_id").isin(batches))
        return rows.unionByName(status.join(earlier, "_h", "left_semi").select(*rows.columns))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        made: list[str] = []
        rows = batch.select(*RECORD_COLUMNS).withColumn("_h", row_hash(RECORD_COLUMNS))
        if exists(session, seen_dir):
            rows = with_related(rows, batch_id, made)
        part = f"batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        decided = classify_records(rows, None)
        decided.write.parquet(f"{status_dir}/{part}")
        written = session.read.schema(decided.schema).parquet(f"{status_dir}/{part}")
        # Gathered by bucket first, so a micro-batch leaves one file in each and not one per task.
        _seen_keys(written).repartition("bucket").write.partitionBy("bucket").parquet(f"{seen_dir}/{part}")
        remove_own_outputs(session, made)

    stream = read_stream(spark, dataset_dir, "cultivation_records")
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    nothing = spark.createDataFrame([], "outcome string, rows long")
    if not exists(spark, status_dir):
        return nothing
    status = spark.read.schema(status_schema).parquet(status_dir)
    version = last_decided_batch(status, status_dir)
    if version is None:
        return nothing
    # The accepted and quarantined rows are written as a snapshot per last micro-batch. A snapshot
    # without its mark was cut short; the next run writes another beside it.
    snapshot = f"{out_dir}/snapshots/version={version}"
    pattern, fs = _hadoop_path(spark, f"{snapshot}/attempt=*/_DONE/_SUCCESS")
    finished = fs.globStatus(pattern)
    if finished:
        attempt = finished[0].getPath().getParent().getParent().toString()
    else:
        current = latest_statuses(status)
        attempt = f"{snapshot}/attempt={uuid.uuid4().hex}"
        accepted = current.where(F.col("outcome") == "inserted").drop("_h", "outcome")
        accepted = accepted.withColumns({c: canonical_id(c) for c in ("id", "species_id", "environment_id")})
        accepted.write.parquet(f"{attempt}/cultivation_records.parquet")
        current.where(F.col("outcome") != "inserted").write.parquet(f"{attempt}/quarantine")
        spark.createDataFrame([(version,)], "version long").write.json(f"{attempt}/_DONE")
    # The snapshot holds every row once, so its rows are counted without another look at their versions.
    accepted = spark.read.schema(CULTIVATION_RECORDS).parquet(f"{attempt}/cultivation_records.parquet")
    rejected = spark.read.schema("outcome string").parquet(f"{attempt}/quarantine")
    outcomes = accepted.select(F.lit("inserted").alias("outcome")).unionByName(rejected)
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
