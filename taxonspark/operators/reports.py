"""Summaries of specimens, cultivation and environment readings.

All are grouped aggregates with map-side partial aggregation. Distinct counts
per group use Spark's expand-based plan; the estimates use HyperLogLog++ and
quantile sketches, whose memory per group is fixed however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from taxonspark.functions.dates import readable_date, utc_day
from taxonspark.functions.text import is_blank
from taxonspark.operators.hierarchy import species_family
from taxonspark.operators.integrity import is_valid_stage


def specimen_summary(specimens: DataFrame) -> DataFrame:
    """Per (species, location): specimens, distinct collectors, first and last readable date."""
    return (
        specimens.where(F.col("species_id").isNotNull())
        .withColumn("_date", readable_date("collection_date"))
        .groupBy("species_id", "location")
        .agg(
            F.count_distinct("id").alias("specimens"),
            F.count_distinct("collector").alias("collectors"),
            F.min("_date").alias("first_date"),
            F.max("_date").alias("last_date"),
        )
    )


def collector_activity(specimens: DataFrame) -> DataFrame:
    return (
        specimens.where(F.col("collector").isNotNull())
        .withColumn("_date", readable_date("collection_date"))
        .groupBy("collector")
        .agg(
            F.count_distinct("id").alias("specimens"),
            F.count_distinct("species_id").alias("species"),
            F.count_distinct("location").alias("locations"),
            F.min("_date").alias("first_date"),
            F.max("_date").alias("last_date"),
        )
    )


def cultivator_activity(records: DataFrame) -> DataFrame:
    return (
        records.where(F.col("cultivator").isNotNull())
        .groupBy("cultivator")
        .agg(
            F.count_distinct("id").alias("records"),
            F.count_distinct("species_id").alias("species"),
            F.min("recorded_at").alias("first_at"),
            F.max("recorded_at").alias("last_at"),
            F.count_distinct(utc_day("recorded_at")).alias("active_days"),
        )
    )


def daily_environment_summary(environments: DataFrame) -> DataFrame:
    return (
        environments.groupBy(utc_day("recorded_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(F.col("temperature_celsius").cast("double")).alias("temp_mean"),
            F.avg(F.col("humidity_percent").cast("double")).alias("humidity_mean"),
            F.avg(F.col("ph_level").cast("double")).alias("ph_mean"),
            F.avg(F.col("light_hours").cast("double")).alias("light_mean"),
            F.avg(F.col("co2_ppm").cast("double")).alias("co2_mean"),
        )
    )


def specimens_per_decade(
    specimens: DataFrame, species: DataFrame, genera: DataFrame, families: DataFrame
) -> DataFrame:
    """Distinct specimens per family and collection decade; unreadable dates give decade null."""
    s = specimens.select(
        F.col("id"),
        F.col("species_id"),
        (F.floor(F.year(readable_date("collection_date")) / 10) * 10).cast("int").alias("decade"),
    ).where(F.col("species_id").isNotNull())
    return (
        s.join(species_family(species, genera, families), "species_id", "inner")
        .groupBy("family_id", "decade")
        .agg(F.count_distinct("id").alias("specimens"))
    )


def approx_collectors_per_family(
    specimens: DataFrame, species: DataFrame, genera: DataFrame, families: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct collectors per family (1% standard error by default)."""
    s = specimens.select("species_id", "collector").where(F.col("species_id").isNotNull())
    return (
        s.join(species_family(species, genera, families), "species_id", "inner")
        .groupBy("family_id")
        .agg(F.approx_count_distinct("collector", rsd).cast("double").alias("collectors_estimate"))
    )


def _stage_readings(records: DataFrame, environments: DataFrame) -> DataFrame:
    env = environments.withColumnRenamed("id", "environment_id").drop("recorded_at")
    return records.where(is_valid_stage()).select("species_id", "growth_stage", "environment_id").join(
        env, "environment_id", "inner"
    )


def approx_reading_quantiles(records: DataFrame, environments: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile of temperature and humidity per valid stage."""
    pairs = _stage_readings(records, environments)
    t = F.percentile_approx(F.col("temperature_celsius").cast("double"), [0.5, 0.9], accuracy)
    h = F.percentile_approx(F.col("humidity_percent").cast("double"), [0.5, 0.9], accuracy)
    return (
        pairs.groupBy("growth_stage")
        .agg(t.alias("_t"), h.alias("_h"))
        .select(
            "growth_stage",
            F.col("_t")[0].alias("temp_p50"),
            F.col("_t")[1].alias("temp_p90"),
            F.col("_h")[0].alias("humidity_p50"),
            F.col("_h")[1].alias("humidity_p90"),
        )
    )


READINGS = (
    ("temperature_celsius", "temp"),
    ("humidity_percent", "humidity"),
    ("ph_level", "ph"),
    ("light_hours", "light"),
    ("co2_ppm", "co2"),
)


def environment_by_stage(records: DataFrame, environments: DataFrame) -> DataFrame:
    """Count, min, mean and max of each reading per (species, valid stage)."""
    pairs = _stage_readings(records.where(F.col("species_id").isNotNull()), environments)
    aggs = [F.count(F.lit(1)).alias("pairs")]
    for column, short in READINGS:
        v = F.col(column).cast("double")
        aggs += [F.min(v).alias(f"{short}_min"), F.avg(v).alias(f"{short}_mean"), F.max(v).alias(f"{short}_max")]
    return pairs.groupBy("species_id", "growth_stage").agg(*aggs)


def top_species_by_records(records: DataFrame, species: DataFrame, k: int = 20) -> DataFrame:
    """The k species with most records (ties by id); ``known`` when the species table has the id.

    Counting is a partial aggregate and the top k is a bounded per-partition
    heap (TakeOrderedAndProject), so only k rows ever meet in one place.
    """
    top = (
        records.where(F.col("species_id").isNotNull())
        .groupBy("species_id")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc("species_id"))
        .limit(k)
    )
    known_ids = species.select(F.col("id").alias("species_id")).join(top.select("species_id"), "species_id", "left_semi")
    ranked = top.join(known_ids.distinct().withColumn("known", F.lit(True)), "species_id", "left")
    w = Window.orderBy(F.desc("records"), F.asc("species_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "species_id",
        "records",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


# Binomial nomenclature starts with Linnaeus' Species Plantarum (1753); earlier
# publication years cannot be valid for a species name.
FIRST_VALID_YEAR = 1753

def nomenclature_audit(families: DataFrame, genera: DataFrame, species: DataFrame) -> DataFrame:
    """Naming findings per (rank, id): empty_name, empty_authority, repeated_name, early_year.

    Nothing is rejected; the job only reports. A repeated name is one shared by
    rows of different ids under the same parent (all families share one
    parent). Repeats are found with a grouped distinct count per (parent, name)
    and a semi join back, so a parent holding many children is one group per
    name, never one task holding all its children.
    """
    ranks = (
        ("family", families.select("id", F.lit("").alias("_parent"), F.col("name").alias("_name"), "authority",
                                   F.lit(None).cast("int").alias("_year"))),
        ("genus", genera.select("id", F.col("family_id").alias("_parent"), F.col("name").alias("_name"), "authority",
                                F.lit(None).cast("int").alias("_year"))),
        ("species", species.select("id", F.col("genus_id").alias("_parent"), F.col("specific_epithet").alias("_name"),
                                   "authority", F.col("publication_year").alias("_year"))),
    )
    parts = []
    for rank, rows in ranks:
        findings = F.array_compact(
            F.array(
                F.when(is_blank("_name"), F.lit("empty_name")),
                F.when(is_blank("authority"), F.lit("empty_authority")),
                F.when(F.col("_year") < FIRST_VALID_YEAR, F.lit("early_year")),
            )
        )
        parts.append(rows.select(F.lit(rank).alias("rank"), "id", F.explode(findings).alias("finding")))
        named = rows.where(F.col("_parent").isNotNull() & F.col("_name").isNotNull() & F.col("id").isNotNull())
        shared = (
            named.groupBy("_parent", "_name")
            .agg(F.count_distinct("id").alias("_ids"))
            .where(F.col("_ids") > 1)
            .drop("_ids")
        )
        parts.append(
            named.join(shared, ["_parent", "_name"], "left_semi").select(
                F.lit(rank).alias("rank"), "id", F.lit("repeated_name").alias("finding")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# Range a reading can physically take in a cultivation environment, bounds
# inclusive (None: unbounded): temperature in Celsius, relative humidity in
# percent, pH, hours of light per day, CO2 in ppm.
READING_RANGES = (
    ("temperature_celsius", -50.0, 60.0),
    ("humidity_percent", 0.0, 100.0),
    ("ph_level", 0.0, 14.0),
    ("light_hours", 0.0, 24.0),
    ("co2_ppm", 0.0, None),
)


def sensor_faults(environments: DataFrame) -> DataFrame:
    """One row per reading row and reading outside its physical range: (id, recorded_at, column, value).

    Null readings are missing, not faulty. A row-local check: one scan, no shuffle.
    """
    checks = []
    for column, low, high in READING_RANGES:
        v = F.col(column).cast("double")
        outside = F.lit(False)
        if low is not None:
            outside = outside | (v < low)
        if high is not None:
            outside = outside | (v > high)
        if column != "co2_ppm":
            outside = outside | F.isnan(v)
        checks.append(F.when(v.isNotNull() & outside, F.struct(F.lit(column).alias("column"), v.alias("value"))))
    return environments.select("id", "recorded_at", F.explode(F.array_compact(F.array(*checks))).alias("f")).select(
        "id", "recorded_at", "f.column", "f.value"
    )


def status_history(assessments: DataFrame, rows_per_range: int | None = None) -> DataFrame:
    """Each change of conservation status per species, in (assessed_at, seq) order.

    The first assessment of a species is a change from nothing (``is_first``);
    later ones are reported when their status differs from the one before,
    nulls compared as values. The per-species order is a range-split scan, so
    a species assessed very often is spread over tasks.
    """
    from taxonspark.operators.scan import DEFAULT_ROWS_PER_RANGE, plan_ranges, previous_row

    rows = assessments.where(F.col("species_id").isNotNull()).select("species_id", "seq", "assessed_at", "status")
    pos = F.unix_micros("assessed_at")
    ranges = plan_ranges(rows, pos, rows_per_range or DEFAULT_ROWS_PER_RANGE)
    with_prev = previous_row(rows, ["species_id"], pos, [F.col("assessed_at"), F.col("seq")], ["status"], ranges)
    return with_prev.where(
        F.col("_prev").isNull() | ~F.col("_prev.status").eqNullSafe(F.col("status"))
    ).select(
        "species_id",
        "seq",
        "assessed_at",
        F.col("_prev.status").alias("from_status"),
        F.col("status").alias("to_status"),
        F.col("_prev").isNull().alias("is_first"),
    )
