"""Changes over the years: onset of growth stages, extinction risk of families, and late arrivals.

Each report first shrinks its table to one row per key and year (or per stored row's first arrival),
so the later joins and windows see a few dozen rows per species at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxonspark.functions.dates import utc_day
from taxonspark.operators.hierarchy import species_family
from taxonspark.operators.integrity import is_valid_stage

#: Red List Index weight of each conservation status, by code or English name.
STATUS_WEIGHTS = {
    ("LC", "LEAST CONCERN"): 0,
    ("NT", "NEAR THREATENED"): 1,
    ("VU", "VULNERABLE"): 2,
    ("EN", "ENDANGERED"): 3,
    ("CR", "CRITICALLY ENDANGERED"): 4,
    ("EW", "EXTINCT IN THE WILD", "EX", "EXTINCT"): 5,
}


def phenology_shift(records: DataFrame) -> DataFrame:
    """Per species and valid stage: how far its onset moves per year (least squares), in days.

    The onset is the day of the year of the stage's first record in a UTC year. The slope comes from
    whole-number sums, so it doesn't depend on the order of rows; it is null when only one year is known.
    """
    day = utc_day("recorded_at")
    onsets = (
        records.where(F.col("species_id").isNotNull() & is_valid_stage())
        .groupBy("species_id", "growth_stage", F.year(day).alias("year"))
        .agg(F.min(F.dayofyear(day)).alias("onset"))
        .where(F.col("year").isNotNull())
    )
    x, y, n = F.col("year").cast("long"), F.col("onset").cast("long"), F.col("years_seen")
    sums = onsets.groupBy("species_id", "growth_stage").agg(
        F.count("*").alias("years_seen"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum(x).alias("_x"),
        F.sum(y).alias("_y"),
        F.sum(x * y).alias("_xy"),
        F.sum(x * x).alias("_xx"),
    )
    slope = (n * F.col("_xy") - F.col("_x") * F.col("_y")) / (n * F.col("_xx") - F.col("_x") * F.col("_x"))
    return sums.select(
        "species_id",
        "growth_stage",
        "years_seen",
        "first_year",
        "last_year",
        (F.col("_y") / n).alias("mean_onset"),
        F.when(n > 1, F.round(slope, 6)).alias("shift"),
    )


def status_weight(status: Column | str) -> Column:
    """The Red List Index weight of a status, trimmed and ignoring case; null if it has none."""
    text = F.upper(F.trim(status))
    return F.coalesce(*[F.when(text.isin(*names), F.lit(weight)) for names, weight in STATUS_WEIGHTS.items()])


def red_list_index(assessments: DataFrame, species: DataFrame, genera: DataFrame, families: DataFrame) -> DataFrame:
    """Red List Index of each family at the end of each UTC year: 1 is no risk, 0 is all extinct.

    A species has the status of its newest assessment so far, and counts if that status has a weight.
    Each year's changes are summed per family and added up over the years, so a species' status is
    never repeated for the years in between.
    """
    dated = assessments.withColumn("year", F.year(utc_day("assessed_at")))
    newest = dated.groupBy("species_id", "year").agg(
        F.max(F.struct("assessed_at", "seq", status_weight("status").alias("weight"))).alias("_newest")
    )
    weight = F.col("_newest.weight")
    before = F.lag(weight).over(Window.partitionBy("species_id").orderBy("year"))
    changes = newest.select(
        "species_id",
        "year",
        (weight.isNotNull().cast("long") - before.isNotNull().cast("long")).alias("species"),
        (F.coalesce(weight, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("weight"),
    )
    per_year = (
        changes.where("species <> 0 or weight <> 0")
        .join(species_family(species, genera, families), "species_id")
        .groupBy("family_id", "year")
        .agg(F.sum("species").alias("species"), F.sum("weight").alias("weight"))
    )
    by_year = Window.partitionBy("family_id").orderBy("year")
    last_year = dated.select(F.max("year")).scalar()
    until = F.coalesce(F.lead("year").over(by_year) - 1, last_year)
    totals = per_year.select(
        "family_id",
        F.sequence("year", until).alias("years"),
        F.sum("species").over(by_year).alias("species"),
        F.sum("weight").over(by_year).alias("weight"),
    )
    rli = 1 - F.col("weight") / (5 * F.col("species"))
    return totals.where("species > 0").select("family_id", F.explode("years").alias("year"), "species", rli.alias("rli"))


def backfilled(arrivals: DataFrame, tables: dict[str, DataFrame], delay: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per table and UTC day: stored rows that first arrived more than ``delay`` after they were recorded.

    Rows without a logged arrival are left out, and so are arrivals of rows that aren't stored.
    """
    first = arrivals.groupBy("table_name", "row_id").agg(F.min("received_at").alias("_arrived"))
    late = F.unix_micros("_arrived") - F.unix_micros("recorded_at") > delay // dt.timedelta(microseconds=1)
    parts = [
        rows.select("id", "recorded_at")
        .join(first.where(F.col("table_name") == name), F.col("id") == F.col("row_id"))
        .where(late)
        .groupBy("table_name", utc_day("recorded_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.min("_arrived").alias("first_received_at"),
            F.max("_arrived").alias("last_received_at"),
        )
        for name, rows in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out
