"""How long plants stay in each growth stage, those still in it included.

The spans of a stage shrink to one row per length in days before anything is put in order, so curves have a few
thousand rows at most, however many records there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxonspark.functions.dates import utc_day
from taxonspark.operators.cultivation import stage_timeline
from taxonspark.operators.integrity import is_valid_stage

_DAY = 86_400_000_000
#: Shares this close count as equal.
_CLOSE = 1e-9


def _days(start: str, end: str) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / _DAY).cast("int")


def span_lengths(records: DataFrame) -> DataFrame:
    """``species_id, growth_stage, started_at, days, closed`` of every stage span.

    A species' last span is open: it has lasted at least until the species' last record.
    """
    timeline = stage_timeline(records)
    last = records.where(F.col("species_id").isNotNull() & is_valid_stage()).groupBy("species_id").agg(F.max("recorded_at").alias("ended_at"))
    closed = timeline.where(F.col("ended_at").isNotNull())
    still = timeline.where(F.col("ended_at").isNull()).drop("ended_at").join(last, "species_id")

    def measured(spans: DataFrame, closed: bool) -> DataFrame:
        return spans.select("species_id", "growth_stage", "started_at", _days("started_at", "ended_at").alias("days"), F.lit(closed).alias("closed"))

    return measured(closed, True).unionByName(measured(still, False))


def staying_curve(lengths: DataFrame) -> DataFrame:
    """Per stage and number of days after which spans ended, the estimated share of spans that last longer.

    This is the Kaplan-Meier estimate: open spans count as long as they are known to last. Spans of at least so
    many days are ``at_risk``, and ``ended`` of them closed on that day.
    """
    per_length = lengths.groupBy("growth_stage", "days").agg(F.count_if("closed").alias("ended"), F.count("*").alias("_spans"))
    longest_first = Window.partitionBy("growth_stage").orderBy(F.desc("days"))
    listed = per_length.withColumn("at_risk", F.sum("_spans").over(longest_first)).where("ended > 0")
    stay = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("growth_stage").orderBy("days"))
    return listed.select("growth_stage", "days", "at_risk", "ended", stay.alias("staying"))


def stage_forecast(lengths: DataFrame) -> DataFrame:
    """When each species will probably leave its present stage: ``species_id, growth_stage, started_at, days_so_far, expected_on``.

    That is the first day by which half of the spans that got as far as this one had ended; null if too few ended yet.
    """
    curve = staying_curve(lengths).groupBy("growth_stage").agg(F.sort_array(F.collect_list(F.struct("days", "staying"))).alias("curve"))
    present = lengths.where("not closed").withColumnRenamed("days", "days_so_far")
    # Species share few pairs of stage and age, so each is looked up once.
    ages = present.select("growth_stage", "days_so_far").distinct().join(curve, "growth_stage")
    age = F.col("days_so_far")
    so_far = F.coalesce(F.try_element_at(F.filter("curve", lambda p: p["days"] < age), F.lit(-1))["staying"], F.lit(1.0))

    def first_day(share: Column) -> Column:
        return F.get(F.filter("curve", lambda p: (p["days"] >= age) & (p["staying"] <= share / 2 + _CLOSE)), F.lit(0))["days"]

    # Through an array, the share is found once a row and not once for each day of the curve.
    left = F.get(F.transform(F.array(so_far), first_day), F.lit(0))
    known = ages.select("growth_stage", "days_so_far", left.alias("_days"))
    return present.join(known, ["growth_stage", "days_so_far"], "left").select(
        "species_id", "growth_stage", "started_at", "days_so_far", F.date_add(utc_day("started_at"), F.col("_days")).alias("expected_on")
    )
