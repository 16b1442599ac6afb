"""Days on which the level of environment readings changed lastingly."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxonspark.functions.dates import utc_day
from taxonspark.operators.scan import plan_ranges, running_sum
from taxonspark.session import materialize

READINGS = ("temperature_celsius", "humidity_percent", "ph_level", "light_hours", "co2_ppm")
MIN_DAYS = 7
#: Sums this close are ties.
_CLOSE = 1e-9


def medians(values: DataFrame, keys: list[str]) -> DataFrame:
    """The exact median of ``value`` per key; of an even number of values, the mean of the middle two.

    Values are counted and numbered in order over ranges, so no task holds all values of a key.
    """
    counts = materialize(values.groupBy(*keys, "value").agg(F.count("*").alias("_n")), "value-counts")
    pos = F.floor(F.col("value") * 1000)
    placed = running_sum(counts, keys, pos, [F.col("value")], "_n", plan_ranges(counts, pos), "_upto")
    placed = placed.join(counts.groupBy(*keys).agg(F.sum("_n").alias("_all")), keys)

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_upto") >= place) & (F.col("_upto") - F.col("_n") < place), F.col("value")))

    middle = (at(F.floor((F.col("_all") + 1) / 2)) + at(F.floor(F.col("_all") / 2) + 1)) / 2
    return placed.groupBy(*keys).agg(middle.alias("median"))


def best_cuts(n: np.ndarray, high: np.ndarray, min_days: int) -> list[int]:
    """Where to cut a series of days, each with ``n`` values of which ``high`` are high, into periods of one level.

    The cuts make the sum of high * low / all over the periods, plus a charge for each cut, least. Ties go to fewer
    cuts, then to earlier ones.
    """
    days = len(n)
    charge = 0.5 * math.log(n.sum())
    sums, highs = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(high))
    cost, cuts, following = np.zeros(days + 1), np.zeros(days + 1, int), np.full(days + 1, days)
    for start in range(days - min_days, -1, -1):
        ends = np.append(np.arange(start + min_days, days - min_days + 1), days)
        size, up = sums[ends] - sums[start], highs[ends] - highs[start]
        more = ends < days
        total = up * (size - up) / size + cost[ends] + charge * more
        number = cuts[ends] + more
        close = np.flatnonzero(total <= total.min() + _CLOSE)
        best = close[np.lexsort((ends[close], number[close]))[0]]
        cost[start], cuts[start], following[start] = total[best], number[best], ends[best]
    found, at = [], following[0]
    while at < days:
        found.append(int(at))
        at = following[at]
    return found


def environment_shifts(environments: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """``reading, day, level_before, level_after``: lasting changes of each reading's median.

    Every reading stands alone with all its values. Days are summed up first, so the search sees one row per day.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("reading"), F.col(c).cast("double").alias("value")) for c in READINGS])
    values = environments.select(utc_day("recorded_at").alias("day"), F.inline(pairs)).where(F.col("value").isNotNull())
    middle = F.broadcast(medians(values, ["reading"]))  # one row per reading
    daily = values.join(middle, "reading").groupBy("reading", "day").agg(F.count("*").alias("n"), F.count_if(F.col("value") > F.col("median")).alias("high"))

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        cuts = best_cuts(days["n"].to_numpy(), days["high"].to_numpy(), min_days) if len(days) >= 2 * min_days else []
        days["period"] = np.searchsorted(cuts, np.arange(len(days)), "right")
        return days[["reading", "day", "period"]] if cuts else days.iloc[:0].reindex(columns=["reading", "day", "period"])

    dealt = materialize(daily.groupBy("reading").applyInPandas(periods, "reading string, day date, period int"), "periods")
    levels = medians(values.join(dealt, ["reading", "day"]), ["reading", "period"])
    starts = dealt.groupBy("reading", "period").agg(F.min("day").alias("day")).join(levels, ["reading", "period"])
    before = F.lag("median").over(Window.partitionBy("reading").orderBy("period"))
    return starts.select("reading", "day", before.alias("level_before"), F.col("median").alias("level_after"), "period").where("period > 0").drop("period")
