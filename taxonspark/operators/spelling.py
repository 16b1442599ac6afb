"""Closest stored names within two edits, found by equal keys instead of comparing all pairs.

Two names within two edits become equal when at most two characters are left out of each, so short
names meet on every text that leaves out up to two of their characters. Long ones would have too many of those;
two edits leave one third of a long name as it is, so they meet on thirds, shifted by two places at
most. All names that meet are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2

#: Stored names of up to so many characters meet on shortened texts, longer ones on thirds.
SHORT_NAME = 24


def _without_one(text: Column) -> Column:
    """The text without its first character, without its second, and so on."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _shortened(name: Column) -> Column:
    one = F.array_distinct(_without_one(name))
    texts = F.flatten(F.array(F.array(name), one, F.flatten(F.transform(one, _without_one))))
    return F.array_distinct(F.transform(texts, lambda t: F.xxhash64(t)))


def _thirds(name: Column, length: Column, shifts: Column) -> Column:
    """Keys of the places in ``name`` where the thirds of a stored name of ``length`` characters can be."""

    size = F.floor(length / 3).cast("int")

    def third(part: int) -> Column:
        def key(shift: Column) -> Column:
            start = size * part + 1 + shift
            return F.when(start > 0, F.xxhash64(length, F.lit(part), F.substring(name, start, size)))

        return F.transform(shifts, key)

    return F.flatten(F.array(*map(third, range(3))))


def _stored_keys(name: Column) -> Column:
    long = _thirds(name, F.length(name), F.array(F.lit(0)))
    return F.when(F.length(name) <= SHORT_NAME, _shortened(name)).otherwise(long)


def _sought_keys(name: Column) -> Column:
    none = F.array().cast("array<bigint>")
    near = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    lengths = F.filter(F.transform(near, lambda d: F.length(name) + d), lambda n: n > SHORT_NAME)
    long = F.flatten(F.transform(lengths, lambda n: _thirds(name, n, near)))
    short = F.when(F.length(name) <= SHORT_NAME + MAX_EDITS, _shortened(name)).otherwise(none)
    return F.array_distinct(F.array_compact(F.concat(short, long)))


def closest_names(changes: DataFrame, families: DataFrame, genera: DataFrame, species: DataFrame) -> DataFrame:
    """For each named insert, the stored name of its rank with the fewest edits, at most two: (seq, closest_name, distance).

    Species are compared within their genus. Ties go to the first name in code-point order; both
    columns are null when no name is near. Distance 0 means that the name is stored already.
    """
    inserts = changes.where((F.col("op") == "insert") & F.col("name").isNotNull())
    genus = F.when(F.col("rank") == "species", F.col("parent_id")).otherwise("")
    sought = inserts.select("seq", "rank", genus.alias("genus"), F.col("name").alias("_name"))
    asked = sought.where(F.col("rank") == "species").select(F.col("genus").alias("genus_id")).distinct()
    stored = (
        families.select(F.lit("family").alias("rank"), F.lit("").alias("genus"), F.col("name").alias("closest_name"))
        .unionAll(genera.select(F.lit("genus"), F.lit(""), "name"))
        .unionAll(species.join(asked, "genus_id", "left_semi").select(F.lit("species"), "genus_id", "specific_epithet"))
        .where(F.col("closest_name").isNotNull())
        .distinct()
    )
    # One number tells rank, genus and text apart, so that sorting seldom compares texts.
    key = F.xxhash64("rank", "genus", "_key")
    left = sought.withColumn("_key", F.explode(_sought_keys(F.col("_name")))).withColumn("_key", key)
    right = stored.withColumn("_key", F.explode(_stored_keys(F.col("closest_name")))).withColumn("_key", key)
    distance = F.levenshtein("_name", "closest_name", MAX_EDITS)
    # Each name has dozens of keys, far more than the size of its table suggests: too many to copy to every task.
    best = (
        left.join(right.hint("merge"), ["_key", "rank", "genus"])
        .select("seq", distance.alias("distance"), "closest_name")
        .where("distance >= 0")
        .groupBy("seq")
        .agg(F.min(F.struct("distance", "closest_name")).alias("_best"))
    )
    return inserts.select("seq").join(best, "seq", "left").select("seq", "_best.closest_name", "_best.distance")
