"""Plant context, care advice and note search for context requests.

A request names a species (``plant_id``) and a free-text query. Its context
lines come from the species fields and the species' latest cultivation record;
care advice applies fixed keyword rules to those lines; the note search ranks
the species' cultivation notes by the share of query words they contain.

The keyword rules only ask whether a keyword occurs anywhere in the request's
text, so they are evaluated as ``bool_or`` aggregates per keyword instead of
gathering each request's text in one place. The note search ranks parts of a
request's notes before it ranks the best of them together, so one popular species
never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from taxonspark.functions.care import advice_from, care_advice, keywords
from taxonspark.functions.text import words
from taxonspark.operators.cultivation import latest_record

# Parts into which the notes of a request are dealt before they are ranked together.
RANK_PARTS = 64


def _lines(species_data: F.Column, history: F.Column) -> F.Column:
    """The context lines of one species row and its latest record, as an array."""
    return F.array_compact(
        F.array(
            F.when(species_data, F.concat(F.lit("Species: "), F.coalesce("specific_epithet", F.lit("")))),
            F.when(species_data, F.concat(F.lit("Authority: "), F.coalesce("authority", F.lit("")))),
            F.when(species_data, F.concat(F.lit("Genus: "), F.coalesce("genus_id", F.lit("")))),
            F.when(
                history & F.col("_stage").isNotNull(), F.concat(F.lit("Current stage: "), F.col("_stage"))
            ),
            F.when(history & F.col("_notes").isNotNull(), F.concat(F.lit("Notes: "), F.col("_notes"))),
        )
    )


def _species_with_latest(species: DataFrame, records: DataFrame) -> DataFrame:
    latest = latest_record(records).select(
        F.col("species_id").alias("id"), F.col("growth_stage").alias("_stage"), F.col("notes").alias("_notes")
    )
    rows = species.select("id", "genus_id", "specific_epithet", "authority").distinct()
    return rows.join(latest, "id", "left")


def plant_context(species: DataFrame, records: DataFrame) -> DataFrame:
    """Context lines per distinct species row: its fields, then its latest stage and notes."""
    rows = _species_with_latest(species, records)
    return rows.select(
        F.col("id").alias("species_id"), _lines(F.lit(True), F.lit(True)).alias("lines")
    )


def care_recommendations(records: DataFrame) -> DataFrame:
    """Advice for each distinct (record id, notes) with notes."""
    return (
        records.where(F.col("notes").isNotNull())
        .select(F.col("id").alias("record_id"), "notes")
        .distinct()
        .select("record_id", "notes", care_advice("notes").alias("advice"))
    )


def request_lines(requests: DataFrame, species: DataFrame, records: DataFrame) -> DataFrame:
    """(request_id, line) for the chosen context lines of every species row the request names."""
    plants = requests.select(F.col("plant_id").alias("species_id")).distinct()
    rows = _species_with_latest(species, records.join(plants, "species_id", "left_semi"))
    req = requests.select("request_id", "plant_id", "include_species_data", "include_cultivation_history")
    joined = req.join(rows, req["plant_id"] == rows["id"], "inner")
    return joined.select(
        "request_id",
        F.explode(_lines(F.col("include_species_data"), F.col("include_cultivation_history"))).alias(
            "line"
        ),
    )


def request_recommendations(requests: DataFrame, species: DataFrame, records: DataFrame) -> DataFrame:
    """Advice per request from the keyword rules over its context text (fallback when empty)."""
    lines = request_lines(requests, species, records)
    rule_words = keywords()
    flags = lines.groupBy("request_id").agg(
        *[F.bool_or(F.col("line").contains(w)).alias(f"_k{i}") for i, w in enumerate(rule_words)]
    )
    index = {w: i for i, w in enumerate(rule_words)}
    ids = requests.select("request_id").distinct()
    with_flags = ids.join(flags, "request_id", "left")
    return with_flags.select(
        "request_id",
        advice_from(lambda w: F.coalesce(F.col(f"_k{index[w]}"), F.lit(False))).alias("recommendations"),
    )


def _best_alike(docs: DataFrame) -> DataFrame:
    """Of notes that hold the same asked words, those that can be among the best of a request about their species.

    They have the same score for every request, so the first ones go first in each. One species may hold a tenth of all
    notes and be asked about most, so each part's notes are cut before all parts meet.
    """
    order = ["record_id", "notes"]
    for group in (["species_id", "_part", "_held"], ["species_id", "_held"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        docs = docs.withColumn("_place", place).where(F.col("_place") <= F.col("_most"))
    return docs.drop("_place", "_most")


def scored_notes(requests: DataFrame, records: DataFrame, best_only: bool = False) -> DataFrame:
    """Each request's notes that hold a word of its query, with their score, number of words and part.

    With ``best_only``, most notes that can't be among a request's best ``max_documents`` are left out before they meet it.
    One species may hold a tenth of all notes, so notes are dealt to parts, and the requests, which are few, are
    copied to each part.
    """
    req = requests.where((F.col("max_documents") > 0) & (F.col("max_tokens") > 0)).select(
        "request_id", F.col("plant_id").alias("species_id"), F.array_distinct(words("query")).alias("_query"), "max_documents", "max_tokens"
    )
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(RANK_PARTS - 1).cast("long")))
    asked = req.select("species_id", "max_documents", F.explode("_query").alias("_word")).groupBy("species_id")
    asked = asked.agg(F.collect_set("_word").alias("_asked"), F.max("max_documents").alias("_most")).withColumn("_part", parts)
    docs = (
        records.where(F.col("notes").isNotNull())
        .select("species_id", F.col("id").alias("record_id"), "notes")
        .withColumn("_part", F.pmod(F.xxhash64("record_id", "notes"), F.lit(RANK_PARTS)).cast("long"))
        .join(asked.select("species_id", "_part"), ["species_id", "_part"], "left_semi")
        .distinct()
        .withColumn("_found", words("notes"))
        .join(asked, ["species_id", "_part"])
        .withColumn("_held", F.array_sort(F.array_intersect("_found", "_asked")))
        .where(F.size("_held") > 0)
        .withColumn("_words", F.size("_found").cast("long"))
        .drop("_found", "_asked")
    )
    hits = F.size(F.array_intersect("_query", "_held"))
    docs = _best_alike(docs) if best_only else docs.drop("_most")
    return (
        docs.join(req.withColumn("_part", parts), ["species_id", "_part"])
        .withColumn("score", F.try_divide(hits, F.size("_query")).cast("double"))
        .where(F.col("score") > 0)
        .drop("_query", "_held", "species_id")
    )


def rank_notes(requests: DataFrame, records: DataFrame) -> DataFrame:
    """The notes that :func:`knowledge_search` finds, with their text: ``request_id, rank, record_id, score, notes``."""
    # Each part of a request's notes is cut to the best max_documents first,
    # so the last ranking sees a few times as many as are asked for.
    order = [F.desc("score"), F.asc("record_id"), F.asc("notes")]
    in_part = F.row_number().over(Window.partitionBy("request_id", "_part").orderBy(*order))
    best = scored_notes(requests, records, best_only=True).withColumn("_rank", in_part).where(F.col("_rank") <= F.col("max_documents"))
    w = Window.partitionBy("request_id").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = best.withColumn("rank", F.row_number().over(w)).withColumn("_tokens", F.sum("_words").over(running))
    kept = ranked.where((F.col("rank") <= F.col("max_documents")) & (F.col("_tokens") <= F.col("max_tokens")))
    return kept.select("request_id", F.col("rank").cast("int").alias("rank"), "record_id", "score", "notes")


def knowledge_search(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Rank each request's plant notes by the share of distinct query words they contain.

    Keeps rank r when r <= max_documents and the word counts of ranks 1..r sum
    to at most max_tokens. Ranking is by score descending, record id, notes.
    """
    return rank_notes(requests, records).drop("notes")


def index_documents(species: DataFrame, records: DataFrame) -> DataFrame:
    """One text document per distinct species row: its name and its number of records."""
    counts = (
        records.where(F.col("species_id").isNotNull())
        .groupBy("species_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumnRenamed("species_id", "id")
    )
    rows = species.select("id", "specific_epithet", "authority").distinct().join(counts, "id", "left")
    content = F.concat(
        F.lit("SPECIES: "),
        F.coalesce("specific_epithet", F.lit("")),
        F.lit(" ("),
        F.coalesce("authority", F.lit("")),
        F.lit(")\nRECORDS: "),
        F.coalesce("_n", F.lit(0)).cast("string"),
    )
    return rows.select(F.col("id").alias("doc_id"), content.alias("content"))


DOCUMENT_TYPE = (
    "array<struct<id:string,title:string,source:string,relevance_score:double,content_snippet:string>>"
)


def care_report(requests: DataFrame, species: DataFrame, records: DataFrame) -> DataFrame:
    """A response per request: context text, advice, ranked documents and a confidence score.

    ``context`` is ``Context for {epithet} ({query})``; recommendations come
    from the keyword rules over the chosen context lines; documents are the
    note search hits in rank order; confidence is the best hit's score, 0 if none.
    """
    recs = request_recommendations(requests, species, records)
    docs = (
        rank_notes(requests, records)
        .groupBy("request_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("rank"),
                        F.struct(
                            F.col("record_id").alias("id"),
                            F.concat(F.lit("Cultivation record "), F.col("record_id")).alias("title"),
                            F.lit("cultivation_records").alias("source"),
                            F.col("score").alias("relevance_score"),
                            F.col("notes").alias("content_snippet"),
                        ).alias("doc"),
                    )
                )
            ).alias("_docs"),
            F.max("score").alias("_best"),
        )
    )
    names = species.groupBy(F.col("id").alias("plant_id")).agg(F.min("specific_epithet").alias("_epithet"))
    base = requests.select("request_id", "plant_id", "query").join(names, "plant_id", "left")
    out = base.join(recs, "request_id", "left").join(docs, "request_id", "left")
    return out.select(
        "request_id",
        "plant_id",
        "query",
        F.concat(
            F.lit("Context for "), F.coalesce("_epithet", F.lit("")), F.lit(" ("), F.col("query"), F.lit(")")
        ).alias("context"),
        "recommendations",
        F.coalesce(F.transform("_docs", lambda d: d["doc"]), F.array().cast(DOCUMENT_TYPE)).alias(
            "relevant_documents"
        ),
        F.coalesce("_best", F.lit(0.0)).cast("double").alias("confidence_score"),
    )
