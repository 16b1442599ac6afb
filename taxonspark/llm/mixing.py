"""Mix sources to target weights: cut each source into blocks of words and draw blocks for every output shard.

Sources are laid out as sequences of fixed-length blocks. A permutation deals the slots of all output
shards to the sources, so each shard's source counts are a multinomial draw, given the sources' totals.
Each source's slots run through permutations of its block numbers, one for every pass over the source,
and blocks and documents meet by block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from taxonspark.llm.permute import permuted
from taxonspark.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 8192

_GROUPS = 4096  # documents of a source are numbered in so many groups at once
_RUN = 1 << 14  # slots made from one row


def source_targets(measured: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``source_no, source, source_size, target`` for each source of ``source, size`` rows.

    Sources in code-point order, null last, weigh ``weights``, repeating. Their targets share the
    size of all sources by weight, but none is above ``max_passes`` times its source; what is over
    goes to the others by weight.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights)).cast("int") + 1)
    sources = sizes.select("source", "source_size", number.alias("source_no"), weight.alias("weight"))
    # Sources reach their cap in this order as the share of a unit of weight rises.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    cap = F.col("source_size") * max_passes
    left = F.sum("source_size").over(every) - (F.sum(cap).over(fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - cap)
    share = left / F.sum("weight").over(rest)
    steps = sources.withColumn("share", share).withColumn("capped", F.col("share") * F.col("weight") >= cap)
    unit = F.min(F.when(~F.col("capped"), F.struct(F.col("source_size") / F.col("weight"), "source_no", "share"))).over(every)["share"]
    target = F.when(F.col("capped"), cap).otherwise(unit * F.col("weight")).cast("double")
    return steps.select("source_no", "source", "source_size", target.alias("target"))


def _laid_out(measured: DataFrame) -> DataFrame:
    """Each document's first word's place in its source (``start``). No source is ordered in one task."""
    grouped = measured.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_GROUPS)))
    order = Window.partitionBy("source_no", "part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = grouped.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("source_no", "part", (F.sum("part_size").over(before) - F.col("part_size")).alias("offset"))
    placed = grouped.withColumn("within", F.sum("size").over(order) - F.col("size")).join(parts, ["source_no", "part"])
    return placed.select("doc_id", "source_no", "size", (F.col("offset") + F.col("within")).alias("start"))


def _slots(sources: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """``source_no, pass, block, shard, slot``: which block each slot of the output takes."""
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(F.col("target") / F.col("source_size"))
    extra = F.round((F.col("target") - passes * F.col("source_size")) / block_words).cast("long")
    counted = sources.where("source_size > 0").select(
        "source_no", blocks.alias("blocks"), (passes * blocks + F.least(extra, blocks)).alias("slots")
    )
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = counted.withColumn("first", F.sum("slots").over(upto) - F.col("slots"))
    ranges = ranges.withColumn("all", F.sum("slots").over(Window.partitionBy())).where("slots > 0")
    runs = ranges.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_RUN).cast("long"))))
    last = F.least(F.col("run") + _RUN, "slots") - 1
    # A fixed number of partitions: by their size, the few rows to explode would all go to one task.
    parts = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = runs.repartition(parts, "source_no", "run").withColumn("draw", F.explode(F.sequence("run", last)))
    turn = F.floor(F.col("draw") / F.col("blocks"))
    place = permuted(F.col("first") + F.col("draw"), F.col("all"), F.lit(seed))
    return draws.select(
        "source_no",
        turn.alias("pass"),
        permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), turn).alias("block"),
        F.floor(place / shard_slots).alias("shard"),
        (place % shard_slots).alias("slot"),
    )


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_passes: int = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The mixture, as spans of documents, and what it was drawn from.

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``source``; other columns are ignored. Returns

    - spans ``shard, slot, pass, doc_id, from_word, to_word``: slot after slot, the words (from 0,
      end exclusive) that make up each output shard's blocks. A word occurs once in each pass that
      takes its block, so ``max_passes`` times at most.
    - documents ``doc_id, size, source_size, target``: their words, and their source's words and target.

    A source's spans come within about a block of its target. Null and empty texts have size 0 and no
    spans; a null source is a source. Equal texts are drawn on their own. An empty table gives two
    empty results. The same input and ``seed`` give the same mixture.
    """
    words = word_count(F.col("text").cast("string"))
    measured = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size")), "sizes")
    sources = materialize(source_targets(measured, weights, max_passes), "sources")
    numbered = measured.join(sources, measured["source"].eqNullSafe(sources["source"])).drop("source")

    laid = _laid_out(numbered.select("doc_id", "source_no", "size")).where("size > 0")
    end = F.col("start") + F.col("size")
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))
    pieces = laid.withColumn("block", block).select(
        "source_no",
        "block",
        "doc_id",
        (F.greatest(F.col("block") * block_words, "start") - F.col("start")).alias("from_word"),
        (F.least((F.col("block") + 1) * block_words, end) - F.col("start")).alias("to_word"),
    )
    # Slots grow with the corpus, though the rows that they are made from are few: never broadcast them.
    spans = pieces.join(_slots(sources, block_words, shard_slots, seed).hint("merge"), ["source_no", "block"])
    return (
        spans.select("shard", "slot", "pass", "doc_id", "from_word", "to_word"),
        numbered.select("doc_id", "size", "source_size", "target"),
    )


def words_taken(spans: DataFrame, documents: DataFrame) -> DataFrame:
    """Documents with ``taken``, the number of their words in the mixture, repeats counted, and ``shards``, those that they went to."""
    taken = spans.groupBy("doc_id").agg(
        F.sum(F.col("to_word") - F.col("from_word")).alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards")
    )
    none = F.array().cast("array<long>")
    return documents.join(taken, "doc_id", "left").withColumns(
        {"taken": F.coalesce("taken", F.lit(0)).cast("long"), "shards": F.coalesce("shards", none)}
    )


def _cut(words: Column, spans: Column) -> Column:
    """The words under ``spans``, end to end."""
    return F.array_join(
        F.flatten(F.transform(spans, lambda s: F.slice(words, s["from_word"].cast("int") + 1, (s["to_word"] - s["from_word"]).cast("int")))), ""
    )


def _spaced_words(text: Column) -> Column:
    """The words of a text, each with the white space after it."""
    return F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))


def mixed_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` as the mixture has them: one row for each pass that takes words of a document.

    The row keeps all columns, whatever their names, but its ``text`` holds only the words taken in that
    pass, in order and with the white space that follows them. Texts taken whole stay as they are.
    Documents without words, or that no pass takes, have no row.
    """
    taken = spans.groupBy("doc_id", "pass").agg(
        F.array_sort(F.collect_list(F.struct("from_word", "to_word"))).alias("spans"),
        F.sum(F.col("to_word") - F.col("from_word")).alias("taken"),
    )
    passes = taken.groupBy("doc_id").agg(F.collect_list(F.struct("taken", "spans")).alias("passes"))
    row, text = F.col("row"), F.col("row")["text"].cast("string")
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(passes, "doc_id").select("row", F.explode("passes").alias("turn"))
    left = F.when(F.col("turn.taken") == word_count(text), text).otherwise(_cut(_spaced_words(text), F.col("turn.spans")))
    return rows.select(*[left.alias(c) if c == "text" else row[c].alias(c) for c in docs.columns])


def mixed_blocks(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The output shards themselves: ``shard, slot, source, text, doc_ids``, one row for each block drawn.

    Within a shard, blocks follow each other by ``slot``, from 0 without gaps but for the last shard's end.
    A block has the words of one source, from one document or several, each part ending with a line feed.
    Rows come sorted within partitions, and no shard is split over two.
    """
    # A document's words are cut once for all of its blocks; only the pieces are shuffled again.
    wanted = spans.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "slot", "from_word", "to_word")).alias("wanted"))
    texts = docs.select("doc_id", "source", F.col("text").cast("string").alias("text")).join(wanted, "doc_id")

    def pieces(words: Column) -> Column:
        def piece(s: Column) -> Column:
            return F.struct(
                s["shard"].alias("shard"),
                s["slot"].alias("slot"),
                F.rtrim(_cut(words, F.array(s)), F.lit(" \t\n\x0b\f\r")).alias("part"),
            )

        return F.transform("wanted", piece)

    split = F.get(F.transform(F.array(_spaced_words(F.col("text"))), pieces), F.lit(0))
    parts = texts.select("doc_id", "source", F.inline(split))
    blocks = parts.groupBy("shard", "slot").agg(
        F.first("source").alias("source"), F.sort_array(F.collect_list(F.struct("doc_id", "part"))).alias("parts")
    )
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["part"], F.lit("\n"))), "")
    blocks = blocks.select("shard", "slot", "source", whole.alias("text"), F.col("parts.doc_id").alias("doc_ids"))
    return blocks.repartition("shard").sortWithinPartitions("shard", "slot")
