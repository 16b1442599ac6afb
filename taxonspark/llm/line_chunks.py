"""Remove passages that stand in the corpus before, wherever in a line they begin and end.

Texts are cut into lines, at punctuation as well as at line feeds. A rolling hash over two neighbouring lines
decides where chunks of two lines begin: everywhere but where it's higher than both beside it. So equal passages
have equal chunks wherever they start, and each begins in or right after the one before. Only chunks are compared
across the corpus. Chunks that repeat those of one earlier text side by side are joined, and the texts themselves
are compared there, first as a whole and then word by word beyond both ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from taxonspark.llm.columns import unused
from taxonspark.session import materialize

#: A repeated run of so many words is a passage.
MIN_WORDS = 50

#: Characters in a run's lines for each word that a passage needs.
LEAST = 2

_SPACE = " \t\n\x0b\f\r"
# The first look back rules most places out at once.
_LINE_END = r"(?<=[ \n])(?<=[.,;:!?][ \n]|\n)"
_WORD = r"\S++\s*+"
_SPANS = "array<struct<first: int, last: int>>"
#: A line with more characters is cut further, after every eight words.
_LONG_LINE = 120
_EIGHT_WORDS = r"\s*+(?:\S++\s*+){1,8}+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lines(text: Column) -> Column:
    """The lines of a text, each with the white space after it. Joined by nothing they give the text."""

    def cut(line: Column) -> Column:
        long = (F.length(line) > _LONG_LINE) & line.rlike(r"\S")
        return F.when(long, F.regexp_extract_all(line, F.lit(_EIGHT_WORDS), F.lit(0))).otherwise(F.array(line))

    return F.flatten(F.transform(F.split(text, _LINE_END, -1), cut))


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+"))


def _plain(text: Column) -> Column:
    """A text with single spaces for all white space between its words, and none after it."""
    return F.regexp_replace(F.rtrim(text, F.lit(_SPACE)), r"\s+", " ")


def _chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, at, key, chars``: where chunks begin, the hash of their two lines and their length. The last line is a chunk by itself."""

    def begins(rolling: Column) -> Column:
        def chunk(x: Column, i: Column) -> Column:
            highest = (x["key"] > F.get(rolling, i - 1)["key"]) & (x["key"] > F.get(rolling, i + 1)["key"])
            return F.when(~F.coalesce(highest, F.lit(False)), F.struct(i.alias("at"), x["key"].alias("key"), x["chars"].alias("chars")))

        return F.filter(F.transform(rolling, chunk), lambda c: c.isNotNull())

    def roll(found: Column) -> Column:
        def two(x: Column, i: Column) -> Column:
            following = F.get(found, i + 1)
            return F.struct(F.xxhash64(x["key"], following["key"]).alias("key"), (x["chars"] + F.coalesce(following["chars"], F.lit(0))).alias("chars"))

        return F.transform(found, two)

    hashes = F.transform(lines(F.col("text")), lambda line: F.struct(F.xxhash64(F.rtrim(line, F.lit(_SPACE))).alias("key"), F.length(line).alias("chars")))
    return docs.select("doc_id", F.inline(_once(_once(hashes, roll), begins)))


def _runs(chunks: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, first, size, source, source_first``: runs of lines whose chunks all stand side by side in one earlier place.

    A chunk is compared with its first copy in the corpus and, if its own text has it before, with the last one there. So
    a text that says the same over and over is one run.
    """
    # In this order a chunk's first copy comes first, and the last one in its own text right before it.
    copies = Window.partitionBy("key").orderBy("doc_id", "at")
    again = chunks.select(
        "doc_id", "at", "chars",
        F.first("doc_id").over(copies).alias("source"), F.first("at").over(copies).alias("source_at"),
        F.lag("doc_id").over(copies).alias("before"), F.lag("at").over(copies).alias("before_at"),
    ).where("before is not null")
    elsewhere = F.when(F.col("source") != F.col("doc_id"), F.struct("source", (F.col("at") - F.col("source_at")).alias("shift")))
    own = F.when(F.col("before") == F.col("doc_id"), F.struct(F.col("before").alias("source"), (F.col("at") - F.col("before_at")).alias("shift")))
    copies = again.select("doc_id", "at", "chars", F.inline(F.array_compact(F.array(elsewhere, own))))
    along = Window.partitionBy("doc_id", "source", "shift").orderBy("at")
    opens = F.coalesce(F.col("at") > F.lag("at").over(along) + 2, F.lit(True)).cast("int")
    runs = copies.withColumn("opens", opens).withColumn("run", F.sum("opens").over(along)).groupBy("doc_id", "source", "shift", "run")
    # A passage has few words outside its whole lines, so runs of a few short lines can't be part of one.
    found = runs.agg(F.min("at").alias("first"), (F.max("at") + 2 - F.min("at")).alias("size"), F.sum("chars").alias("chars")).where(F.col("chars") >= LEAST * min_words)
    return found.select("doc_id", "first", "size", "source", (F.col("first") - F.col("shift")).alias("source_first"))


def _part(found: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(found, start + 1, F.greatest(size, F.lit(0))), "")


def _excerpt(found: Column, first: Column, size: Column, min_words: int) -> Column:
    """``before, text, after``: the text of a run, and of as many lines on either side as have ``min_words`` words."""

    def enough(near: Column) -> Column:
        """How many of these lines have ``min_words`` words. No more lines are read."""
        start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
        more = F.aggregate(near, start, lambda n, x: F.when(n["words"] >= min_words, n).otherwise(F.struct((n["lines"] + 1).alias("lines"), (n["words"] + _words(x)).alias("words"))))
        return more["lines"]

    near = F.least(first, F.lit(min_words))
    before = _once(enough(F.reverse(F.slice(found, first - near + 1, near))), lambda n: _part(found, first - n, n))
    after = _part(found, first + size, enough(F.slice(found, first + size + 1, F.lit(min_words))))
    return F.struct(before.alias("before"), _part(found, first, size).alias("text"), after.alias("after"))


def _sources(docs: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, runs``: each document's runs with the text of their sources."""
    wanted = runs.select("source", F.col("source_first").alias("first"), "size").distinct().groupBy("source").agg(F.collect_list(F.struct("first", "size")).alias("wanted"))

    def cut(found: Column) -> Column:
        return F.transform("wanted", lambda r: F.struct(r["first"].alias("source_first"), r["size"].alias("size"), _excerpt(found, r["first"], r["size"], min_words).alias("there")))

    texts = docs.select("doc_id", "text")
    there = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["source"])).select("source", F.inline(_once(lines(texts["text"].cast("string")), cut)))
    both = runs.join(there, ["source", "source_first", "size"])
    own = F.when(F.col("source") == F.col("doc_id"), F.col("source_first"))
    return both.groupBy("doc_id").agg(F.collect_list(F.struct("first", "size", own.alias("own"), "there")).alias("runs"))


def _equal_words(a: Column, b: Column, from_end: bool) -> Column:
    """How many words two texts share at their start, or at their end."""

    def words(text: Column) -> Column:
        found = F.filter(F.split(text, r"\s+"), lambda w: w != "")
        return F.reverse(found) if from_end else found

    same = F.zip_with(words(a), words(b), lambda x, y: x.eqNullSafe(y))
    return _once(same, lambda s: F.when(F.array_position(s, False) > 0, F.array_position(s, False) - 1).otherwise(F.size(s)).cast("int"))


def _spans(text: Column, runs: Column, min_words: int) -> Column:
    """``first, last``, by word: what a text's runs share with their sources, in order and without overlaps."""

    def compared(found: Column) -> Column:
        def words_before(line: Column) -> Column:
            return _words(_part(found, F.lit(0), line))

        def span(run: Column) -> Column:
            there = run["there"]

            def shared(here: Column) -> Column:
                start = F.struct(words_before(run["first"]).alias("word"), _equal_words(here["before"], there["before"], True).alias("before"))
                last = _words(here["text"]) + _equal_words(here["after"], there["after"], False)
                same = (here["text"] == there["text"]) | (_plain(here["text"]) == _plain(there["text"]))
                return F.when(same, _once(start, lambda s: F.struct(later(s).alias("first"), (s["word"] + last).alias("last"))))

            def later(start: Column) -> Column:
                """In a text that repeats itself at once, only what comes a whole passage later is no part of its own source."""
                first = start["word"] - start["before"]

                def after_source(shift: Column) -> Column:
                    whole = first - shift + F.ceil(F.try_divide(F.lit(min_words), shift)).cast("int") * shift
                    return F.when(shift < min_words, F.greatest(first, whole)).otherwise(first)

                return F.when(run["own"].isNull(), first).otherwise(_once(start["word"] - words_before(run["own"]), after_source))

            return _once(_excerpt(found, run["first"], run["size"], min_words), shared)

        return F.filter(F.transform(runs, span), lambda s: s["last"] - s["first"] >= min_words)

    def fresh(done: Column, s: Column) -> Column:
        """What an earlier span covers doesn't count again."""
        first = F.greatest(s["first"], done["reached"])
        more = F.when(first < s["last"], F.array(F.struct(first.alias("first"), s["last"].alias("last")))).otherwise(F.array().cast(_SPANS))
        return F.struct(F.greatest(done["reached"], s["last"]).alias("reached"), F.concat(done["spans"], more).alias("spans"))

    start = F.struct(F.lit(0).alias("reached"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(F.sort_array(F.array_distinct(_once(lines(text), compared))), start, fresh)["spans"]


def _with_spans(docs: DataFrame, min_words: int, name: str) -> DataFrame:
    """``docs`` with the repeated passages of each text in the column ``name``; null if there is none to look for."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null and text is not null")
    runs = materialize(_runs(_chunks(texts), min_words), "chunk-runs")
    # Both joins with the texts are by the same key and keep all rows until then. If there are no other columns, one shuffle serves both.
    sources = _sources(docs, runs, min_words)
    of, found = unused(docs, "_of", "_runs")
    sources = sources.select(F.col("doc_id").alias(of), F.col("runs").alias(found))
    joined = docs.join(sources, docs["doc_id"].eqNullSafe(sources[of]), "left")
    return joined.select(*[docs[c] for c in docs.columns], F.when(F.col(found).isNotNull(), _spans(docs["text"].cast("string"), F.col(found), min_words)).alias(name))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, first, last``: runs of ``min_words`` words or more, by place, that stand in the corpus before.

    That is in a lower ``doc_id``, or further up in the same text without overlapping the run. Where runs overlap, the
    later one begins at the end of the one before.
    """
    return _with_spans(docs.select("doc_id", "text"), min_words, "spans").select("doc_id", F.inline("spans"))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated passages, and with ``words_removed``.

    ``docs`` needs ``doc_id`` (unique) and ``text``. Words are separated by white space and compared exactly. Of a
    passage with ``min_words`` words or more, the first copy stays. All columns stay as they are but the text; one
    named ``words_removed`` is replaced. Null texts stay null, and rows without a ``doc_id`` stay whole. A document
    that is all repeated has an empty text.
    """
    (found,) = unused(docs, "_spans")
    marked = _with_spans(docs, min_words, found)
    spans = F.col(found)

    def rest(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["last"]))
        ends = F.concat(F.transform(spans, lambda s: s["first"]), F.array(F.size(words)))
        return F.array_join(F.zip_with(starts, ends, lambda a, b: _part(words, a, b - a)), "")

    text = marked["text"].cast("string")
    indent = F.regexp_extract(text, r"^\s*", 0)
    left = F.concat(indent, _once(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), rest))
    # A text without words left is empty.
    left = _once(left, lambda t: F.when(t.rlike(r"\S"), t).otherwise(""))
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return marked.select(
        *[F.when(F.size(spans) > 0, left).otherwise(marked[c]).alias(c) if c == "text" else marked[c] for c in docs.columns if c != "words_removed"],
        F.coalesce(removed, F.lit(0)).cast("long").alias("words_removed"),
    )
