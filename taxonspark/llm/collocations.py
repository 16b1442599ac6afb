"""Phrases whose words belong together, by the stripes pattern.

A stripe is a counter of the words that follow one prefix. Adding up the stripes of a prefix place by place gives
all that scoring needs from one structure: how often each longer phrase occurs, the prefix's own count (its total)
and the most frequent longer phrase that contains it (its maximum). The first round has stripes of single words,
the second one those of word pairs that are frequent enough to begin or end a longer phrase.

The stripe of a frequent word is dealt out over ``SLICES`` by the following word, so no task needs all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxonspark.llm import bitmaps
from taxonspark.llm.rolling import hash_spans
from taxonspark.llm.words import mix, text_bytes, text_slices
from taxonspark.session import materialize, remove_own_outputs

MIN_COUNT = 10
#: A phrase goes if a longer one with its words has at least this percentage of its occurrences.
SUBSUMED_PERCENT = 50
TOP = 2000
SCALE = 1_000_000

SLICES = 4
#: Entries that a task counts before it passes its stripes on.
ENTRIES = 1 << 20
#: Stands for no word: the entry under it in a stripe is the prefix's own count. No word has this hash.
END = 0

_ascii = np.arange(256)
_BREAK = np.isin(_ascii, [ord(c) for c in ".,;:!?\n\v\f\r"])
_WORD = ~(_BREAK | np.isin(_ascii, [ord(" "), ord("\t")]))
_UPPER = (_ascii >= ord("A")) & (_ascii <= ord("Z"))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts with A-Z folded: their bytes, where each starts and ends, its hash, and if it's the last of its piece."""
    data, offsets = text_bytes(texts)
    data = data + (_UPPER[data] * 32).astype(np.uint8)
    inside = np.concatenate(([False], _WORD[data], [False]))
    # Texts end pieces, as break characters do, even if no character stands between two of them.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    breaks = np.concatenate(([0], np.cumsum(_BREAK[data], dtype=np.int64))) + np.cumsum(edge)
    piece = breaks[starts]
    hashes = hash_spans(data + np.uint64(1), starts, ends)
    hashes[hashes == END] = 1
    return data, starts, ends, hashes, np.append(piece[1:] != piece[:-1], True)[: len(piece)]


def _counted(first: np.ndarray, second: np.ndarray, following: np.ndarray, counts: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add up equal entries. Those of one stripe stand together, the prefix's own count first.

    The order is that of two half hashes; should they mix two stripes up, these just travel in several parts.
    """
    stripe = mix(mix(first + _slice(following)) + second)
    within = np.maximum(mix(following) >> np.uint64(32), (following != END).astype(np.uint64))
    order = np.argsort((stripe & np.uint64(0xFFFFFFFF00000000)) | within)
    first, second, following = first[order], second[order], following[order]
    at = np.flatnonzero(_changes(first, second, following))
    counts = np.add.reduceat(counts[order], at) if len(at) else counts
    return first[at], second[at], following[at], counts, text[order[at]]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _slice(following: np.ndarray) -> np.ndarray:
    return following % np.uint64(SLICES)


_STRIPES = pa.schema(
    [("lang", pa.string()), ("first", pa.int64()), ("second", pa.int64()), ("slice", pa.int32()), ("word", pa.string())]
    + [("following", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]
)
_STRIPES_SQL = "lang string, first long, second long, slice int, word string, following array<long>, counts array<long>"


def _stripes(lang: str, first: np.ndarray, second: np.ndarray, following: np.ndarray, counts: np.ndarray, text: np.ndarray) -> pa.RecordBatch:
    """Entries in the order of ``_counted`` as one row per stripe."""
    part = _slice(following)
    at = np.flatnonzero(_changes(first, second, part))
    offsets = pa.array(np.append(at, len(counts)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(at), pa.string()), pa.array(first[at].view(np.int64)), pa.array(second[at].view(np.int64)), pa.array(part[at].astype(np.int32)),
            pa.array(text[at], pa.string()), pa.ListArray.from_arrays(offsets, pa.array(following.view(np.int64))), pa.ListArray.from_arrays(offsets, pa.array(counts)),
        ],
        schema=_STRIPES,
    )


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key for two neighbouring words, for bitmaps."""
    return (first << np.uint64(1)) ^ second


def _word_entries(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """What follows each word; each word's own count, with its text; and the count of all words, under no word."""
    data, starts, ends, words, last = split_words(texts)
    known, at, own = np.unique(words, return_index=True, return_counts=True)
    text = [data[a:b].tobytes().decode() for a, b in zip(starts[at], ends[at], strict=True)]
    inner = np.flatnonzero(~last)
    first = np.concatenate((words[inner], known, [np.uint64(END)]))
    following = np.concatenate((words[inner + 1], np.full(len(known) + 1, END, np.uint64)))
    counts = np.concatenate((np.ones(len(inner), np.int64), own, [len(words)]))
    return first, np.zeros_like(first), following, counts, np.array([None] * len(inner) + text + [None], object)


def _pair_entries(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """What follows each pair of words, if both it and the pair after it are known."""
    _, _, _, words, last = split_words(texts)
    pair = ~last[:-1] & bitmaps.contains(known, pair_key(words[:-1], words[1:]))
    at = np.flatnonzero(pair[:-1] & pair[1:])
    return words[at], words[at + 1], words[at + 2], np.ones(len(at), np.int64), np.full(len(at), None, object)


def _counter(entries: Callable[[pa.Array], tuple[np.ndarray, ...]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the entries of each task's texts, and pass them on as stripes."""

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        return _counted(*[np.concatenate(column) for column in zip(*parts, strict=True)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        n = 0
        for batch in batches:
            for part in text_slices(batch):
                langs = part.column("lang")
                for lang in langs.unique().to_pylist():
                    found = _counted(*entries(part.filter(pc.equal(langs, lang)).column("text")))
                    held.setdefault(lang, []).append(found)
                    n += len(found[0])
                if n > ENTRIES:
                    held = {lang: [merged(parts)] for lang, parts in held.items()}
                    n = sum(len(parts[0][0]) for parts in held.values())
                if n > ENTRIES // 2:
                    yield from (_stripes(lang, *merged(parts)) for lang, parts in held.items())
                    held, n = {}, 0
        yield from (_stripes(lang, *merged(parts)) for lang, parts in held.items())

    return count


def merge_stripes(docs: DataFrame, entries: Callable[[pa.Array], tuple[np.ndarray, ...]]) -> DataFrame:
    """The merged stripes of all texts, laid out flat: ``lang, first, second, following, word, n``.

    Where ``following`` is ``END``, ``n`` is the prefix's own count and ``word`` its text.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    prefix = ["lang", "first", "second"]
    stripes = rows.mapInArrow(_counter(entries), _STRIPES_SQL).repartition(*prefix, "slice")
    text = F.when(F.col("following") == END, F.col("word")).alias("word")
    flat = stripes.select(*prefix, "slice", "word", F.inline(F.arrays_zip("following", "counts"))).select(*prefix, "slice", "following", text, "counts")
    # A stripe's parts lie in one partition already, so nothing moves here.
    return flat.groupBy(*prefix, "slice", "following", "word").agg(F.sum("counts").alias("n")).drop("slice")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(SCALE * a * a / (left * right)), exactly: the products are decimals of up to 38 digits."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * (a.cast("decimal(15,0)") * a.cast("decimal(15,0)")), left.cast("decimal(18,0)") * right.cast("decimal(18,0)"))


def mine_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, subsumed_percent: int = SUBSUMED_PERCENT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of two or three words per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored. A null language is ``und``, and a null text is
    empty. Phrases lie between punctuation marks or line ends, and A-Z fold to lower case.

    ``a`` is how often a phrase occurs, and ``n`` how many words its language has. Of a phrase's cuts in two, the
    one with the lowest score SCALE * a^2 / (l * r) counts, where ``l`` and ``r`` are how often its parts occur.
    Phrases under ``min_count`` are no candidates. A pair goes if a phrase of three with both has ``subsumed_percent``
    of its occurrences. Ranks go by score, then ``a``, then the phrase, so equal inputs give equal lists.
    """
    made: list[str] = []
    stripes = merge_stripes(docs, _word_entries).where((F.col("n") >= min_count) | (F.col("first") == END))
    stripes = materialize(stripes.drop("second"), "word-stripes", made)
    sizes = stripes.where(F.col("first") == END).select("lang", "n")
    words = stripes.where((F.col("first") != END) & (F.col("following") == END)).select("lang", "first", "word", F.col("n").alias("f"))
    pairs = stripes.where(F.col("following") != END).select("lang", "first", F.col("following").alias("second"), F.col("n").alias("a"))

    known = bitmaps.build(pairs.select(F.shiftleft("first", 1).bitwiseXOR(F.col("second")).alias("key")), "key")
    longer = merge_stripes(docs, partial(_pair_entries, known=known)).where(F.col("n") >= min_count)
    triples = materialize(longer.select("lang", "first", "second", F.col("following").alias("third"), F.col("n").alias("a")), "pair-stripes", made)

    # The most frequent longer phrase that a pair begins, and the one that it ends.
    begins = triples.groupBy("lang", "first", "second").agg(F.max("a").alias("most"))
    ends = triples.groupBy("lang", F.col("second").alias("first"), F.col("third").alias("second")).agg(F.max("a").alias("most"))
    most = begins.unionByName(ends).groupBy("lang", "first", "second").agg(F.max("most").alias("most"))
    free = pairs.join(most, ["lang", "first", "second"], "left").where(F.col("most").isNull() | (100 * F.col("most") < subsumed_percent * F.col("a")))

    def word(place: str) -> DataFrame:
        return words.select("lang", F.col("first").alias(place), F.col("f").alias(f"f_{place}"), F.col("word").alias(f"word_{place}"))

    def pair(a: str, b: str) -> DataFrame:
        return pairs.select("lang", F.col("first").alias(a), F.col("second").alias(b), F.col("a").alias(f"f_{a}_{b}"))

    twos = free.join(word("first"), ["lang", "first"]).join(word("second"), ["lang", "second"])
    twos = twos.select("lang", F.concat_ws(" ", "word_first", "word_second").alias("phrase"), "a", _cut("a", "f_first", "f_second", 1).alias("cut"))
    threes = triples.join(word("first"), ["lang", "first"]).join(word("second"), ["lang", "second"]).join(word("third"), ["lang", "third"])
    threes = threes.join(pair("first", "second"), ["lang", "first", "second"]).join(pair("second", "third"), ["lang", "second", "third"])
    cut = F.least(_cut("a", "f_first", "f_second_third", 1), _cut("a", "f_first_second", "f_third", 2))
    threes = threes.select("lang", F.concat_ws(" ", "word_first", "word_second", "word_third").alias("phrase"), "a", cut.alias("cut"))

    # Each part of a language gives its best phrases, and the best of those are the language's.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    scored = twos.unionByName(threes).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    found = best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )
    out = materialize(found, "phrases")
    remove_own_outputs(docs.sparkSession, made)
    return out


def _cut(a: str, left: str, right: str, place: int) -> Column:
    """A cut as a struct; the least struct is the one with the lowest score, then the one nearest the start."""
    return F.struct(_score(F.col(a), F.col(left), F.col(right)).alias("score"), F.lit(place).alias("place"), F.col(left).alias("l"), F.col(right).alias("r"))
