"""Remove strings of bytes that occur in the corpus before, found in suffix order.

The longest previous factor of a place is the longest string there that also starts further up. Among suffixes in
order it is shared with the nearest one, before or after, that starts further up in the corpus. A place whose
longest previous factor has ``length`` bytes or more begins a repeat.

No task can order the suffixes of a whole corpus. But equal strings also hold the same runs of ``GRAM`` bytes, so
each string of ``length`` bytes goes to the bucket of its run with the smallest hash, and suffixes are ordered per
bucket. Neighbouring strings mostly share that run and travel as one stretch of text. Equal stretches are counted
first, so the copies of a passage, however many, are one stretch in their bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxonspark.llm import bitmaps
from taxonspark.llm.columns import unused
from taxonspark.llm.rolling import hash_spans
from taxonspark.llm.words import CHUNK_BYTES, hash_runs, mix, text_bytes, text_slices
from taxonspark.session import materialize, remove_own_outputs

LENGTH = 200
#: Bytes in the runs whose hashes choose the bucket, as a share of the length.
GRAM_SHARE = 0.5
#: Different stretches that one task puts in suffix order. Strings in fuller buckets are compared by their hashes.
BUCKET_STRETCHES = 20_000
#: Bytes of stretches ordered at once, unless one bucket has more.
ORDERED_BYTES = 1 << 20

# Random values for single bytes, so that hashes of similar runs have nothing in common.
_RUN_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_TEXT_VALUES = mix(np.arange(257, 513, dtype=np.uint64))


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut texts into stretches whose strings of ``length`` bytes share a bucket.

    ``data`` holds the texts end to end and ``offsets`` where each starts. Yields ``start, end, bucket, check,
    again`` as arrays over stretches: ``again`` is true if a string could occur in the stretch twice.
    """
    gram = max(1, int(length * GRAM_SHARE))
    runs = length - gram + 1
    for base in range(0, len(data) - length + 1, CHUNK_BYTES):
        part = data[base : base + CHUNK_BYTES + length - 1]
        grams = hash_runs(_RUN_VALUES[part], gram)
        least = _least(grams, runs)
        # Strings that lie in one text: each text opens at its start and closes where too few bytes are left.
        opens = np.clip(offsets[:-1] - base, 0, len(least))
        closes = np.maximum(np.clip(offsets[1:] - length + 1 - base, 0, len(least)), opens)
        change = np.bincount(opens, minlength=len(least) + 1) - np.bincount(closes, minlength=len(least) + 1)
        whole = np.cumsum(change[:-1]) > 0
        other = least[1:] != least[:-1]
        starts = np.flatnonzero(whole & np.append(True, ~whole[:-1] | other))
        ends = np.flatnonzero(whole & np.append(~whole[1:] | other, True))
        # A run that comes back again and again would make an endless stretch.
        pieces = -(-(ends - starts + 1) // length)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + piece * length
        ends = np.minimum(starts + length - 1, np.repeat(ends, pieces))
        bucket = least[starts]
        near = np.lib.stride_tricks.sliding_window_view(grams, runs)
        first = starts + (near[starts] == bucket[:, None]).argmax(1)
        last = ends + runs - 1 - (near[ends] == bucket[:, None])[:, ::-1].argmax(1)
        yield base + starts, base + ends + length, bucket, hash_spans(_TEXT_VALUES[part], starts, ends + length), first != last


def _bucket_counts(length: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                for _, _, bucket, _, again in stretches(*text_bytes(part.column("text")), length):
                    keys, same = np.unique(bucket, return_inverse=True)
                    n = np.bincount(same, weights=1.0 + again).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"bucket": keys.view(np.int64), "n": n})

    return count


_OCCURRENCES = "doc_id long, version long, start long, size int, bucket long, check long, again boolean, stretch binary"


def _occurrences(length: int, shared: np.ndarray) -> Callable:
    """Stretches in buckets with more than one; the text comes with the first of equal ones in a slice."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                for found in stretches(data, offsets, length):
                    keep = bitmaps.contains(shared, found[2])
                    start, end, bucket, check, again = (x[keep] for x in found)
                    order = np.lexsort((check, bucket))
                    new = np.ones(len(order), bool)
                    new[1:] = (bucket[order][1:] != bucket[order][:-1]) | (check[order][1:] != check[order][:-1])
                    first = np.zeros(len(order), bool)
                    first[order[new]] = True
                    texts = [data[a:b].tobytes() if one else None for a, b, one in zip(start, end, first, strict=True)]
                    row = np.searchsorted(offsets, start, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id").take(pa.array(row)), part.column("version").take(pa.array(row)), pa.array(start - offsets[row]),
                            pa.array((end - start).astype(np.int32)), pa.array(bucket.view(np.int64)), pa.array(check.view(np.int64)), pa.array(again), pa.array(texts, pa.binary()),
                        ],
                        names=["doc_id", "version", "start", "size", "bucket", "check", "again", "stretch"],
                    )

    return find


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of each suffix among all, by its first ``length`` bytes only (prefix doubling). Equal strings have equal ranks."""
    ranks, have = data.astype(np.uint64), 1
    while have < length:
        step = min(have, length - have)
        if have + step <= 8:
            ranks = (ranks[:-step] << np.uint64(8 * step)) | (ranks[step:] >> np.uint64(8 * (have - step)))
        else:
            if have <= 8:
                ranks = np.unique(ranks, return_inverse=True)[1]
            ranks = np.unique(ranks[:-step] * len(data) + ranks[step:], return_inverse=True)[1]
        have += step
    return ranks


def repeated_strings(texts: list[bytes], doc_id: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Which strings of the stretches also start earlier in the corpus, and which later: ``text, place, earlier, later``.

    In suffix order, with equal strings by place, the string before one's own is its longest previous factor if
    that has ``length`` bytes, as no nearer one starts further up.
    """
    sizes = np.array([len(t) for t in texts])
    offsets = np.cumsum(sizes) - sizes
    strings = sizes - length + 1
    text = np.repeat(np.arange(len(texts)), strings)
    place = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings)
    ranks = suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), length)[offsets[text] + place]
    order = np.lexsort((start[text] + place, doc_id[text], ranks))
    same = ranks[order][1:] == ranks[order][:-1]
    earlier, later = np.zeros(len(text), bool), np.zeros(len(text), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return text, place, earlier, later


_REPEATS = "bucket long, check long, parts array<struct<start: int, end: int>>"


def _in_suffix_order(length: int, keep_first: bool) -> Callable:
    """Repeats within stretches, from stretches sorted by bucket."""

    def repeats(held: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket = held["bucket"].to_numpy()
        other = np.append(True, bucket[1:] != bucket[:-1])
        # A stretch alone in its bucket can only repeat itself.
        rows = np.flatnonzero(~other | ~np.append(other[1:], True) | held["again"].to_numpy())
        if not len(rows):
            return
        held = held.take(rows)
        doc_id = held["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        text, place, earlier, later = repeated_strings(held["stretch"].to_pylist(), doc_id, held["start"].to_numpy(), length)
        gone = earlier if keep_first else earlier | later
        text, place = text[gone], place[gone]
        if not len(text):
            return
        new = np.append(True, (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(text)) - 1
        parts = pa.StructArray.from_arrays([pa.array(place[first].astype(np.int32)), pa.array((place[last] + length).astype(np.int32))], ["start", "end"])
        at = np.flatnonzero(np.append(True, text[first][1:] != text[first][:-1]))
        chosen = held.take(text[first][at])
        lists = pa.ListArray.from_arrays(pa.array(np.append(at, len(first)).astype(np.int32)), parts)
        yield pa.RecordBatch.from_pydict({"bucket": chosen["bucket"].combine_chunks(), "check": chosen["check"].combine_chunks(), "parts": lists})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not len(batch):
                continue
            bucket = batch["bucket"].to_numpy()
            at = 0
            sizes = np.cumsum([len(t) for t in batch["stretch"].to_pylist()])
            for change in np.flatnonzero(bucket[1:] != bucket[:-1]) + 1:
                if size + sizes[change - 1] > ORDERED_BYTES:
                    yield from repeats(pa.Table.from_batches([*held, batch.slice(at, change - at)]))
                    held, at, size = [], change, -int(sizes[change - 1])
            held.append(batch.slice(at))
            size += int(sizes[-1])
        if held:
            yield from repeats(pa.Table.from_batches(held))

    return find


def _string_hashes(length: int) -> Callable:
    """One row for each string of the stretches, with a 128-bit hash."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "stretch"):
                for row in part.to_pylist():
                    data = np.frombuffer(row["stretch"], np.uint8)
                    at = np.arange(len(data) - length + 1)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "bucket": np.full(len(at), row["bucket"]), "check": np.full(len(at), row["check"]),
                            "doc_id": pa.array([row["doc_id"]] * len(at), pa.int64()), "place": row["start"] + at, "at": at.astype(np.int32),
                            "a": hash_spans(_RUN_VALUES[data], at, at + length).view(np.int64), "b": hash_spans(_TEXT_VALUES[data], at, at + length).view(np.int64),
                        }
                    )

    return find


def _by_hash(crowded: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The repeats of stretches in buckets that are too full for one task; strings are dealt out by their own hashes."""
    strings = crowded.mapInArrow(_string_hashes(length), "bucket long, check long, doc_id long, place long, at int, a long, b long")
    place = F.struct("doc_id", "place")
    known = strings.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = strings.join(known, ["a", "b"])
    if keep_first:
        again = again.where(~place.eqNullSafe(F.col("first")))
    return again.groupBy("bucket", "check").agg(F.collect_list(F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("end"))).alias("parts"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, bucket_stretches: int = BUCKET_STRETCHES) -> DataFrame:
    """``doc_id, version, spans``: the bytes of each document that repeats cover, as maximal ``start, end`` in order.

    ``version`` is the text's xxhash64, which tells rows that share an id apart. Documents without repeats are left out.
    """
    made: list[str] = []
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.where(F.octet_length("text") >= length).withColumn("version", F.xxhash64("text"))
    counts = rows.select("text").mapInArrow(_bucket_counts(length), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    shared = bitmaps.build(counts.where("n > 1"), "bucket")
    found = materialize(rows.mapInArrow(_occurrences(length, shared), _OCCURRENCES), "stretches", made)

    distinct = found.groupBy("bucket", "check").agg(
        F.min(F.struct("doc_id", "start", "version")).alias("first"), F.count("*").alias("copies"), F.max("again").alias("again"), F.max("stretch").alias("stretch")
    )
    distinct = materialize(distinct.select("bucket", "check", "first.doc_id", "first.start", "first.version", "copies", "again", "stretch"), "distinct-stretches", made)
    crowded = materialize(distinct.groupBy("bucket").count().where(F.col("count") > bucket_stretches).select("bucket"), "crowded", made)
    several = distinct
    if not crowded.isEmpty():
        several = distinct.join(crowded, "bucket", "left_anti")
    inner = several.select("bucket", "check", "doc_id", "start", "again", "stretch").repartition("bucket").sortWithinPartitions("bucket")
    inner = inner.mapInArrow(_in_suffix_order(length, keep_first), _REPEATS)
    if not crowded.isEmpty():
        inner = inner.unionByName(_by_hash(distinct.join(crowded, "bucket", "left_semi"), length, keep_first))

    marks = distinct.select("bucket", "check", "copies", F.struct("doc_id", "start", "version").alias("first")).join(inner, ["bucket", "check"], "left")
    marks = materialize(marks.where("copies > 1 or parts is not null"), "repeats", made)
    copy = F.col("copies") > 1
    if keep_first:
        copy = copy & ~F.struct("doc_id", "start", "version").eqNullSafe(F.col("first"))
    all_of_it = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    parts = found.drop("stretch", "again").join(marks, ["bucket", "check"])
    parts = parts.select("doc_id", "version", F.col("start").alias("base"), F.inline(F.when(copy, all_of_it).otherwise(F.col("parts"))))
    parts = parts.select("doc_id", "version", (F.col("base") + F.col("start")).alias("start"), (F.col("base") + F.col("end")).alias("end"))

    # Parts that touch or overlap are one span.
    doc = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    reached = F.max("end").over(doc.rowsBetween(Window.unboundedPreceding, -1))
    opened = parts.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = opened.withColumn("span", F.sum("new").over(doc.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = numbered.groupBy("doc_id", "version", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    out = materialize(spans.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")), "repeated-spans")
    remove_own_outputs(docs.sparkSession, made)
    return out


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, bucket_stretches: int = BUCKET_STRETCHES) -> DataFrame:
    """``docs`` with ``kept``, the bytes that are left of each text, and ``removed``, the spans of bytes that went.

    A byte goes if it lies in a string of ``length`` bytes that also starts further up: in a lower ``doc_id`` or
    earlier in the same text. With ``keep_first=False`` it goes if the string starts anywhere else at all. Strings are
    compared as the texts are given, never as cut, and don't reach over the end of a text.

    All columns stay, but those named ``kept`` or ``removed`` are replaced. A cut can fall within a character, so
    ``kept`` is binary. Null texts count as empty. Rows without a ``doc_id`` come before all others. Equal rows are
    copies of each other at the same place, so with ``keep_first`` all of them keep their text.
    """
    spans = repeated_spans(docs, length, keep_first, bucket_stretches)
    of, version, found = unused(docs, "_of", "_as", "_spans")
    spans = spans.select(F.col("doc_id").alias(of), F.col("version").alias(version), F.col("spans").alias(found))
    text = docs["text"].cast("string")
    joined = docs.join(spans, docs["doc_id"].cast("long").eqNullSafe(F.col(of)) & (F.xxhash64(text) == F.col(version)), "left")
    removed = F.coalesce(F.col(found), F.array().cast("array<struct<start: bigint, end: bigint>>"))
    data = F.coalesce(text.cast("binary"), F.lit(b""))
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(removed, lambda s: s["end"]))
    rests = F.zip_with(begins, F.transform(removed, lambda s: s["start"]), lambda a, b: F.struct(a.alias("a"), F.coalesce(b, F.octet_length(data).cast("long")).alias("b")))
    kept = F.aggregate(rests, F.lit(b""), lambda out, r: F.concat(out, F.substring(data, (r["a"] + 1).cast("int"), (r["b"] - r["a"]).cast("int"))))
    return joined.select(*[docs[c] for c in docs.columns if c not in ("kept", "removed")], kept.alias("kept"), removed.alias("removed"))
