"""Similarity join on word n-grams (Jaccard), exact, by parity sketches.

Every shingle (n-gram hash) of a text falls into one cell of a sketch, and a cell holds the XOR of
its shingles. A shingle that only one of two texts has changes one cell at most, so the number of
differing cells is a lower bound of the sets' symmetric difference. Two similar texts with ``n``
shingles or so can differ in ``d`` cells at most; by the pigeonhole principle they agree on one of
any ``d + 1`` cells that both pick by the same rule. Each text therefore emits its ``d + 1`` rarest
cells, texts are joined on them, and the candidates are compared: first by a small bit sketch, whose
Hamming distance is the same kind of bound, then by the shingles themselves.

No pair of texts is ever a row. Texts that share a cell meet under the smallest text of that cell,
in tiles of bounded size, and a tile reports only links that join two groups not yet connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonspark.llm import bitmaps
from taxonspark.llm.words import hash_windows, hash_words, mix, text_slices
from taxonspark.operators.components import connected_components
from taxonspark.session import materialize, remove_own_outputs

NGRAM = 5
#: Similar: 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Shingles that one side of a tile holds, about; larger groups are split over several tiles.
TILE_SHINGLES = 2_000_000
#: Shingles whose cells are looked through together, about. A set looks for partners by a third of its cells or so.
BUCKET_SHINGLES = 1_000_000

_PAIR = np.dtype([("cell", "<u4"), ("set_id", "<i8")])
_BUCKET_ROW = 256  # pairs in one row of a bucket, about
_COUNTER_BITS = 22
_LOCAL_COUNT = 8  # cells seen less often in a task are not rare by chance, but harmless
_FREQUENT = 32
_PAIRS = 1 << 16  # pairs of sketches to gather before they are compared
_SKETCH_WORDS = 1 << 20  # 64-bit words of sketches compared at once


def shingle_sets(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and each text's start (with a final end).

    A text with fewer than ``ngram`` words has one shingle, the whole sequence; one without words has none.
    """
    words, at = hash_words(texts, fold_case=True)
    windows = hash_windows(words, ngram)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= ngram:
            s = np.sort(windows[a : b - ngram + 1])
            if len(s) > 1:
                s = s[np.concatenate(([True], s[1:] != s[:-1]))]
        else:
            s = hash_windows(words[a:b], b - a) + np.uint64(b - a) if b > a else windows[:0]
        sets.append(s)
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate(sets) if sets else windows[:0], ends


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit id per distinct set."""
    return int((np.add.reduce(mix(shingles)) + np.bitwise_xor.reduce(shingles)).view(np.int64))


def _cell_bits(n: int) -> int:
    """log2 of the number of cells for sets of n shingles: powers of sixteen from 2n to 32n."""
    return -(-(2 * n - 1).bit_length() // 4) * 4


def _cells(s: np.ndarray, bits: int) -> np.ndarray:
    """One key for each cell that holds a shingle: the XOR of its shingles, with the cell's number and the size band."""
    cell = s >> np.uint64(64 - bits)
    starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    return mix(np.bitwise_xor.reduceat(s, starts) ^ mix(cell[starts] * np.uint64(64) + np.uint64(bits)))


def _largest_difference(n: int, percent: int) -> int:
    """A bound of the symmetric difference between a set of n shingles and any set similar to it."""
    return (100 - percent) * (n + n * 100 // percent) // (100 + percent)


def _bands(n: int, percent: int) -> set[int]:
    """The size bands in which a set of n shingles can meet its equals and larger partners."""
    return {_cell_bits(n), _cell_bits(n * 100 // percent)}


def _signatures(s: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The cells by which a set looks for partners: rare ones first, then frequent ones, empty ones last."""
    need = _largest_difference(len(s), percent) + 1
    out = []
    for bits in _bands(len(s), percent):
        keys = _cells(s, bits)
        order = np.argsort((keys >> np.uint64(1)) | (bitmaps.contains(frequent, keys).astype(np.uint64) << np.uint64(63)))
        picked = keys[order[:need]]
        if len(picked) < need:  # few shingles that share cells: agreeing on an empty cell counts too
            empty = np.setdiff1d(np.arange(1 << bits, dtype=np.uint64), s >> np.uint64(64 - bits))
            picked = np.concatenate((picked, np.sort(mix(empty * np.uint64(64) + np.uint64(bits)))[: need - len(picked)]))
        out.append(picked)
    return np.concatenate(out)


def _sketch(s: np.ndarray) -> bytes:
    """Parity bits, then the set's size as 8 bytes. Each shingle flips one of 1 to 2 bits a shingle, a power of two."""
    bits = max(64, 1 << (len(s) - 1).bit_length())
    odd = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes() + np.uint64(len(s)).tobytes()


def _count_cells(ngram: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                shingles, at = shingle_sets(part.column("text"), ngram)
                keys = [
                    _cells(shingles[a:b], bits)
                    for a, b in zip(at[:-1], at[1:], strict=True)
                    if b > a
                    for bits in _bands(int(b - a), percent)
                ]
                if keys:
                    slots = np.concatenate(keys) & np.uint64(len(counts) - 1)
                    counts += np.bincount(slots.astype(np.int64), minlength=len(counts))
        # Unlike cells share slots by chance, the more the larger the partition. Only what exceeds that counts.
        chance = counts.mean()
        slots = np.flatnonzero(counts >= max(_LOCAL_COUNT, chance + 6 * np.sqrt(chance)))
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots] - int(chance))], ["slot", "n"])

    return run


def _describe(ngram: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                shingles, at = shingle_sets(part.column("text"), ngram)
                sets = [shingles[a:b] if b > a else None for a, b in zip(at[:-1], at[1:], strict=True)]
                ids = pa.array([None if s is None else _set_id(s) for s in sets], pa.int64())
                sketches = pa.array([None if s is None else _sketch(s) for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(at)), ids, sketches], ["doc_id", "n_shingles", "set_id", "sketch"]
                )

    return run


def _deal(ids: list[np.ndarray], cells: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket with its pairs of cell and set, as bytes."""
    cell, bucket = np.divmod(np.concatenate(cells), np.uint64(buckets))
    pairs = np.empty(len(cell), _PAIR)
    # Within a bucket 32 bits tell cells apart. The few that they don't only bring sets together in vain.
    pairs["cell"], pairs["set_id"] = cell.astype(np.uint32), np.concatenate(ids)
    bucket = bucket.astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets)))) * _PAIR.itemsize
    data = pa.py_buffer(pairs[np.argsort(bucket)].tobytes())
    rows = pa.Array.from_buffers(pa.binary(), buckets, [None, pa.py_buffer(ends.astype(np.int32).tobytes()), data])
    return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), rows], ["bucket", "pairs"])


def _find_cells(frequent: np.ndarray, ngram: int, percent: int, buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, cells = [], []
        for batch in batches:
            for part in text_slices(batch):
                shingles, at = shingle_sets(part.column("text"), ngram)
                found = {}  # equal sets have the same cells
                for a, b in zip(at[:-1], at[1:], strict=True):
                    if b > a and (i := _set_id(shingles[a:b])) not in found:
                        found[i] = _signatures(shingles[a:b], frequent, percent)
                if found:
                    ids.append(np.repeat(np.array(list(found), np.int64), [len(c) for c in found.values()]))
                    cells.append(np.concatenate(list(found.values())))
                if sum(map(len, cells)) >= _BUCKET_ROW * buckets:
                    yield _deal(ids, cells, buckets)
                    ids, cells = [], []
        if cells:
            yield _deal(ids, cells, buckets)

    return run


def _binary_data(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a binary column without nulls, end to end, and where each starts (with a final end)."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _share_cells(parts: list[np.ndarray]) -> pa.RecordBatch:
    """The sets of each cell that several sets have, with the smallest of them as their center."""
    pairs = np.concatenate(parts).view(_PAIR)
    cells = pairs["cell"].copy()
    order = np.argsort(cells)
    cells, ids = cells[order], pairs["set_id"][order]
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    sizes = np.diff(starts, append=len(ids))
    center = np.minimum.reduceat(ids, starts)
    shared = center < np.maximum.reduceat(ids, starts)
    found = [pa.array(np.repeat(center[shared], sizes[shared])), pa.array(ids[np.repeat(shared, sizes)])]
    return pa.RecordBatch.from_arrays(found, ["center", "set_id"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each center, from batches in which a bucket's rows stand together."""
    held, parts = None, []
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        data, at = _binary_data(batch.column("pairs"))
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(buckets)], strict=True):
            if buckets[a] != held:
                if sum(map(len, parts)):
                    yield _share_cells(parts)
                held, parts = buckets[a], []
            parts.append(data[at[a] : at[b]])
    if sum(map(len, parts)):
        yield _share_cells(parts)


def _wanted_sets(wanted: np.ndarray, ngram: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.filter(pa.array(bitmaps.contains(wanted, ids)))):
                shingles, at = shingle_sets(part.column("text"), ngram)
                sets = [shingles[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return run


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """The ids and shingles of each tile's members, from batches in which a tile's rows stand together."""
    held, members = None, []
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("center", "tile")), strict=True)
        rows = zip(batch.column("set_id").to_pylist(), batch.column("shingles"), strict=True)
        for key, (i, row) in zip(keys, rows, strict=True):
            if key != held:
                if len(members) > 1:
                    yield tuple(map(list, zip(*members, strict=True)))
                held, members = key, []
            members.append((i, np.frombuffer(row.as_py(), np.uint64)))
    if len(members) > 1:
        yield tuple(map(list, zip(*members, strict=True)))


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end where a tile does."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch):
            center, tile = (batch.column(c).to_numpy() for c in ("center", "tile"))
            others = np.flatnonzero((center != center[-1]) | (tile != tile[-1]))
            start = int(others[-1]) + 1 if len(others) else 0
            if start:
                yield pa.concat_batches([*held, batch.slice(0, start)])
                held = []
            held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)


def _close_sketches(percent: int) -> Callable:
    """Members of each tile with a partner that has another root and a bit sketch close enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_tiles(batches):
            center, tile, ids, roots = (batch.column(c).to_numpy() for c in ("center", "tile", "set_id", "root"))
            data, at = _binary_data(batch.column("sketch"))
            words, first, widths = data.view(np.uint64), at[:-1] // 8, np.diff(at) // 8 - 1
            sizes = words[first + widths].astype(np.int64)
            new = np.concatenate(([False], (center[1:] != center[:-1]) | (tile[1:] != tile[:-1])))
            group = np.cumsum(new)
            order = np.lexsort((sizes, group))
            center, ids, roots, first, widths, sizes = (x[order] for x in (center, ids, roots, first, widths, sizes))
            hit = np.zeros(len(ids), bool)

            def compare(i: np.ndarray, j: np.ndarray) -> None:
                open_ = ~(hit[i] & hit[j])
                i, j = i[open_], j[open_]
                for w, wide in {*zip(widths[i].tolist(), widths[j].tolist(), strict=True)}:
                    own = np.flatnonzero((widths[i] == w) & (widths[j] == wide))
                    step = max(1, _SKETCH_WORDS // wide)
                    for k in range(0, len(own), step):
                        a, b = i[own[k : k + step]], j[own[k : k + step]]
                        # A sketch folded in half is one of half the width.
                        folded = np.bitwise_xor.reduce(words[first[b][:, None] + np.arange(wide)].reshape(len(b), -1, w), axis=1)
                        apart = np.bitwise_count(words[first[a][:, None] + np.arange(w)] ^ folded).sum(axis=1, dtype=np.int64)
                        near = (100 + percent) * apart <= (100 - percent) * (sizes[a] + sizes[b])
                        hit[a[near]] = hit[b[near]] = True

            # Members stand by size, so once a partner is too large for one, all later ones are.
            i, apart_by, pairs = np.arange(len(ids)), 1, []
            while len(i):
                i = i[i + apart_by < len(ids)]
                j = i + apart_by
                fits = (group[i] == group[j]) & (100 * sizes[i] >= percent * sizes[j])
                i, j = i[fits], j[fits]
                worth = (roots[i] != roots[j]) & ~(hit[i] & hit[j])
                pairs.append((i[worth], j[worth]))
                apart_by += 1
                if not len(i) or sum(len(p[0]) for p in pairs) >= _PAIRS or len(pairs) >= 1000:
                    compare(*map(np.concatenate, zip(*pairs, strict=True)))
                    pairs = []
            yield pa.RecordBatch.from_arrays([pa.array(center[hit]), pa.array(ids[hit])], ["center", "set_id"])

    return run


def _link(percent: int) -> Callable:
    """Links that connect the members of each tile as all their similar pairs would: one fewer than members at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _tiles(batches):
            sizes = np.array([len(s) for s in sets], np.int64)
            values = np.concatenate(sets)
            owner = np.repeat(np.arange(len(ids)), sizes)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            left = np.ones(len(ids), bool)  # members not yet reached
            links: list[tuple[int, int]] = []
            queue: list[int] = []
            since = 0
            while left.any() or queue:
                if not queue:
                    start = int(np.argmax(left))
                    left[start] = False
                    queue.append(start)
                i = queue.pop()
                if not left.any():
                    break
                lo = np.searchsorted(values, sets[i], "left")
                n = np.searchsorted(values, sets[i], "right") - lo
                at = np.repeat(lo - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
                both = np.bincount(owner[at], minlength=len(ids))
                near = left & (100 * both >= percent * (sizes + sizes[i] - both))
                for j in np.flatnonzero(near).tolist():
                    links.append((ids[i], ids[j]))
                    queue.append(j)
                left &= ~near
                since += 1
                if since >= 64:  # postings of reached members are no longer needed
                    keep = left[owner]
                    values, owner, since = values[keep], owner[keep], 0
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _in_tiles(members: DataFrame, data: DataFrame, tile_shingles: int) -> DataFrame:
    """Bring each member's data to the tiles of its centers, any two members of a center meeting in one tile."""
    blocks = members.groupBy("center").agg(F.ceil(F.sum("n_shingles") / tile_shingles).alias("blocks"), F.count("*").alias("members"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    placed = members.join(blocks.where("members > 1"), "center").withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tile = F.greatest("own", "other") * F.col("blocks") + F.least("own", "other")
    return (
        placed.withColumn("other", other)
        .select("center", tile.alias("tile"), "set_id", "root", "doc_id")
        .join(data, "doc_id")
        .drop("doc_id")
        .repartition("center", "tile")
        .sortWithinPartitions("center", "tile")
    )


def _find_links(texts: DataFrame, sets: DataFrame, members: DataFrame, ngram: int, percent: int, tile_shingles: int, made: list[str]) -> DataFrame:
    """Links ``a, b`` between similar members of a center, looking only at those that have a close partner with another root."""
    members = members.join(sets.drop("sketch"), "set_id")
    tiles = _in_tiles(members, sets.select("doc_id", "sketch"), tile_shingles)
    close = tiles.mapInArrow(_close_sketches(percent), "center long, set_id long").distinct()
    close = materialize(close.join(members, ["center", "set_id"]), "close", made)
    wanted = bitmaps.build(close, "doc_id")
    shingles = texts.mapInArrow(_wanted_sets(wanted, ngram), "doc_id long, shingles binary")
    return materialize(_in_tiles(close, shingles, tile_shingles).mapInArrow(_link(percent), "a long, b long"), "links", made)


def similar_groups(
    docs: DataFrame, ngram: int = NGRAM, percent: int = PERCENT, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Groups of documents connected by links between similar texts.

    ``docs`` needs ``doc_id`` (bigint, unique) and ``text``; other columns are ignored. A-Z count as
    a-z. Two texts are linked when ``100 * intersection >= percent * union`` of their distinct
    ``ngram``-word shingles; a text with fewer words has its whole word sequence as its one shingle.
    Returns ``doc_id, n_shingles, component_id``, the smallest doc_id that links lead to. Null and
    empty texts, and texts of white space only, have no shingles and are groups of their own. Equal
    texts form one group; an empty table gives an empty result. A row without a ``doc_id`` is in the
    group of an equal text that has one; without such a text its ``component_id`` is null and it links nothing.

    Sets are compared by 64-bit hashes of their shingles. The texts are read five times; no text is shuffled.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    made: list[str] = []
    counted = texts.select("text").mapInArrow(_count_cells(ngram, percent), "slot long, n long")
    frequent = bitmaps.build(counted.groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= _FREQUENT), "slot", _COUNTER_BITS)
    described = materialize(
        texts.mapInArrow(_describe(ngram), "doc_id long, n_shingles long, set_id long, sketch binary"), "sketches", made
    )
    # Texts are looked up by the doc_id that stands for their set, so it can't be null.
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n_shingles", "sketch"))).alias("first")
    sets = materialize(described.where("set_id is not null").groupBy("set_id").agg(first).select("set_id", "first.*"), "sets", made)

    buckets = 1 + (described.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_SHINGLES
    cells = texts.select("text").mapInArrow(_find_cells(frequent, ngram, percent, buckets), "bucket long, pairs binary")
    cells = cells.repartition("bucket").sortWithinPartitions("bucket")
    members = materialize(cells.mapInArrow(_meet, "center long, set_id long").distinct(), "members", made)

    # Most copies meet under the first center of each. Only centers whose members are still apart need a closer look.
    nearest = members.groupBy("set_id").agg(F.min("center").alias("center")).withColumn("root", F.col("set_id"))
    links = _find_links(texts, sets, nearest, ngram, percent, tile_shingles, made)
    found = connected_components(links).withColumnRenamed("node", "set_id")
    rooted = materialize(members.join(found, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "members", made)
    apart = rooted.groupBy("center").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    more = _find_links(texts, sets, rooted.join(apart.select("center"), "center"), ngram, percent, tile_shingles, made)
    roots = connected_components(links.unionAll(more))

    filled = described.where("set_id is not null").select("doc_id", "n_shingles", "set_id")
    grouped = filled.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_id"))
    grouped = grouped.join(grouped.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root")
    alone = described.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    out = materialize(grouped.select("doc_id", "n_shingles", "component_id").unionAll(alone), "groups")
    remove_own_outputs(spark, made)
    return out
