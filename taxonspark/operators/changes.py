"""Batches of taxon inserts, updates and deletes, applied as if one at a time.

A change batch must leave the tables as if each change were applied alone, in
position order (normally ``seq``), carrying on after rejections, each change
seeing the effect of the earlier ones. Outcomes, first that applies:

* insert: missing_required, invalid_id, missing_parent, duplicate_id, inserted
* update: missing_required, invalid_id, not_found, missing_parent, updated
* delete: invalid_id, not_found, has_children, deleted

Ids compare in canonical form (:mod:`taxonspark.functions.ids`).

How the order is kept without a sequential loop
------------------------------------------------
Whether a change succeeds depends on state at its position: does its own key
exist, does its parent exist, does any child refer to it. For one key the
existence after a change is fixed by the change alone: an insert that passes
its checks and finds its parent leaves the key present (inserted or duplicate),
a delete that passes its checks and finds no children leaves it absent (deleted
or not found). So existence at a position is the value left by the key's last
such change before it, or the stored state: a "last value before" scan.

Parent existence and child references couple the ranks. The first round takes
them from the stored tables. Each later round takes up only the keys for which
they turned out otherwise, given the outcomes so far: it evaluates these keys
again and corrects what the changes of their parents and children see (an as-of
scan for parents; a running sum of +1/-1 reference deltas for children). All
other keys are settled and are not evaluated, scanned or written again. Every fact at a
position depends only on earlier positions, so this ends after as many rounds
as the longest chain of cross-rank dependencies, usually two or three. All scans
are the range-split scans of :mod:`taxonspark.operators.scan`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonspark.functions.ids import is_valid_id, valid_canonical_id
from taxonspark.operators.joins import left_join_keyed
from taxonspark.operators.scan import Ranges, last_value_before, plan_ranges, previous_row, running_sum
from taxonspark.schemas import RANK_PARENT, RANK_PARENT_COLUMN, RANK_TABLE
from taxonspark.session import materialize, remove_own_outputs

RANKS = ("family", "genus", "species")
OPS = ("insert", "update", "delete")
CHILD_RANK = {"family": "genus", "genus": "species", "species": None}
SUCCESS = ("inserted", "updated", "deleted")


class ChangesRejected(ValueError):
    """Raised in strict mode when any change of a batch is rejected."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _parent_rank_col(rank: Column) -> Column:
    return F.when(rank == "genus", F.lit("family")).when(rank == "species", F.lit("genus"))


def fixed_outcome() -> Column:
    """The outcome decided by a change's own fields, or null when it passes them."""
    has_parent = F.col("rank") != "family"
    missing = F.col("id").isNull() | F.col("name").isNull() | (has_parent & F.col("parent_id").isNull())
    invalid = ~is_valid_id("id") | (has_parent & ~is_valid_id("parent_id"))
    return F.when(F.col("op") == "delete", F.when(~is_valid_id("id"), F.lit("invalid_id"))).otherwise(
        F.when(missing, F.lit("missing_required")).when(invalid, F.lit("invalid_id"))
    )


def prepare_events(changes: DataFrame, pos: Column | None = None) -> DataFrame:
    """Changes of the three ranks with canonical keys, a position and their fixed outcome."""
    return changes.where(F.col("rank").isin(*RANKS) & F.col("op").isin(*OPS)).select(
        "seq",
        (pos if pos is not None else F.col("seq")).cast("long").alias("pos"),
        "rank",
        "op",
        valid_canonical_id("id").alias("cid"),
        F.when(F.col("rank") != "family", valid_canonical_id("parent_id")).alias("cparent"),
        "name",
        "authority",
        "publication_year",
        "conservation_status",
        fixed_outcome().alias("fixed"),
    )


@dataclass(frozen=True)
class Stored:
    """What the batch needs from the stored tables, each computed once."""

    keys: DataFrame  # (rank, key, _stored): canonical ids present per rank
    parents: DataFrame  # (rank, cid, cparent): distinct stored parent per child key
    base: DataFrame  # (rank, key, _base): references to a parent key from stored children


def stored_state(tables: dict[str, DataFrame], ranks: set[str], with_children: bool) -> Stored:
    spark = next(iter(tables.values())).sparkSession
    key_parts = []
    for rank in RANKS:
        if rank in ranks and RANK_TABLE[rank] in tables:
            key_parts.append(
                tables[RANK_TABLE[rank]]
                .select(F.lit(rank).alias("rank"), valid_canonical_id("id").alias("key"))
                .where(F.col("key").isNotNull())
                .distinct()
                .withColumn("_stored", F.lit(True))
            )
    keys = _union(key_parts) if key_parts else spark.createDataFrame([], "rank string, key string, _stored boolean")

    parent_parts, base_parts = [], []
    for rank in ("genus", "species"):
        table = RANK_TABLE[rank]
        if table not in tables:
            continue
        rows = tables[table].select(
            valid_canonical_id("id").alias("cid"), valid_canonical_id(RANK_PARENT_COLUMN[rank]).alias("cparent")
        )
        if rank in ranks:
            parent_parts.append(
                rows.where(F.col("cid").isNotNull() & F.col("cparent").isNotNull())
                .distinct()
                .withColumn("rank", F.lit(rank))
            )
        if with_children and RANK_PARENT[rank] in ranks:
            # A child key counts once per parent; rows without a valid id are
            # never touched by a change, so each such row counts on its own.
            base_parts.append(
                rows.where(F.col("cparent").isNotNull())
                .groupBy(F.col("cparent").alias("key"))
                .agg((F.count_distinct("cid") + F.count_if(F.col("cid").isNull())).alias("_base"))
                .withColumn("rank", F.lit(RANK_PARENT[rank]))
            )
    if with_children and "species" in ranks:
        for table in ("specimens", "cultivation_records"):
            if table in tables:
                base_parts.append(
                    tables[table]
                    .groupBy("species_id")  # few spellings, many rows
                    .agg(F.count(F.lit(1)).alias("_base"))
                    .select(valid_canonical_id("species_id").alias("key"), "_base")
                    .where(F.col("key").isNotNull())
                    .withColumn("rank", F.lit("species"))
                )
    parents = (
        _union(parent_parts).select("rank", "cid", "cparent")
        if parent_parts
        else spark.createDataFrame([], "rank string, cid string, cparent string")
    )
    base = (
        _union(base_parts).groupBy("rank", "key").agg(F.sum("_base").alias("_base"))
        if base_parts
        else spark.createDataFrame([], "rank string, key string, _base long")
    )
    return Stored(keys, parents, base)


# What the rounds need to know of a change; its content waits until the end.
ROUND_COLUMNS = ("seq", "pos", "rank", "op", "cid", "cparent", "fixed")


def with_stored_facts(events: DataFrame, stored: Stored) -> DataFrame:
    """Add what the stored tables alone say about each change.

    ``own_stored`` and ``parent_stored``: the key and its parent are stored. ``parent_present`` and ``refs``:
    the parent exists and so many children refer to the key at the change, if the batch alters neither.
    """
    def flagged(df: DataFrame, rank: Column, key: str, out: str) -> DataFrame:
        k = stored.keys.select(F.col("rank").alias("_kr"), F.col("key").alias("_kk"), F.col("_stored").alias("_flag"))
        joined = left_join_keyed(df, k, [(rank, k["_kr"]), (df[key], k["_kk"])])
        return joined.withColumn(out, F.coalesce("_flag", F.lit(False))).drop("_kr", "_kk", "_flag")

    e = flagged(events, F.col("rank"), "cid", "own_stored")
    e = flagged(e, _parent_rank_col(F.col("rank")), "cparent", "parent_stored")
    b = stored.base.select(F.col("rank").alias("_br"), F.col("key").alias("_bk"), "_base")
    e = left_join_keyed(e, b, [(e["rank"], b["_br"]), (e["cid"], b["_bk"])])
    return e.withColumn("parent_present", F.col("parent_stored")).withColumn(
        "refs", F.coalesce("_base", F.lit(0)).cast("long")
    ).drop("_br", "_bk", "_base")


def evaluate(events: DataFrame, ranges: Ranges) -> DataFrame:
    """Add ``outcome`` to every change, given ``own_stored``, ``parent_present`` and ``refs``.

    A change's own key is resolved exactly here by a scan over the key's changes, so ``events`` holds all of them.
    """
    ok = F.col("fixed").isNull()
    parent = (F.col("rank") == "family") | F.col("parent_present")
    children = F.col("refs") > 0
    candidate = F.when(ok & (F.col("op") == "insert") & parent, F.lit(True)).when(
        ok & (F.col("op") == "delete") & ~children, F.lit(False)
    )
    keyed = events.where(F.col("cid").isNotNull()).withColumn("_cand", candidate)
    scanned = last_value_before(keyed, ["rank", "cid"], F.col("pos"), [F.col("pos")], "_cand", ranges, "_before")
    exists = F.coalesce("_before", "own_stored")
    outcome = (
        F.when(~ok, F.col("fixed"))
        .when(
            F.col("op") == "insert",
            F.when(~parent, F.lit("missing_parent"))
            .when(exists, F.lit("duplicate_id"))
            .otherwise(F.lit("inserted")),
        )
        .when(
            F.col("op") == "update",
            F.when(~exists, F.lit("not_found"))
            .when(~parent, F.lit("missing_parent"))
            .otherwise(F.lit("updated")),
        )
        .otherwise(
            F.when(~exists, F.lit("not_found"))
            .when(children, F.lit("has_children"))
            .otherwise(F.lit("deleted"))
        )
    )
    resolved = scanned.select(*events.columns, outcome.alias("outcome"))
    unkeyed = events.where(F.col("cid").isNull()).select(*events.columns, F.col("fixed").alias("outcome"))
    return resolved.unionByName(unkeyed)


def _needs_parent() -> Column:
    return F.col("op").isin("insert", "update") & (F.col("rank") != "family") & F.col("fixed").isNull()


def _needs_children() -> Column:
    return (F.col("op") == "delete") & F.col("fixed").isNull()


def _asks() -> list[Column]:
    """Which other key decides a change: what is asked about it, its rank and the key."""
    parent, children = _needs_parent(), _needs_children()
    return [
        F.when(parent, F.lit("exists")).when(children, F.lit("children")),
        F.when(parent, _parent_rank_col(F.col("rank"))).otherwise(F.col("rank")),
        F.when(parent, F.col("cparent")).otherwise(F.col("cid")),
    ]


def reference_steps(again: DataFrame, stored: Stored, ranges: Ranges) -> DataFrame:
    """Where the number of children of a key rises or falls, as (rank, key, pos, _d), when ``was`` gives way to ``outcome``.

    ``again`` holds all changes of each key in it. The first success of a stored key takes back its stored references.
    """
    both = again.where(F.col("rank").isin("genus", "species")).select(
        "rank", "cid", "cparent", "pos",
        F.inline(F.array(
            F.struct(F.lit(1).alias("_sign"), F.col("outcome").alias("_o")), F.struct(F.lit(-1).alias("_sign"), F.col("was").alias("_o"))
        )),
    )
    success = both.where(F.col("_o").isin(*SUCCESS))
    with_prev = previous_row(
        success, ["rank", "cid", "_sign"], F.col("pos"), [F.col("pos")], ["_o", "cparent"], ranges, "_p"
    )
    prank = _parent_rank_col(F.col("rank"))
    plus = F.when(F.col("_o") != "deleted", F.struct(F.col("cparent").alias("key"), F.col("_sign").alias("_d")))
    minus = F.when(F.col("_p._o") != "deleted", F.struct(F.col("_p.cparent").alias("key"), (-F.col("_sign")).alias("_d")))
    moved = with_prev.select(prank.alias("rank"), "pos", F.inline(F.array_compact(F.array(plus, minus))))
    first = success.groupBy("rank", "cid", "_sign").agg(F.min("pos").alias("pos"))
    sp = stored.parents.select("rank", "cid", F.col("cparent").alias("key"))
    taken_back = first.join(sp, ["rank", "cid"]).select(prank.alias("rank"), "pos", "key", (-F.col("_sign")).alias("_d"))
    steps = moved.unionByName(taken_back).groupBy("rank", "key", "pos").agg(F.sum("_d").alias("_d"))
    return steps.where("_d != 0")


def corrected_facts(
    again: DataFrame, find: Callable[[DataFrame], DataFrame], stored: Stored, ranges: Ranges, made: list[str]
) -> DataFrame:
    """Changes that see another parent or another number of children, now that ``again`` has other outcomes.

    ``again`` holds all changes of each key in it, with the outcomes before in ``was``. ``find(keys)`` gives the present
    changes that ask about any of ``keys``. ``in_doubt`` marks those whose own outcome may be another one now.
    """
    steps = _persist(reference_steps(again, stored, ranges), made)
    exists = F.col("outcome").isin("inserted", "deleted")
    parents = again.where((F.col("rank") != "species") & (exists | F.coalesce(F.col("was").isin("inserted", "deleted"), F.lit(False))))
    keys = parents.select(F.lit("exists").alias("about"), "rank", F.col("cid").alias("key"))
    keys = keys.unionByName(steps.select(F.lit("children").alias("about"), "rank", "key")).distinct()
    about, rank, key = _asks()
    own_row = F.struct(*STATE_COLUMNS).alias("_row")
    asking = _persist(find(keys).select(about.alias("about"), rank.alias("rank"), key.alias("key"), "pos", own_row), made)
    order = ["rank", "key"], F.col("pos"), [F.col("pos")]

    # Does the parent exist at the change? Last insert or delete of the parent key before it.
    existence = parents.where(exists).select(
        "rank", F.col("cid").alias("key"), "pos", (F.col("outcome") == "inserted").alias("_v")
    )
    both = asking.where("about = 'exists'").drop("about").unionByName(existence, allowMissingColumns=True)
    scanned = last_value_before(both, *order, "_v", ranges, "_before").where(F.col("_row").isNotNull())
    present = F.coalesce("_before", "_row.parent_stored")
    other_parent = scanned.where(present != F.col("_row.parent_present")).select(
        F.col("_row").withField("parent_present", present).withField("in_doubt", F.lit(True)).alias("_row")
    )

    # How many children refer to the key at the change? The number before, plus the running sum of what differs.
    both = asking.where("about = 'children'").drop("about").unionByName(steps, allowMissingColumns=True)
    summed = running_sum(both, *order, "_d", ranges, "_more").where(F.col("_row").isNotNull() & (F.col("_more") != 0))
    refs = F.col("_row.refs") + F.col("_more")
    other_children = summed.select(
        F.col("_row").withField("refs", refs).withField("in_doubt", (refs > 0) != (F.col("_row.refs") > 0)).alias("_row")
    )
    return other_parent.unionByName(other_children).select("_row.*")


def _persist(df: DataFrame, made: list[str]) -> DataFrame:
    """Cut lineage between rounds with a table written once to the shared checkpoint folder."""
    return materialize(df, "change-batch", made)


def resolve(
    changes: DataFrame,
    tables: dict[str, DataFrame],
    pos: Column | None = None,
    ranges: Ranges | None = None,
    foreign_keys: bool = True,
) -> DataFrame:
    """Outcome of every change (all event columns plus ``outcome``), iterated to a fixed point.

    With ``foreign_keys=False`` parents are not required and children never
    block a delete, so ranks do not interact and one evaluation settles it.
    """
    # Folders written along the way; all but the one holding the result are
    # removed once it is written, since the result is read from its own files.
    made: list[str] = []

    def settle(outcomes: DataFrame) -> DataFrame:
        remove_own_outputs(outcomes.sparkSession, made[:-1])
        return outcomes

    events = _persist(prepare_events(changes, pos), made)
    if not foreign_keys:
        ranks = {r["rank"] for r in events.select("rank").distinct().collect()}
        known = with_stored_facts(events, stored_state(tables, ranks, with_children=False))
        known = known.withColumn("parent_present", F.lit(True)).withColumn("refs", F.lit(0))
        outcomes = evaluate(known, ranges or plan_ranges(events, F.col("pos")))
        return settle(_persist(outcomes.select(*events.columns, "outcome"), made))
    present = events.agg(
        F.collect_set("rank").alias("ranks"), F.max(F.col("op") == "delete").alias("deletes")
    ).first()
    ranks = set(present["ranks"] or [])
    # With changes of one rank only, parents and children are never changed
    # by the batch, so the stored tables give the cross-rank facts exactly.
    single_rank = len(ranks) <= 1
    for r in list(ranks):
        if RANK_PARENT[r]:
            ranks.add(RANK_PARENT[r])
    with_children = bool(present["deletes"])
    if with_children:
        ranks |= {CHILD_RANK[r] for r in list(ranks) if CHILD_RANK[r]}
    stored = stored_state(tables, ranks, with_children)
    ranges = ranges or plan_ranges(events, F.col("pos"))
    if single_rank:
        outcomes = evaluate(with_stored_facts(events, stored), ranges)
        return settle(_persist(outcomes.select(*events.columns, "outcome"), made))
    settled = settle_in_rounds(events.select(*ROUND_COLUMNS), stored, ranges, made)
    return settle(_persist(events.join(settled, "seq").select(*events.columns, "outcome"), made))


# A change between rounds: what it is, what it sees of other keys, its outcome, and whether that may be another one now.
STATE_COLUMNS = (*ROUND_COLUMNS, "own_stored", "parent_stored", "parent_present", "refs", "outcome", "in_doubt")


def _newest(*frames: DataFrame) -> DataFrame:
    """Each change as the last of the frames has it."""
    row = F.struct(*STATE_COLUMNS).alias("_row")
    versions = [f.select("seq", F.lit(i).alias("_version"), row) for i, f in enumerate(frames)]
    return _union(versions).groupBy("seq").agg(F.max_by("_row", "_version").alias("_row")).select("_row.*")


def _among(df: DataFrame, keys: DataFrame, on: list[Column]) -> DataFrame:
    """Rows whose values of ``on`` are a row of ``keys``."""
    named = [f"_on{i}" for i in range(len(on))]
    keys = keys.toDF(*named)
    return df.join(keys, reduce(lambda a, b: a & b, [value == keys[n] for value, n in zip(on, named)]), "left_semi")


def settle_in_rounds(events: DataFrame, stored: Stored, ranges: Ranges, made: list[str]) -> DataFrame:
    """``seq`` and final ``outcome`` of every change. Later rounds evaluate only keys that are still in doubt."""
    # Every round reads the stored parents of the keys in doubt, so they are
    # aggregated from the tables once and written to the shared folder.
    stored = Stored(stored.keys, _persist(stored.parents, made), stored.base)
    known = with_stored_facts(events, stored).withColumn("in_doubt", F.lit(False))
    first = _persist(evaluate(known, ranges), made)
    # ``later`` holds the changes that differ from the first round. It grows only by those found in doubt.
    again = first.withColumn("was", F.lit(None).cast("string"))
    later = _persist(corrected_facts(again, lambda keys: _among(first, keys, _asks()), stored, ranges, made), made)
    while later.where("in_doubt").limit(1).count():
        start = len(made)
        own = [F.col("rank"), F.col("cid")]
        keys = later.where("in_doubt").select(*own).distinct()
        doubted = _newest(*[_among(df, keys, own) for df in (first, later)])
        doubted = doubted.withColumnRenamed("outcome", "was").withColumn("in_doubt", F.lit(False))
        again = _persist(evaluate(doubted, ranges), made)
        states = (first, later, again)
        corrected = corrected_facts(again, lambda keys: _newest(*[_among(df, keys, _asks()) for df in states]), stored, ranges, made)
        later = _persist(_newest(later, again, corrected), made)
        remove_own_outputs(events.sparkSession, made[start - 1 : -1])
    changed = later.select("seq", "outcome")
    return first.select("seq", "outcome").join(changed, "seq", "left_anti").unionByName(changed)


# Table columns an accepted change writes, per rank: (table column, change column).
CONTENT = {
    "family": (("name", "name"), ("authority", "authority")),
    "genus": (("family_id", "cparent"), ("name", "name"), ("authority", "authority")),
    "species": (
        ("genus_id", "cparent"),
        ("specific_epithet", "name"),
        ("authority", "authority"),
        ("publication_year", "publication_year"),
        ("conservation_status", "conservation_status"),
    ),
}


def apply_outcomes(outcomes: DataFrame, table: DataFrame, rank: str) -> DataFrame:
    """The table of one rank after its successful changes.

    Per key: if its last insert-or-delete is a delete, its rows are gone; if an
    insert, one row with the canonical id and the fields of its last insert or
    update; with only updates, every stored row of the id takes the fields of
    the last update, nulls included. Keys without successful changes keep their
    stored rows untouched.
    """
    fields = CONTENT[rank]
    content = F.struct(*[F.col(src).alias(dst) for dst, src in fields])
    per_key = (
        outcomes.where((F.col("rank") == rank) & F.col("outcome").isin(*SUCCESS))
        .groupBy("cid")
        .agg(
            F.max_by(F.col("outcome"), F.when(F.col("outcome") != "updated", F.col("pos"))).alias("_last_exist"),
            F.max_by(content, F.when(F.col("outcome") != "deleted", F.col("pos"))).alias("_content"),
        )
    )
    columns = table.columns
    t = table.withColumn("_cid", valid_canonical_id("id"))
    # Stored rows with a malformed id have no canonical id and are always kept.
    untouched = left_join_keyed(t, per_key, [(t["_cid"], per_key["cid"])], "left_anti").select(*columns)
    only_updates = per_key.where(F.col("_last_exist").isNull())
    updated = t.join(only_updates, t["_cid"] == only_updates["cid"], "inner").select(
        *[F.col(f"_content.{c}").alias(c) if c in dict(fields) else t[c] for c in columns]
    )
    inserted = per_key.where(F.col("_last_exist") == "inserted").select(
        *[F.col("cid").alias("id") if c == "id" else F.col(f"_content.{c}").alias(c) for c in columns]
    )
    return untouched.unionByName(updated).unionByName(inserted)


def batch(changes: DataFrame, rank: str, op: str) -> DataFrame:
    return changes.where((F.col("rank") == rank) & (F.col("op") == op))


def hierarchy_position(changes: DataFrame) -> Column:
    """Positions that take all family changes first, then genus, then species, each in seq order."""
    row = changes.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    lo, hi = (row["lo"] or 0), (row["hi"] or 0)
    span = hi - lo + 1
    rank_index = F.when(F.col("rank") == "family", 0).when(F.col("rank") == "genus", 1).otherwise(2)
    return rank_index.cast("long") * F.lit(span) + (F.col("seq") - F.lit(lo))


def mark_subtrees(changes: DataFrame, tables: dict[str, DataFrame], made: list[str]) -> dict[str, DataFrame]:
    """All rows of the five tables, with ``_gone`` for those that deleting the targets with everything below removes.

    Targets are valid canonical ids of delete changes. Each rank's removed keys are written once, to
    folders added to ``made``, and mark the rows of the next rank by canonical parent id.
    """
    targets = changes.where(F.col("op") == "delete").select("rank", valid_canonical_id("id").alias("key"))
    targets = _persist(targets.where(F.col("key").isNotNull()).distinct(), made)

    def marked(name: str, rank: str | None, parent_column: str | None, parents: DataFrame | None) -> DataFrame:
        table, gone = tables[name], F.lit(False)
        columns = table.columns
        if rank:
            own = targets.where(F.col("rank") == rank).select(F.col("key").alias("_own"))
            # Keys are columns before they are joined on: sorting would derive them at every comparison.
            table = table.withColumn("_id", valid_canonical_id("id")).join(own, F.col("_id") == F.col("_own"), "left")
            gone = gone | F.col("_own").isNotNull()
        if parents is not None:
            above = parents.select(F.col("key").alias("_above"))
            table = table.withColumn("_parent", valid_canonical_id(parent_column)).join(above, F.col("_parent") == F.col("_above"), "left")
            gone = gone | F.col("_above").isNotNull()
        return table.select(*columns, gone.alias("_gone"))

    out: dict[str, DataFrame] = {}
    keys = None
    for rank in RANKS:
        name = RANK_TABLE[rank]
        out[name] = marked(name, rank, RANK_PARENT_COLUMN[rank], keys)
        removed = out[name].where("_gone").select(valid_canonical_id("id").alias("key")).where(F.col("key").isNotNull())
        keys = _persist(removed.distinct(), made)
    for name in ("specimens", "cultivation_records"):
        out[name] = marked(name, None, "species_id", keys)
    return out
