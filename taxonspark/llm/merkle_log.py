"""Manifests that prove single documents: hash trees over document digests, stored as postorder logs.

Each source's documents form a tree, and the roots of the sources form another, whose root stands for the
whole corpus. Whoever knows that root can check any one document with the digests beside its path.

Builders each take an aligned block of neighbouring nodes and append every node of the subtree above it as soon
as it is complete, which is postorder. Where a node lies in such a log follows from the sizes of the subtrees
before it alone, so proofs find the siblings they need without an index. The builders' last nodes are the leaves
of the next, much smaller round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxonspark.session import materialize

#: Neighbouring nodes that share a parent.
FANOUT = 16
#: Levels above its leaves that one builder completes.
BUILDER_LEVELS = 2
BLOCK = FANOUT**BUILDER_LEVELS
_BYTES = hashlib.sha256().digest_size
_HEX = 2 * _BYTES

_SEGMENT = "tree string, block long, leaves long, log binary"
_PATH = "array<struct<before: binary, after: binary>>"


def digest_of(*fields: Column) -> Column:
    """The SHA-256 digest of a row's fields, as binary. Each is written as its length in bytes, a colon and its text; null is a hyphen."""
    texts = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def hash_texts(*digests: bytes) -> bytes:
    """The hexadecimal SHA-256 digest of hexadecimal digests."""
    return hashlib.sha256(b"".join(digests)).hexdigest().encode()


def tree_height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    height = 0
    while FANOUT**height < leaves:
        height += 1
    return height


def postorder_position(level: int, index: int, leaves: int, height: int) -> int:
    """Where a postorder log holds the node ``index`` of a level: how many nodes are complete before it."""
    end = min((index + 1) * FANOUT**level, leaves)
    upto = sum(-(-end // FANOUT**k) for k in range(level + 1))
    return upto + sum((end - 1) // FANOUT**k for k in range(level + 1, height + 1)) - 1


def postorder_log(leaves: list[bytes], height: int) -> bytes:
    """The nodes of the tree over these digests, each appended when it is complete. The last one is the root."""
    log: list[bytes] = []
    open_runs: list[list[bytes]] = [[] for _ in range(height + 1)]

    def complete(level: int, node: bytes) -> None:
        log.append(node)
        open_runs[level].append(node)

    def close(level: int) -> None:
        run = open_runs[level]
        complete(level + 1, bytes.fromhex(hash_texts(*[d.hex().encode() for d in run]).decode()))
        run.clear()

    for leaf in leaves:
        complete(0, leaf)
        level = 0
        while level < height and len(open_runs[level]) == FANOUT:
            close(level)
            level += 1
    for level in range(height):
        if open_runs[level]:
            close(level)
    return b"".join(log)


def sibling_runs(log: bytes, leaves: int, height: int) -> list[list[bytes]]:
    """Per level below the root, the runs of nodes that share a parent, each as one text of digests."""
    text = log.hex().encode()
    out = []
    for level in range(height):
        at = [_HEX * postorder_position(level, i, leaves, height) for i in range(-(-leaves // FANOUT**level))]
        out.append([b"".join(text[p : p + _HEX] for p in at[r : r + FANOUT]) for r in range(0, len(at), FANOUT)])
    return out


def path_of(runs: list[list[bytes]], leaf: int) -> list[tuple[bytes, bytes]]:
    """The siblings before and after each node on the way from a leaf to the root, as texts of digests."""
    out = []
    for level in runs:
        run, at = level[leaf // FANOUT], leaf % FANOUT * _HEX
        out.append((run[:at], run[at + _HEX :]))
        leaf //= FANOUT
    return out


def _build(members: pa.Table) -> pa.Table:
    """One builder's segment, from its nodes in any order."""
    members = members.sort_by("place")
    first = members.slice(0, 1).to_pylist()[0]
    log = postorder_log(members["digest"].to_pylist(), min(BUILDER_LEVELS, tree_height(first["leaves"])))
    return pa.table({"tree": [first["tree"]], "block": [first["block"]], "leaves": [first["leaves"]], "log": [log]})


def _opened(segment: dict) -> tuple[int, list[list[bytes]]]:
    """How many leaves a segment has, and its runs of siblings."""
    leaves = min(segment["leaves"] - segment["block"] * BLOCK, BLOCK)
    return leaves, sibling_runs(segment["log"], leaves, min(BUILDER_LEVELS, tree_height(segment["leaves"])))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path to the corpus root for each leaf of the segments."""
    for batch in batches:
        for segment in batch.to_pylist():
            leaves, runs = _opened(segment)
            above = [(p["before"], p["after"]) for p in segment["above"]]
            paths = [[{"before": b, "after": a} for b, a in path_of(runs, i) + above] for i in range(leaves)]
            yield pa.RecordBatch.from_pydict(
                {"tree": [segment["tree"]] * leaves, "block": [segment["block"] * BLOCK + i for i in range(leaves)], "above": paths},
                schema=pa.schema([("tree", pa.string()), ("block", pa.int64()), ("above", pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())])))]),
            )


def _prove(members: pa.Table, segments: pa.Table) -> pa.Table:
    """Fold each document's presented digest with the siblings on its path."""
    segment = segments.to_pylist()[0]
    _, runs = _opened(segment)
    above = [(p["before"], p["after"]) for p in segment["above"]]
    proofs, folded = [], []
    for place, node in zip(members["place"].to_pylist(), members["presented"].to_pylist(), strict=True):
        proof, node = hashlib.sha256(), node.hex().encode()
        for before, after in path_of(runs, place % BLOCK) + above:
            proof.update(before + after)
            node = hash_texts(before, node, after)
        proofs.append(proof.hexdigest())
        folded.append(node.decode())
    return pa.table({"doc_id": members["doc_id"], "tree": members["tree"], "leaf": members["digest"], "proof_sha256": proofs, "folded_root": folded})


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``place`` and ``leaves``: each one's place in its tree, from 0, and the tree's size.

    Nodes are dealt out by ranges of their order, so no task holds a large tree.
    """
    parts = materialize(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "manifest-parts")
    tree = Window.partitionBy("tree")
    counts = parts.groupBy("tree", "part").agg(F.count("*").alias("n"))
    starts = counts.select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("start"), F.sum("n").over(tree).alias("leaves")
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return parts.withColumn("within", within).join(starts, ["tree", "part"]).withColumn("place", F.col("start") + F.col("within")).drop("start", "within", "part")


def _write_trees(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Build the trees over placed nodes, round by round; each round's segments are stored below ``folder``."""
    rounds: list[DataFrame] = []
    nodes = nodes.select("tree", "place", "leaves", "digest")
    while not rounds or not nodes.isEmpty():
        path = f"{folder}/{len(rounds)}"
        dealt = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
        dealt.groupBy("tree", "block").applyInArrow(_build, _SEGMENT).write.parquet(path)
        segments = nodes.sparkSession.read.schema(_SEGMENT).parquet(path)
        rounds.append(segments)
        nodes = segments.where(F.col("leaves") > BLOCK).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("leaves") / BLOCK).alias("leaves"), _last_node().alias("digest")
        )
    return rounds


def _last_node() -> Column:
    return F.substring("log", -_BYTES, _BYTES)


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """``tree, digest``: the root of each tree, which the one segment of its last round ends with."""
    found = [s.where(F.col("leaves") <= BLOCK).select("tree", _last_node().alias("digest")) for s in rounds]
    for more in found[1:]:
        found[0] = found[0].unionAll(more)
    return found[0]


def _with_paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first round's segments with ``above``, the path from each to the corpus root; ``above`` has the trees' own paths."""
    paths = None
    for segments in reversed(rounds):
        found = segments.where(F.col("leaves") <= BLOCK).join(above, "tree")
        if paths is not None:
            found = found.unionByName(segments.where(F.col("leaves") > BLOCK).join(paths, ["tree", "block"]))
        paths = found.mapInArrow(_paths, f"tree string, block long, above {_PATH}")
    return found


@dataclass(frozen=True)
class Manifest:
    """The stored logs of a corpus, and its root as a hexadecimal digest (null without documents)."""

    documents: DataFrame
    source_roots: DataFrame
    sources: list[DataFrame]
    corpus: list[DataFrame]
    root: str | None


def write_manifest(leaves: DataFrame, folder: str) -> Manifest:
    """Build and store the trees over ``leaves`` (``doc_id, source, leaf`` and maybe ``presented``) in a new ``folder``.

    ``leaf`` is a document's digest as published, and ``presented`` that of a copy to check, by default the same;
    both are binary and never null. Documents without a source form a tree of their own, which comes first.
    Within a source, documents go by ``doc_id``, those without one first, and equal ids by their digest, so
    repeated rows and the order of rows don't matter to the root. Further columns are ignored.
    """
    presented = F.col("presented" if "presented" in leaves.columns else "leaf")
    # The prefix keeps a missing source apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves.select("doc_id", tree, F.col("leaf").alias("digest"), presented.alias("presented")).write.parquet(f"{folder}/digests")
    documents = materialize(_placed(leaves.sparkSession.read.parquet(f"{folder}/digests"), "doc_id", "digest"), "manifest-places")
    sources = _write_trees(documents, f"{folder}/sources")
    subroots = _roots(sources).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    members = materialize(_placed(subroots, "source"), "manifest-sources")
    corpus = _write_trees(members, f"{folder}/corpus")
    root = _roots(corpus).first()
    return Manifest(documents, members, sources, corpus, root and root["digest"].hex())


def check_documents(manifest: Manifest) -> DataFrame:
    """Prove each presented document from the logs.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``. ``folded_root`` comes from the
    presented digest and the stored siblings; the document is as published if it equals ``root``.
    ``proof_sha256`` is the digest of the siblings, from the leaf's up to those of its source.
    """
    members = manifest.source_roots
    top = members.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(_PATH).alias("above"))
    found = _with_paths(manifest.corpus, top).mapInArrow(_paths, f"tree string, block long, above {_PATH}")
    of_source = found.join(members.select(F.col("place").alias("block"), F.col("source"), F.col("digest").alias("subroot")), "block")
    of_source = materialize(of_source.select(F.col("source").alias("tree"), "above", "subroot"), "manifest-paths")
    segments = _with_paths(manifest.sources, of_source.drop("subroot")).select("tree", "block", "leaves", "log", "above")
    documents = manifest.documents.withColumn("block", F.floor(F.col("place") / BLOCK))
    doc_id = manifest.documents.schema["doc_id"].dataType.simpleString()
    proved = documents.groupBy("tree", "block").cogroup(segments.groupBy("tree", "block")).applyInArrow(
        _prove, f"doc_id {doc_id}, tree string, leaf binary, proof_sha256 string, folded_root string"
    )
    root = F.lit(manifest.root).cast("string")
    return proved.join(of_source.select("tree", "subroot"), "tree").select(
        "doc_id", F.lower(F.hex("leaf")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"), root.alias("root"),
        "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"),
    )
