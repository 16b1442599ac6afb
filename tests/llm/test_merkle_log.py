"""Manifests against trees built level by level, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from taxonspark.llm.merkle_log import FANOUT, check_documents, digest_of, postorder_log, postorder_position, tree_height, write_manifest
from taxonspark.session import new_output_dir


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + FANOUT])) for i in range(0, len(out[-1]), FANOUT)])
    return out


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 257, 300])
def test_positions_address_every_node_of_a_log(leaves):
    nodes = [digest(str(i)) for i in range(leaves)]
    height = tree_height(leaves)
    log = postorder_log([bytes.fromhex(n) for n in nodes], height)
    for level, row in enumerate(levels(nodes)):
        for index, node in enumerate(row):
            at = 32 * postorder_position(level, index, leaves, height)
            assert log[at : at + 32].hex() == node
    assert len(log) == 32 * sum(map(len, levels(nodes)))


def fields(row) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def test_only_changed_documents_fail(spark):
    # One source has several builders' worth of rows; others have one row, no name, or an empty one.
    rows = [(i, "big", f"text {i}") for i in range(700)] + [(900, None, None), (901, "", ""), (902, "é", "ü"), (902, "é", "ü"), (None, "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit("ignored"))
    changed = {5, 699, 902}
    leaf = digest_of(*[F.col(c) for c in ("doc_id", "source", "text")])
    other = digest_of(F.col("doc_id"), F.col("source"), F.lit("other"))
    presented = F.when(F.col("doc_id").isin(*changed), other).otherwise(leaf)
    got = check_documents(write_manifest(docs.select("doc_id", "source", "tree", leaf.alias("leaf"), presented.alias("presented")), new_output_dir(spark, "test"))).collect()

    by_source: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        by_source.setdefault(row[1], []).append((row[0], digest(fields(row))))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    roots = [levels([d for _, d in by_source[s]])[-1][0] for s in sources]
    root = levels(roots)[-1][0]
    want = sorted((str(i), d, roots[n], root, i not in changed) for n, s in enumerate(sources) for i, d in by_source[s])
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["verified"]) for r in got) == want
    assert all((r["folded_root"] == root) == r["verified"] for r in got)


def test_an_empty_table_has_no_root(spark):
    leaves = spark.createDataFrame([], "doc_id long, source string, leaf binary")
    manifest = write_manifest(leaves, new_output_dir(spark, "test"))
    assert manifest.root is None
    assert check_documents(manifest).collect() == []
