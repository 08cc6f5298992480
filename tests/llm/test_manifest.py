"""The Merkle manifest against trees built level by level. All documents are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from setlist.llm.manifest import OpenTree, fold, folded_root, grown, leaf_digest, merkle_manifest, witness_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def plain_leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    values = (doc_id, source, lang, n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13, 64, 100])
def test_appending_gives_roots_and_witnesses(size):
    leaves, tree = [digest(str(i)) for i in range(size)], OpenTree()
    for leaf in leaves:
        tree.append(leaf)
    root = tree.close()
    assert root == plain_root(leaves)
    assert all(fold(leaves[i], i, size, bytes(tree.witnesses[i])) == root for i in range(size))


@pytest.mark.parametrize("height", [1, 2, 5])
def test_blocks_of_any_height_give_one_tree(spark, tmp_path, height):
    sizes = {"a": 1, "b": 7, "c": 33}
    nodes = [(t, i, n, digest(t, str(i))) for t, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(nodes, "tree string, place long, size long, digest string")
    for r in grown(df, str(tmp_path / "trees"), height).collect():
        assert r.top == plain_root([digest(r.tree, str(i)) for i in range(r.size)])
        assert fold(r.digest, r.place, r.size, bytes(r.witness)) == r.top


def test_manifest_of_odd_rows(spark):
    """Nulls, an equal row twice, and further columns with names that the manifest uses."""
    rows = [(i, f"text {i}" * (i % 5), ("en", "de", None)[i % 3], "web", i, "x", "y") for i in range(20)]
    rows += [(99, None, None, None, None, "x", "y"), (7, "same", "fr", "", 4, "x", "y")]
    rows += [rows[-1], (None, "é", "fr", "web", 1, "x", "y")]
    manifest = merkle_manifest(spark.createDataFrame(rows, SCHEMA))
    found = manifest.select("*", folded_root("leaf", "witness").alias("folded")).collect()
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(row[2], []).append(plain_leaf(row))
    order = sorted(trees, key=lambda lang: (lang is not None, lang or ""))
    root = plain_root([plain_root(trees[lang]) for lang in order])
    assert sorted(r.leaf for r in found) == sorted(leaf for leaves in trees.values() for leaf in leaves)
    assert {r.root for r in found} == {r.folded for r in found} == {root}


def test_changed_row_misses_the_root(spark):
    docs = spark.range(10).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("text"), F.lit("en").alias("lang"),
        F.lit("web").alias("source"), F.lit(1).alias("n_chars"),
    )
    later = leaf_digest(["doc_id", "source", "lang", F.col("n_chars") + (F.col("doc_id") % 2), "text"])
    manifest = merkle_manifest(docs.withColumn("later", later), carry=["later"])
    found = manifest.select("doc_id", (folded_root("later", "witness") == F.col("root")).alias("sound"))
    assert {r.doc_id: r.sound for r in found.collect()} == {i: i % 2 == 0 for i in range(10)}


def test_single_and_no_document(spark):
    row = (1, "only", "en", "web", 4, "x", "y")
    found = merkle_manifest(spark.createDataFrame([row], SCHEMA)).select(
        "leaf", "subroot", "root", witness_digest().alias("proof")
    ).first()
    assert tuple(found) == (plain_leaf(row),) * 3 + (digest(""),)
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
