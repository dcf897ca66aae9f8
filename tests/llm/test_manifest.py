"""Roots and proofs against a plain tree built in memory."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from accrual.llm.manifest import folded, manifest, row_digest, siblings

SCHEMA = "source string, doc_id bigint, text string, path int"


def _sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root of ``nodes`` and, for each, its siblings from the bottom up."""
    proofs, place = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at - at % 3
            proofs[i] += "".join(n for j, n in enumerate(nodes[first:first + 3], first) if j != at)
        nodes = [_sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        place = [at // 3 for at in place]
    return nodes[0], proofs


def _leaf(*values):
    return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_proofs_equal_a_plain_tree(spark):
    draw = random.Random(11)
    rows = [(draw.choice([None, "", "a", "a", "a", "é", "z"]), draw.choice([None, *range(400)]), draw.choice([None, "", "ü\n", "x y"]), 1)
            for _ in range(500)]
    rows += [("lone", 3, "by itself", 1)] + rows[:9]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))
    found = manifest(docs).withColumn("folded", folded(F.col("leaf"), F.col("path")))
    got = sorted(((r.source, r.doc_id, r.text, r.leaf, r.subroot, r.root, r.proof) for r in
                  found.withColumn("proof", siblings(F.col("path"))).collect()), key=str)
    trees = {}
    for source in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == source), key=lambda r: (r[1] is not None, r[1] or 0, _leaf(r[1], r[2])))
        trees[source] = own, *_tree([_leaf(r[1], r[2]) for r in own])
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, upper = _tree([trees[s][1] for s in names])
    expected = [(*r[:3], _leaf(r[1], r[2]), trees[s][1], root, proof + upper[i])
                for i, s in enumerate(names) for r, proof in zip(trees[s][0], trees[s][2])]
    assert got == sorted(expected, key=str)
    assert {r.folded == r.root for r in found.collect()} == {True}


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([("a", 1, "x", 1)], SCHEMA).withColumn("leaf", row_digest(F.col("text")))
    only = manifest(docs).first()
    assert only.root == only.subroot == only.leaf == _leaf("x") and only.path == []
    assert manifest(docs.limit(0)).count() == 0
