"""Linked embeddings against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from accrual.llm import embeddings
from accrual.llm.embeddings import hadamard, near_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int, n_links string"


def _expected(rows, threshold=0.98):
    usable = [r for r in rows if r[1] and r[2] is not None and None not in r[1]
              and np.isfinite(r[1]).all() and np.any(r[1])]
    links = {r[0]: set() for r in rows}
    x = np.array([r[1] for r in usable], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for i, j in zip(*np.nonzero(x @ x.T >= threshold)):
        if i != j and usable[i][2] == usable[j][2]:
            links[usable[i][0]].add(usable[j][0])
    out = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            if (at := todo.pop()) not in out:
                out[at] = start
                todo += links[at]
    return {k: (len(links[k]), out[k], out[k] == k) for k in links}


@pytest.mark.parametrize("cell", [4096, 8])
def test_links_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(embeddings, "CELL", cell)
    rnd = np.random.default_rng(3)
    rows, centres = [], rnd.normal(size=(40, 24))
    for i in range(500):
        v = centres[i % 40] + rnd.normal(size=24) * rnd.choice([0, 0.02, 0.5])
        rows.append((i, v.astype(np.float32).tolist(), int(i % 3), "own"))
    rows += [(900, None, 1, ""), (901, [0.0] * 24, 1, ""), (902, [None] + [1.0] * 23, 1, ""), (903, [], 1, ""),
             (904, [float("nan")] * 24, 1, ""), (905, rows[3][1], None, ""), (906, rows[3][1], 0, "")]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in near_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _expected(rows)


def test_recall_close_to_the_threshold(spark):
    rnd = np.random.default_rng(5)
    base = rnd.normal(size=(1500, 64))
    x = np.concatenate([base, base + 0.19 * rnd.normal(size=base.shape)]).astype(np.float32)
    rows = [(i, v.tolist(), 1, "") for i, v in enumerate(x)]
    expected = {k: v[0] for k, v in _expected(rows).items()}
    got = {r.vec_id: r.n_links for r in near_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[k] <= expected[k] for k in expected)
    assert sum(got.values()) >= 0.99 * sum(expected.values()) > 1000


def test_lengths_may_mix_over_several_batches(spark):
    rnd = np.random.default_rng(7)
    base = rnd.normal(size=(100, 64))
    rows = [(i, v.tolist(), 1, "") for i, v in enumerate(np.concatenate([base, base + 0.001 * rnd.normal(size=base.shape)]))]
    rows += [(1000 + i, rnd.normal(size=100).tolist(), 1, "") for i in range(10)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "10")
    try:
        got = {r.vec_id: r.n_links for r in near_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {r[0]: int(r[0] < 1000) for r in rows}


def test_rotation_keeps_lengths_and_empty_table(spark):
    x = np.random.default_rng(1).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(x)), x)
    assert near_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
