"""Quality scores on held-out labels, and odd inputs."""

from __future__ import annotations

import numpy as np
import pytest

from accrual.llm.quality import class_prior, fold, quality_report, quality_scores


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.8, 0.95])
def test_prior_is_found_without_bad_examples(prior):
    rnd = np.random.default_rng(4)
    good = lambda n: rnd.normal(1.5, 1, (n, 5))
    n = int(8000 * prior)
    unlabelled = rnd.permutation(np.vstack([good(n), rnd.normal(-1.5, 1, (8000 - n, 5))]))
    assert class_prior(good(3000), unlabelled) == pytest.approx(prior, abs=0.05)


def test_held_out_accuracy(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = (quality_report(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id").collect())
    good = [r.predicted for r in rows if r.quality]
    bad = [r.predicted for r in rows if not r.quality]
    assert sum(good) > 0.99 * len(good) > 500
    assert sum(bad) < 0.1 * len(bad) > 5


def test_odd_rows(spark):
    # texts made up for the test
    docs = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (1, "A fine text, " * 9, "x"),
                                  (2, "x" * 1_000_000, "x"), (3, "$$ || " * 50, "x")],
                                 "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (3, 0), (None, None)], "doc_id bigint, quality int")
    every = fold(4) >= 0
    scores = [r.score for r in quality_scores(docs, labels, every).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in quality_scores(docs, labels.limit(0), every).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels, every).count() == 0
