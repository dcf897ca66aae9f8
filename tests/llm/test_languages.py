"""Language identification on held-out documents and odd texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from accrual.llm.languages import PIECE, identify, language_report, log_likelihoods, ngram_buckets, train


def test_held_out_accuracy(spark, data_dir):
    lang = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = language_report(spark, f"{data_dir}/sf0.01").where("held_out").join(lang, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) > 200


def test_odd_texts_and_empty_training(spark):
    known = spark.createDataFrame([("aa", "the cat and the dog"), ("bb", "öl über straße"), (None, "x"),
                                   ("aa", None), ("bb", "")], "lang string, text string")
    texts = [None, "", "123 !!", "the dog", "ÜBER", "the " * 200_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string")
    rows = identify(docs, *train(known)).collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "aa", "bb", "aa"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in identify(docs, *train(known.limit(0))).collect()} == {"und"}
    assert identify(docs.limit(0), *train(known)).count() == 0


def test_scores_equal_a_plain_naive_bayes(spark):
    rnd = random.Random(3)
    word = lambda letters: "".join(rnd.choices(letters, k=rnd.randrange(1, 8)))
    text = lambda letters: " ".join(word(letters) for _ in range(rnd.randrange(1, 12)))
    known = [(lang, text(letters)) for lang, letters in (("aa", "abcdeé"), ("bb", "cdefgh")) for _ in range(30)]
    known += [(f"x{i}", "q") for i in range(70)]
    names, table = train(spark.createDataFrame(known, "lang string, text string"), buckets=256)
    counts = {name: Counter() for name, _ in known}
    for name, value in known:
        counts[name].update(ngram_buckets(value, 256).tolist())
    texts = [text("abcdefgh") for _ in range(50)]
    plain = [[math.log(sum(lang == name for lang, _ in known) / len(known))
              + sum(math.log((counts[name][b] + 0.5) / (counts[name].total() + 128)) for b in ngram_buckets(value, 256))
              for name in names] for value in texts]
    assert names == sorted(counts)
    assert log_likelihoods(texts, table) == pytest.approx(np.array(plain))


def test_long_texts_are_read_whole():
    table = np.log(np.random.default_rng(1).dirichlet(np.ones(257), 3).T)
    unit = "ab cde " * (PIECE // 7) + " " * (PIECE % 7)
    once, thrice = log_likelihoods([unit, unit * 3], table) - table[-1]
    assert thrice == pytest.approx(3 * once)
