"""Counts against plain ones, estimates against a plain search text by text, and verdicts on labelled texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import exp, log

import pytest

from accrual.llm.rules import LEAST_ON_GOOD, estimated, judged, rule_report


def _counts(text):
    text = text or ""
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_ones(spark):
    draw = random.Random(13)
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e a b c d e", "x " * 5000, "\x0b\x0c<>\r\né ü\n\n", "Z" * 300_000,
             "a b c", "same line\nsame line\n same line\nsame line"]
    texts += ["".join(draw.choice(["a ", "b ", "cé ", "\n", "d# ", "  "]) for _ in range(draw.randrange(90))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)] + [(0, None, "mine"), (None, "one", "mine")],
                                 "doc_id int, text string, n_words string")
    got = sorted((r.doc_id if r.doc_id is not None else 999, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                 for r in judged(docs).collect())
    assert got == sorted([(i, *_counts(t)) for i, t in enumerate(texts)] + [(0, *_counts("")), (999, *_counts("one"))])
    assert judged(docs.limit(0)).count() == 0


def test_estimates_equal_a_plain_search(spark):
    draw = random.Random(14)
    rules = ["a", "b", "c", "d"]
    texts = []
    for _ in range(900):
        bad = draw.random() < 0.3
        texts.append(tuple(0 if draw.random() < 0.1 else -1 if draw.random() < (0.7 if bad else 0.005) else 1 for _ in rules))
    table = spark.createDataFrame([(*votes, n) for votes, n in Counter(texts).items()], [*rules, "n"])
    prior, accuracy = 0.7, [(LEAST_ON_GOOD, 0.2)] * 4
    for _ in range(6):
        good = []
        for votes in texts:
            odds = log(prior / (1 - prior)) + sum(
                0 if not v else log(g / (1 - b)) if v > 0 else log((1 - g) / b) for v, (g, b) in zip(votes, accuracy))
            good.append(1 / (1 + exp(-odds)))
        prior = (sum(good) + 7) / (len(texts) + 10)
        for i in range(4):
            cast = [(v[i], g) for v, g in zip(texts, good) if v[i]]
            on_good = max((sum(g for v, g in cast if v > 0) + 9.9) / (sum(g for _, g in cast) + 10), LEAST_ON_GOOD)
            on_bad = (sum(1 - g for v, g in cast if v < 0) + 2) / (sum(1 - g for _, g in cast) + 10)
            accuracy[i] = on_good, max(on_bad, 1 - on_good)
    got = estimated(table, rules, rounds=6)
    assert got[0] == pytest.approx(prior) and [a for r in rules for a in got[1][r]] == pytest.approx([a for p in accuracy for a in p])
    assert 0.6 < estimated(table, rules)[0] < 0.8


def test_verdicts_on_labelled_texts(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = rule_report(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality and not r.base_failed]
    bad = [r.kept for r in rows if not r.quality]
    assert sum(good) > 0.99 * len(good) > 1000 and sum(bad) < 0.05 * len(bad)
