"""Fingerprint likeness against exact weighted similarity, and the report on edited texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from accrual.llm.fingerprints import WeightedSampler, fingerprint_report, fingerprints


def _similarity(a, b, n):
    grams = [Counter(tuple(t[i:i + n]) for i in range(max(1, len(t) - n + 1))) for t in (a, b)]
    return sum((grams[0] & grams[1]).values()) / sum((grams[0] | grams[1]).values())


def test_share_of_equal_samples_estimates_weighted_similarity():
    rnd = random.Random(1)
    sign = WeightedSampler(2048, 2)
    for share in (0.1, 0.4, 0.7, 1.0):
        a = [rnd.choice("abcdefghijklmnop") for _ in range(6000)]
        b = a[:int(len(a) * share)] + [rnd.choice("abcdefgh") for _ in range(int(len(a) * (1 - share)))]
        likeness = (sign(" ".join(a).encode()) == sign(" ".join(b).encode())).mean()
        assert abs(likeness - _similarity(a, b, 2)) < 0.05


def test_report_pairs_each_document_with_the_next(spark, scratch):
    texts = {3: "one two three four five six seven", 7: "é" * 9, 8: "", 12: None, 20: "a b", -5: "x" * 50}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in fingerprint_report(spark, scratch).collect()}
    order = sorted(texts)
    assert sorted(rows) == order
    sign = WeightedSampler(128, 5)
    for doc, after in zip(order, order[1:] + order[:1]):
        own, other = texts[doc] or "", texts[after] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + other[:half]
        assert rows[doc].n_chars == len(own)
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc].near_edited == np.mean(sign(own.encode()) == sign(edited.encode()))
        assert rows[doc].near_next == np.mean(sign(own.encode()) == sign(other.encode()))


def test_equal_texts_and_odd_rows(spark):
    rows = [(1, "a b c", 0), (2, "a  b\nc", 0), (None, None, 0), (3, "", 0), (3, "z " * 300_000, 0)]
    got = fingerprints(spark.createDataFrame(rows, "doc_id int, text string, fingerprint int")).collect()
    assert got[0].fingerprint == got[1].fingerprint != got[2].fingerprint == got[3].fingerprint
    assert {len(r.fingerprint) for r in got} == {512}
