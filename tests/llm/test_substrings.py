"""Repeated passages against a direct search over all windows."""

from __future__ import annotations

import random
import re

from accrual.llm.substrings import drop_repeats

SCHEMA = "doc_id bigint, text string, n_words string, _runs string"


def _expected(texts, length):
    seen, out = set(), {}
    for doc in sorted(texts):
        words = re.findall(r"[^ \t-\r]+", texts[doc] or "")
        gone = set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start:start + length])
            if window in seen:
                gone |= set(range(start, start + length))
            seen.add(window)
        out[doc] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    return out


def _check(spark, texts, length=20, gram=6):
    docs = spark.createDataFrame([(d, t, "own", "own") for d, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^ \t-\r]+", r.text or ""))
           for r in drop_repeats(docs, length, gram, counts=True).repartition(3).collect()}
    assert got == _expected(texts, length)
    return got


def test_removed_words_equal_a_search_over_all_windows(spark):
    rnd = random.Random(4)
    passages = [[f"p{rnd.randrange(40)}" for _ in range(rnd.randrange(15, 70))] for _ in range(6)]
    texts = {}
    for doc in range(60):
        words: list[str] = []
        for _ in range(rnd.randrange(0, 6)):
            words += [f"w{rnd.randrange(3000)}" for _ in range(rnd.randrange(0, 30))]
            piece = list(rnd.choice(passages))
            if rnd.random() < 0.5:
                piece[rnd.randrange(len(piece))] = "edit"
            words += piece[rnd.randrange(5):]
        texts[doc] = rnd.choice([" ", "\n", "  ", "\t"]).join(words)
    texts |= {100: None, 101: "", 102: " \n ", 103: "same " * 500, 104: "same " * 19, 105: texts[3],
              106: texts[3], 107: " ".join("abcdefghijklmnopqrstuvwxyz"), 108: "x y " * 40}
    got = _check(spark, texts)
    assert sum(v[1] for v in got.values()) > 1000


def test_few_distinct_words_and_other_lengths(spark):
    rnd = random.Random(6)
    texts = {d: " ".join(rnd.choice("ab") for _ in range(rnd.randrange(90))) for d in range(40)}
    _check(spark, texts, 8, 3)
    _check(spark, texts, 5, 5)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(5, text, "", ""), (5, text, "", ""), (7, text + " tail", "", "")]
    got = sorted((r.doc_id, r.text) for r in drop_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(5, text), (5, text), (7, "tail")]
    nulls = drop_repeats(spark.createDataFrame([(None, text, "", ""), (1, text, "", "")], SCHEMA)).collect()
    assert {(r.doc_id, r.text) for r in nulls} == {(None, text), (1, "")}
    assert drop_repeats(spark.createDataFrame([], SCHEMA), counts=True).count() == 0
