"""Personal data against Python's regular expressions, and terms that disclose it.

All addresses, numbers and names here are made up for the test.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from accrual.llm.personal_data import personal_spans, sanitised

KINDS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
SCHEMA = "doc_id bigint, text string, spans string"


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _expected(text):
    out = []
    for rank, (kind, pattern) in enumerate(KINDS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and _luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


def test_spans_equal_plain_regular_expressions(spark):
    rnd = random.Random(8)
    parts = ["a@b.c", "x.y+z@mail.example", "_", "@", ".", "1.2.3.4", "255.0.0256.1", "300.1.1.1", "é", "😀",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "+1 (555) 010-9999", "+44", " ",
             "7", "-", "%", "\n", "+", "0", "word "]
    texts = [None, "", "9" * 60_000, "a" * 60_000, "a@b" + ".c" * 30_000, "+1" + " (" * 30_000 + "2",
             "1.2.3.4.5.6.7.8", "a@b.c_d@e.f@g.h"]
    texts += ["".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    rows = personal_spans(docs).collect()
    got = {r.doc_id: [(s["start"], s["rank"], s["end"], s["kind"]) for s in r.spans if s["kind"] != "term"]
           for r in rows}
    assert got == {i: _expected(t) for i, t in enumerate(texts)}


def test_terms_that_give_a_value_away_are_generalised(spark):
    rnd = random.Random(9)
    filler = lambda: " ".join(f"{rnd.choice('abcdef')}{rnd.choice('ghijkl')}word" for _ in range(12))
    rows = [(i, f"{filler()} call Zanthippe at zan@mail.example {filler()}", "") for i in range(8)]
    rows += [(100 + i, f"{filler()} call someone at home {filler()}", "") for i in range(3000)]
    rows += [(None, None, ""), (5, rows[5][1], ""), (5, "other text", "")]
    cleaned = sanitised(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(cleaned) == len(rows) and cleaned[0].asDict().keys() == {"doc_id", "text", "spans"}
    for r in cleaned:
        assert "anthippe" not in (r.text or "") and "zan@" not in (r.text or "")
        if r.doc_id is not None and r.doc_id >= 100:
            assert "<" not in r.text
    assert sum("call <term> at <email> " in (r.text or "") for r in cleaned) == 9


def test_disclosing_terms_go_from_documents_without_the_value(spark):
    rows = [(i, f"ask Zanthippe{i % 2 * ' please'} at zan@mail.example about {'abcdefgh'[i] * 5}", "") for i in range(8)]
    rows += [(50, "a letter to zanthippe", "")]
    rows += [(100 + i, "ask someone at home about a letter to nobody please", "") for i in range(3000)]
    cleaned = {r.doc_id: r.text for r in sanitised(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert cleaned[50] == "a letter to <term>"
    assert cleaned[100] == rows[-1][1]


def test_short_and_distant_names_are_generalised(spark):
    far = " ask about a letter" * 20
    rows = [(i, f"Kim writes {far} at kim@mail.example about {'abcdefgh'[i] * 5} {far} 王明", "") for i in range(8)]
    rows += [(100 + i, f"someone writes at home {far} {'abcdefgh'[i % 8] * 5}", "") for i in range(3000)]
    cleaned = {r.doc_id: r.text for r in sanitised(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert cleaned[2] == f"<term> writes {far} at <email> about ccccc {far} <term>"
    assert cleaned[100] == rows[8][1]


def test_copies_of_a_text_count_once_on_both_sides(spark):
    rows = [(10 * i + k, f"ask Zanthippe at zan@mail.example about {'abcde'[i] * 5}", "") for i in range(5) for k in (0, 1)]
    rows += [(100 + i, f"ask someone at home about {'abcde'[i % 5] * 5} {chr(97 + i % 26)} {chr(97 + i // 26 % 26)} "
                       f"{chr(97 + i // 676)}", "") for i in range(3000)]
    cleaned = {r.doc_id: r.text for r in sanitised(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert cleaned[0] == cleaned[1] == "ask <term> at <email> about aaaaa"


def test_names_beside_values_of_one_or_two_documents_are_generalised(spark):
    rows = [(0, "ask Zanthippe at zan@mail.example", ""), (1, "ask Kim at kim@mail.example", ""),
            (2, "someone at home and Kim at kim@mail.example", "")]
    rows += [(100 + i, f"ask someone at home and {chr(97 + i % 26)} {chr(97 + i // 26 % 26)} {chr(97 + i // 676)}", "")
             for i in range(3000)]
    cleaned = {r.doc_id: r.text for r in sanitised(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [cleaned[i] for i in range(3)] == ["ask <term> at <email>", "ask <term> at <email>",
                                              "someone at home and <term> at <email>"]
    assert cleaned[100] == rows[3][1]


def test_terms_of_a_frequent_value_are_generalised(spark):
    mark = lambda i: f"{chr(97 + i % 26)} {chr(97 + i // 26 % 26)} {chr(97 + i // 676)}"
    rows = [(i, f"ask {('Zanthippe', 'someone')[i % 2]} at {('home', 'desk@mail.example')[i % 3 == 0]} {mark(i)}", "")
            for i in range(1500)]
    rows = [(i, t.replace("Zanthippe", "Zanthippe" if "@" in t else "nobody"), s) for i, t, s in rows]
    rows += [(2000, "once at desk@mail.example", "")]
    cleaned = {r.doc_id: r.text for r in sanitised(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert cleaned[0] == f"ask <term> at <email> {mark(0)}"
    assert cleaned[3] == f"ask someone at <email> {mark(3)}"
    assert cleaned[2000] == "once at <email>"  # one text with a frequent value may be chance


def test_empty_table(spark):
    assert sanitised(spark.createDataFrame([], SCHEMA)).count() == 0


def _telling(texts, reach=30):
    """The disclosing terms by a plain loop over all texts."""
    words = lambda text: {w for w in re.split(r"[\W\d_]+", text.lower()) if w}
    documents, holders, copies = Counter(), Counter(), Counter(texts)
    shown, together, near = defaultdict(set), Counter(), set()
    for text, n in copies.items():
        spans = [(a, b) for a, _, b, _ in _expected(text)]
        values = {text[a:b] for a, b in spans}
        beside = {m[0].lower() for m in re.finditer(r"[^\W\d_]+", text) for a, b in spans
                  if a - reach <= m.start() and m.end() <= a or b <= m.start() and m.end() <= b + reach}
        documents.update({w: n for w in words(text)})
        holders.update({v: n for v in values})
        for value in values:
            for word in words(text):
                shown[word, value].add(text)
                together[word, value] += n
                near |= {(word, value)} if word in beside else set()
    passed = {}
    for (word, value), seen in shown.items():
        part, known = together[word, value] / documents[word], holders[value] / len(texts)
        told = math.log2((len(seen) + known) / (len(seen) / part + 1) / known)
        if part >= 0.8 and told >= 0.8 * -math.log2(known) and told * len(seen) >= 8:
            passed[word, value] = len(seen)
    return {word for (word, value), n in passed.items() if (word, value) in near
            or n >= 2 ** (sum(v == value and m >= n for (_, v), m in passed.items()) - 1)}


def test_terms_equal_a_plain_loop_and_rare_words_stay(spark):
    rnd = random.Random(10)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rare = lambda: "".join(rnd.choices(letters, k=9))
    common = [rare() for _ in range(300)]
    prose = lambda n: " ".join(rare() if rnd.random() < 0.1 else rnd.choice(common) for _ in range(n))
    texts, names = [prose(60) for _ in range(2500)], []
    for i in range(60):
        names.append("Name" + rare())
        for _ in range(rnd.randrange(1, 4)):
            texts.append(f"{prose(80)} write to {names[-1]} at {names[-1][4:]}@mail.example {prose(80)}")
    texts += texts[-20:] + [f"{texts[-1]} {rare()}" for _ in range(5)]
    rows = personal_spans(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    found = {s["value"].lower() for r in rows for s in r.spans if s["kind"] == "term"}
    assert found == _telling(texts)
    assert sum(name.lower() in found for name in names) > 0.9 * len(names)
    changed = sum(s["kind"] == "term" and s["value"] not in names for r in rows for s in r.spans)
    assert changed < 0.01 * sum(len(t.split()) for t in texts if "@" in t)


def test_repeated_rows_are_returned_each(spark):
    docs = spark.createDataFrame([(1, "a@b.example", ""), (1, "a@b.example", ""), (None, None, ""), (None, None, "")], SCHEMA)
    assert sorted(len(r.spans) for r in personal_spans(docs).collect()) == [0, 0, 1, 1]
    assert [r.text for r in sanitised(docs).where("doc_id = 1").collect()] == ["<email>"] * 2
