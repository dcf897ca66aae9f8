"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from accrual.llm.simhash import link_fingerprints, near_duplicates, simhash, spanning_forest

SCHEMA = "doc_id bigint, text string, fingerprint string"


def _plain(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ")
             .replace("\n", " ").split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints, distance):
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_groups_equal_brute_force_with_odd_rows(spark):
    rnd = random.Random(1)
    base = [f"w{rnd.randrange(900)}" for _ in range(400)]
    texts = [None, "", " \t\n", "One", "one", "two words", "É é"]
    for k in range(40):
        words = list(base) if k % 2 else [f"v{rnd.randrange(900)}" for _ in range(rnd.randrange(1, 300))]
        words[rnd.randrange(len(words))] = f"edit{k % 7}"
        texts.append(" ".join(words))
    texts += texts[10:14]
    prints = {i: _plain(t) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    expected = _components(prints, 3)
    assert got == {i: (prints[i], expected[i]) for i in prints}
    assert len(set(expected.values())) < len(texts) - 10


def test_links_join_every_pair_within_the_distance(spark):
    rnd = random.Random(2)
    prints = {rnd.getrandbits(64) for _ in range(60)}
    for value in list(prints)[:40]:
        for flips in (1, 2, 3, 4):
            prints.add(value ^ sum(1 << bit for bit in rnd.sample(range(64), flips)))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in prints]
    for distance, segments in ((3, 2), (3, 4), (2, 2), (0, 2)):
        links = link_fingerprints(spark.createDataFrame(signed, "fingerprint bigint"), distance, segments)
        joined = {v: v for v, in signed}

        def find(x, joined=joined):
            while joined[x] != x:
                x = joined[x]
            return x
        for a, b in links.collect():
            joined[find(a)] = find(b)
        values = [v for v, in signed]
        label = _components({v: v % (1 << 64) for v in values}, distance)
        assert {(find(a) == find(b)) == (label[a] == label[b]) for a in values for b in values} == {True}


def test_empty_table_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c d", ""), (5, "a b c d", ""), (5, "x", "")],
                                                 SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in rows) == [(False, 5), (False, 5), (True, 5)]


def test_long_text_and_forest():
    text = b"tick tock " * 300_000
    assert simhash(text, 3) == simhash(b"tick tock tick tock", 3)  # both shingles, equally often
    chain = np.arange(1000)
    nodes, roots = spanning_forest(chain[:-1], chain[1:])
    assert len(nodes) == 999 and set(roots) == {0}
