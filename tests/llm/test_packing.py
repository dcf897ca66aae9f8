"""Packed sequences hold every id once, within all capacities, in few sequences."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from accrual.llm.packing import best_fit, pack, packed_documents, tokenized_pieces
from accrual.llm.vocabularies import read_vocabulary

VOCABULARY = "byte_bpe_50k.json"


def test_pieces_equal_the_tokenizer_and_fill_sequences_without_gaps(spark):
    rnd = random.Random(7)
    texts = [None, "", "  ", "a<|endoftext|>b", "é\n\n  x", "z" * 5000, " " * 3000, "it's 12 o'clock"]
    texts += [" ".join(rnd.choice(["the", "Über", "cat,", "42", "\n"]) for _ in range(rnd.randrange(3000)))
              for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3])], "doc_id int, text string")
    rows = packed_documents(docs.withColumn("offset", docs.doc_id), read_vocabulary(VOCABULARY), 256).collect()
    tokenizer = Tokenizer.from_buffer(read_vocabulary(VOCABULARY))
    expected = []
    for doc, text in [*enumerate(texts), (3, texts[3])]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        first = len(ids) % 256 or 256
        cuts = [0, *range(first, len(ids), 256)]
        expected += [(doc, k, a, len(ids[a:b]), zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                     for k, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(ids)]))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 256 + 1


def test_a_million_blanks_in_a_row(spark):
    text = "a" + " " * 1_100_000 + "b"
    got = tokenized_pieces(spark.createDataFrame([(1, text)], "doc_id int, text string"), read_vocabulary(VOCABULARY))
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in got.orderBy("piece").collect()])
    assert ids.tolist() == Tokenizer.from_buffer(read_vocabulary(VOCABULARY)).encode(text).ids + [0]


def test_every_capacity_holds():
    lengths = np.sort(np.random.default_rng(1).integers(1, 100, 500))[::-1]
    bins, offsets = best_fit(lengths, 100, 4, 5000 + 99 ** 2)
    assert np.bincount(bins, weights=lengths).max() <= 100
    assert np.bincount(bins).max() <= 4
    assert np.bincount(bins, weights=lengths ** 2).max() <= 5000 + 99 ** 2
    assert offsets.min() == 0


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "length bigint")).count() == 0
