"""Piece ids against the SentencePiece library, whole and split into parts."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from accrual.llm.pieces import PieceEncoder, decode, edge_states, encode, piece_report
from accrual.llm.vocabularies import read_vocabulary

CONTENT = read_vocabulary("piece_bpe_32k.model")
TOOL = PieceEncoder(CONTENT)
TEXTS = st.text(st.characters(exclude_categories=["Cs"]), max_size=40) | st.text("aenrst é▁.,\n1", max_size=80)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_ids_equal_the_library(text):
    ids = np.frombuffer(TOOL.whole(TOOL.model.normalize(text)), "<i4").tolist()
    assert ids == TOOL.model.encode(text)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_chunks_join_to_the_ids_of_the_whole(text, size):
    line = TOOL.model.normalize(text)
    if not line:
        return
    places = [*range(0, len(line), size), len(line)]
    spans = list(zip(places, places[1:]))
    states = edge_states([TOOL.matrix(line, a, b) for a, b in spans])
    parts = [TOOL.chunk(line, a, b, states[k], states[k + 1]) for k, (a, b) in enumerate(spans)]
    assert np.frombuffer(b"".join(parts), "<i4").tolist() == TOOL.model.encode(text)


def test_long_texts_round_trip_in_parts(spark):
    texts = [None, "", " ", "Hello  world\n", "läßt uns 😀 gehen " * 400, "unbroken" * 900, " " * 5000, "a b", "a b"]
    docs = spark.createDataFrame([(i % 8, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    encoded = encode(docs, CONTENT, chunk=1000)
    ids: dict = {}
    for r in sorted(encoded.collect(), key=lambda r: (r.doc_id, r.part)):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<i4").tolist())
    assert ids == {i: TOOL.model.encode(t or "") for i, t in enumerate(texts[:8])} | {0: TOOL.model.encode("a b")}
    read: dict = {}
    for r in sorted(decode(encoded, CONTENT).collect(), key=lambda r: (r.doc_id, r.part)):
        read[r.doc_id] = read.get(r.doc_id, "") + r.text
    assert read == {i: t or "" for i, t in enumerate(texts[:8])} | {0: "a b"}


def test_report_decodes_to_what_the_library_decodes(spark, scratch):
    texts = [None, "", "  two  blanks ", "läßt uns 😀 gehen\n", "a b", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: (r.n_pieces, r.n_chars, r.text_sha256) for r in piece_report(spark, scratch).collect()}
    expected = {}
    for i, text in enumerate(texts):
        ids = TOOL.model.encode(text or "")
        read = TOOL.model.decode(ids)
        expected[i] = (len(ids), len(read), hashlib.sha256(read.encode()).hexdigest())
    assert rows == expected
    assert decode(encode(docs.limit(0), CONTENT), CONTENT).count() == 0
