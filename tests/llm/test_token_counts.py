"""Token counts against the tokenizer's own library."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from accrual.llm.token_counts import TokenCounter, count_tokens
from accrual.llm.vocabularies import read_vocabulary

CONTENT = read_vocabulary("word_bpe_49k.json")
LIBRARY = Tokenizer.from_buffer(CONTENT)
COUNTER = TokenCounter(CONTENT)


@settings(max_examples=400, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=40)
       | st.text("aAbeé'stIİΣς 12.<|>́\x1c\x85 \n", max_size=60))
def test_counts_equal_the_library(text):
    assert COUNTER.of_text(text.encode()) == len(LIBRARY.encode(text, add_special_tokens=False))


def test_rows_with_odd_texts(spark):
    texts = [None, "", " ", "don't stop", "x<|endoftext|>y <|startoftext|>", "ab" * 50_000, "don't stop"]
    rows = count_tokens(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                              "doc_id int, text string, n_tokens int"), CONTENT).collect()
    assert [tuple(r) for r in rows] == [
        (i, len((t or "").encode()), len(LIBRARY.encode(t or "", add_special_tokens=False)))
        for i, t in enumerate(texts)]
