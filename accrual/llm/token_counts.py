"""Count tokens without producing them: byte-pair merging over a heap and a linked list.

A word starts as one symbol per byte. The adjacent pair of lowest rank is merged again and
again: a heap holds the pairs, a linked list the neighbours. The number of tokens is the
number of symbols less the number of merges. Texts repeat their words, so each task keeps
the counts of words it has seen, within a bound.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accrual.llm.vocabularies import read_vocabulary
from accrual.llm.words import slices, words_of

#: Words whose counts a task remembers before it starts afresh, and the longest such word.
REMEMBERED, LONGEST = 500_000, 64


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain after all merges; ``symbols`` is used up."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if symbols[i] != pair[0] or j == end or symbols[j] != pair[1]:
            continue  # one of the two has been merged meanwhile
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        merges += 1
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            if (rank := ranks.get(new := (symbols[i], symbols[k]))) is not None:
                heappush(heap, (rank, i, new))
        if (h := before[i]) >= 0 and (rank := ranks.get(new := (symbols[h], symbols[i]))) is not None:
            heappush(heap, (rank, h, new))
    return end - merges


class TokenCounter(dict):
    """Tokens per run of non-blank characters, by a ``tokenizer.json`` file that drops white space."""

    def __init__(self, content: bytes):
        super().__init__()
        model = json.loads(content)
        self.rules = Tokenizer.from_buffer(content)
        self.suffix = model["model"]["end_of_word_suffix"] or ""
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank
                      for rank, m in enumerate(model["model"]["merges"])}
        self.special = re.compile("|".join(re.escape(t["content"]) for t in model["added_tokens"]) or "(?!)")

    def __missing__(self, run: bytes) -> int:
        text = run.decode()
        if text.isascii() and text.isalpha():
            count = self.of_word(text.lower())
        else:
            parts = self.special.split(text)
            words = (word for part in parts if part for word, _ in self.rules.pre_tokenizer
                     .pre_tokenize_str(self.rules.normalizer.normalize_str(part)))
            count = len(parts) - 1 + sum(map(self.of_word, words))
        if len(run) <= LONGEST:
            self[run] = count
        return count

    def of_word(self, word: str) -> int:
        return merged_length([*word[:-1], word[-1] + self.suffix], self.ranks)

    def of_text(self, text: bytes | None) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, words_of(text)))


@lru_cache(maxsize=2)
def counter_of(content: bytes) -> TokenCounter:
    """One counter per tokenizer file and Python process, so that tasks share what it remembers."""
    return TokenCounter(content)


def count_tokens(docs: DataFrame, vocabulary: bytes, doc_id: str = "doc_id", text: str = "text"
                 ) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` per row; a null text counts as empty.

    Special tokens written out in a text count as one token each, as the tokenizer's
    library takes them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(vocabulary)
        for batch in slices(batches, "text"):
            texts = [value.as_py() or b"" for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([*map(len, texts)], pa.int64()),
                 pa.array([*map(counter.of_text, texts)], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def token_count_report(spark, source_dir: str) -> DataFrame:
    """Token counts of all ``documents`` and whether they exceed a context of 2048 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return (count_tokens(docs, read_vocabulary("word_bpe_49k.json"))
            .withColumn("over_limit", F.col("n_tokens") > 2048))
