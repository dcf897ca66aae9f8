"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else counts as a word boundary. Training sums the
n-grams per language over all rows given; the result is one table of languages by buckets,
whose size does not depend on the corpus, and which is broadcast as log-probabilities.
Scoring counts the buckets of each text and multiplies the sparse counts of many texts with the
table at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.llm.words import slices

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"
#: Characters of a text read at once, and sparse counts multiplied at once.
PIECE = 1 << 17
#: Languages counted in one task at once; what it has for more is passed on first.
MOST_LANGUAGES = 64


def ngram_buckets(text: str, buckets: int) -> np.ndarray:
    """The bucket of every character n-gram (one to three) of a text; ``buckets`` is a power of two."""
    line = f" {NOT_LETTERS.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, np.int64)
    two = codes[:-1] * np.uint64(0x1F123BB5) + codes[1:]
    three = two[:-1] * np.uint64(0x1F123BB5) + codes[2:] + np.uint64(1 << 40)
    keys = np.concatenate([codes[1:-1], two + np.uint64(1 << 41), three])
    shift = np.uint64(64 - buckets.bit_length() + 1)
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64)


def bucket_counts(text: str, buckets: int) -> np.ndarray:
    """How often each bucket occurs in a text.

    It is read in pieces of :data:`PIECE` characters, so memory does not grow with the text; the
    edge of a piece counts as a word boundary.
    """
    counts = np.zeros(buckets, np.int64)
    for start in range(0, len(text), PIECE):
        counts += np.bincount(ngram_buckets(text[start:start + PIECE], buckets), minlength=buckets)
    return counts


def log_likelihoods(texts: list[str], table: np.ndarray) -> np.ndarray:
    """One row per text, one column per language: log-probability of the text with the language."""
    buckets = len(table) - 1
    totals = np.tile(table[-1], (len(texts), 1))
    rows, used, times = [], [], []

    def multiply() -> None:
        places, counts = np.concatenate(used), np.concatenate(times)
        starts = np.cumsum([0, *map(len, used[:-1])])
        totals[rows] += np.add.reduceat(table[places] * counts[:, None], starts)
        for part in (rows, used, times):
            part.clear()

    for row, text in enumerate(texts):
        counts = bucket_counts(text, buckets)
        found = np.flatnonzero(counts)
        if len(found):
            rows.append(row)
            used.append(found)
            times.append(counts[found])
        if sum(map(len, used)) > PIECE:
            multiply()
    if rows:
        multiply()
    return totals


def train(examples: DataFrame, buckets: int = 1 << 16, lang: str = "lang", text: str = "text"
          ) -> tuple[list[str], np.ndarray]:
    """The languages and their log-probabilities: the n-gram table and, last, the priors.

    Uses every row of ``examples`` whose language and text are set. What reaches the driver
    is bounded by ``buckets`` per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for name, own in totals.items():
                used = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used),
                                                  pa.array(own[used])], names=["lang", "bucket", "n"])
            totals.clear()

        for batch in slices(batches, "text"):
            for name, value in zip(*(column.to_pylist() for column in batch.columns)):
                if name not in totals and len(totals) == MOST_LANGUAGES:
                    yield from counted()
                own = totals.setdefault(name, np.zeros(buckets + 1, np.int64))
                own[:buckets] += bucket_counts(value, buckets)
                own[buckets] += 1
        yield from counted()

    rows = examples.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    sums = (rows.mapInArrow(count, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(sums["lang"].unique())
    table = np.zeros((buckets + 1, len(names)))
    table[sums["bucket"], np.searchsorted(names, sums["lang"])] = sums["n"]
    grams, texts = table[:buckets] + 0.5, table[buckets:]
    return names, np.log(np.vstack([grams / grams.sum(axis=0), texts / texts.sum()])) if names else table


def identify(docs: DataFrame, names: list[str], table: np.ndarray, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language and its probability.

    A text that is null or has no letter, or a model without languages, gives ``und`` with
    score 0. Ties go to the first language by name. Repeated rows are returned each.
    """
    model = docs.sparkSession.sparkContext.broadcast(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column(1).to_pylist()
            best, chance = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            judged = [i for i, t in enumerate(texts) if names and t and any(map(str.isalpha, t))]
            if judged:
                totals = log_likelihoods([texts[i] for i in judged], model.value)
                best[judged] = np.array(names, object)[totals.argmax(axis=1)]
                chance[judged] = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()),
                                              pa.array(chance, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def language_report(spark, source_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from two thirds of them by a hash of ``doc_id``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify(docs, *train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
