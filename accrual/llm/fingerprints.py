"""Document fingerprints by consistent weighted sampling.

A text is a set of shingles weighted by how often they occur. For every sample, each
shingle draws from gamma and uniform variates that depend only on the shingle, and the one
with the least value wins. Two texts agree in a sample with a probability equal to their
generalised Jaccard similarity (sum of the smaller weights over sum of the larger), so the
share of equal samples estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.llm.substrings import SpanHashes
from accrual.llm.words import hash_words, mixed, slices, words_of

#: Variates are drawn from tables of this many entries, and shingles handled in such blocks.
TABLE, BLOCK = 1 << 16, 1 << 12


class WeightedSampler:
    """Fingerprints of ``samples`` 16-bit numbers over shingles of ``shingle`` words."""

    def __init__(self, samples: int, shingle: int):
        self.shingle = shingle
        uniform = (mixed(np.arange(1, 5 * TABLE + 1, dtype=np.uint64)) / 2.0 ** 64).reshape(5, TABLE) + 2.0 ** -65
        self.step = -np.log(uniform[0] * uniform[1])  # gamma variates of shape 2
        self.level = np.log(-np.log(uniform[2] * uniform[3]))
        self.shift = uniform[4]
        self.single = (self.level - self.step * (1 - self.shift)).astype(np.float32)  # weight 1
        self.factors = mixed(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)

    def __call__(self, text: bytes | None) -> np.ndarray:
        """The fingerprint; texts of fewer words are one shingle, texts without words all zero."""
        words = words_of(text)
        if not words:
            return np.zeros(len(self.factors), np.uint16)
        first = np.arange(max(1, len(words) - self.shingle + 1))
        spans = SpanHashes(hash_words(words)).of(first, np.minimum(first + self.shingle, len(words)))
        terms, weights = np.unique(spans, return_counts=True)
        least = np.full(len(self.factors), np.inf, np.float32)
        winner, place = np.zeros((2, len(self.factors)), np.uint64)
        for at in range(0, len(terms), BLOCK):
            some, weight = terms[at:at + BLOCK], weights[at:at + BLOCK]
            draw = ((some[:, None] * self.factors) >> np.uint64(48)).astype(np.intp)
            value = self.single[draw]
            heavy = np.flatnonzero(weight > 1)
            steps = np.floor(np.log(weight[heavy])[:, None] / self.step[draw[heavy]] + self.shift[draw[heavy]])
            value[heavy] = self.level[draw[heavy]] - self.step[draw[heavy]] * (steps + 1 - self.shift[draw[heavy]])
            best = value.argmin(axis=0)
            found = value[best, np.arange(len(best))]
            lower = found < least
            reached = np.zeros(len(some), np.intp)
            reached[heavy] = np.arange(len(heavy))
            level = np.where(weight[best] > 1, steps[reached[best], np.arange(len(best))] if len(heavy) else 0, 0)
            least[lower], winner[lower], place[lower] = found[lower], some[best][lower], level[lower]
        return (mixed(winner + place) >> np.uint64(48)).astype(np.uint16)


@lru_cache(maxsize=4)
def sampler(samples: int, shingle: int) -> WeightedSampler:
    """One sampler per Python process and setting."""
    return WeightedSampler(samples, shingle)


def as_text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, samples: int = 128, shingle: int = 5, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (four hex digits per sample) for every row of ``docs``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [as_text(sampler(samples, shingle)(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {kind}, fingerprint string")


def in_reading_order(docs: DataFrame) -> DataFrame:
    """``docs`` in ranges of ``doc_id``, each sorted and followed by the first row of the next.

    Adds ``range`` and ``follower``, which is 1 for the extra row; after the last range
    comes the first. ``doc_id`` is a unique whole number. Only the ranges' first ids, one
    per shuffle partition, reach the driver.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low, marks = docs.agg(F.min("doc_id"), F.percentile_approx(
        "doc_id", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()
    starts = sorted({low, *(marks or [])} - {None}) or [0]
    own = F.size(F.filter(F.array(*(F.lit(s).cast("bigint") for s in starts)), lambda s: s <= F.col("doc_id"))) - 1
    places = F.when(F.col("doc_id").isin(starts), F.array(own, F.pmod(own - 1, F.lit(len(starts))))
                    ).otherwise(F.array(own))
    return (docs.select("*", F.posexplode(places).alias("follower", "range"))
            .repartition(len(starts), "range").sortWithinPartitions("range", "follower", "doc_id"))


def fingerprint_report(spark, source_dir: str, samples: int = 128, shingle: int = 5) -> DataFrame:
    """Fingerprints of all ``documents`` and how they follow an edit.

    The edited text ends in the beginning of the next document instead of its own second
    half. ``near_edited`` and ``near_next`` compare a document's fingerprint with those of
    its edited text and of the next document.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sign = sampler(samples, shingle)
        held = None
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"]
        for batch in slices(batches, "text", 4 << 20):
            found = []
            for row in batch.to_pylist():
                text = (row["text"] or b"").decode()
                own = sign(row["text"])
                if held is not None:
                    doc, before, mark = held
                    half = len(before) // 2
                    edited = (before[:len(before) - half] + text[:half]).encode()
                    changed = sign(edited)
                    found.append((doc, len(before), hashlib.sha256(edited).hexdigest(), as_text(mark),
                                  as_text(changed), float((mark == changed).mean()), float((mark == own).mean())))
                held = None if row["follower"] else (row["doc_id"], text, own)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names=names)

    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return in_reading_order(docs).mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
