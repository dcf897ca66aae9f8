"""Quality scores by positive-unlabelled learning.

Only trusted good documents serve as examples; all other web text is unlabelled, a mixture
of good and bad. The share of good text (the class prior) is estimated from the two: among
texts that look best, nearly all are good, so their share of all text over their share of the
trusted text tells it. Given the prior, the risk of a classifier on the bad part follows from
the unlabelled and the good examples. That estimate must not fall below zero: where it does, a
step of training moves against it instead.

A text is seen through a few numbers about its shape: shares of capitals, digits, blanks,
line ends and of each ASCII symbol, and how much its words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrual.llm.words import slices
from accrual.session import stored

#: Code points below 128 that are neither letters, digits nor white space.
SYMBOLS = np.array([c for c in range(33, 127) if not chr(c).isalnum()])


def text_shape(text: str | None) -> np.ndarray:
    """The numbers that describe one text; a null text counts as empty."""
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    count = np.bincount(np.minimum(codes, 128), minlength=129)
    words = text.split()
    n, n_words = max(1, len(text)), max(1, len(words))
    return np.concatenate([
        [count[65:91].sum() / n, count[48:58].sum() / n, count[32] / n, count[10] / n],
        10 * count[SYMBOLS] / n,
        [sum(map(str.__eq__, words, words[1:])) / n_words, len(set(words)) / n_words,
         min(1, n_words / 50), n_words / n]])


def shapes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, shape`` for every row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [text_shape(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float32()))],
                                             names=["doc_id", "shape"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(measure, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                    "shape array<float>")


def learn(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
          rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights of a logistic model with the least non-negative risk."""
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    good, unlabelled = (standard(x, centre, scale) for x in (good, unlabelled))
    weights = np.zeros(good.shape[1])
    mean, square = weights.copy(), weights.copy()
    for step in range(1, steps + 1):
        of_good, of_all = good @ weights, unlabelled @ weights
        bad_risk = np.logaddexp(0, of_all).mean() - prior * np.logaddexp(0, of_good).mean()
        bad = (logistic(of_all) @ unlabelled) / len(unlabelled) - prior * (logistic(of_good) @ good) / len(good)
        trusted = prior * ((logistic(of_good) - 1) @ good) / len(good)
        slope = (trusted + bad if bad_risk >= 0 else -bad) + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return centre, scale, weights


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good rows among ``unlabelled``, without any known bad row.

    A model learned from every other row scores the rest. Above any score, the share of unlabelled
    rows is at least the prior times that of good rows, and about equal where hardly any bad row
    scores as high. The score is taken where the ratio of both, plus what chance may add to it
    (with confidence 0.9), is least.
    """
    model = learn(good[::2], unlabelled[::2], 0.5)
    good, unlabelled = (np.sort(_score(x[1::2] if len(x) > 1 else x, model)) for x in (good, unlabelled))
    above_good, above_all = (1 - np.searchsorted(x, good) / len(x) for x in (good, unlabelled))
    chance = sum(np.sqrt(np.log(4 / 0.1) / (2 * len(x))) for x in (good, unlabelled))
    best = np.argmin((above_all + chance) / above_good)
    return float(np.clip(above_all[best] / above_good[best], 0.01, 1))


def standard(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.hstack([np.clip((x - centre) / scale, -6, 6), np.ones((len(x), 1))])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _model(seen: DataFrame, labels: DataFrame, usable: Column, most_examples: int
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """What :func:`learn` finds from the ``shapes`` in ``seen``; None without any good example."""
    trusted = labels.where(usable & (F.col("quality") == 1)).select("doc_id").distinct()

    def examples(rows: DataFrame) -> np.ndarray:
        # a share of the rows by hash first, so that tasks send little more than what is used
        share = 1.1 * most_examples / max(1, rows.count())
        some = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= F.lit(int(min(1.0, share) * (1 << 30))))
        picked = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples).select("shape")
        return np.array([r[0] for r in picked.collect()], float)

    good = examples(seen.join(trusted, "doc_id", "left_semi"))
    if not len(good):
        return None
    unlabelled = examples(seen.where(usable))
    return learn(good, unlabelled, class_prior(good, unlabelled))


def _score(x: np.ndarray, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    centre, scale, weights = model
    return logistic(standard(x.astype(float), centre, scale) @ weights)


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column, most_examples: int = 20_000
                   ) -> DataFrame:
    """``doc_id, score`` from 0 to 1 for every row of ``docs``; higher is likelier good.

    ``usable`` tells by ``doc_id`` which rows may teach. Among them, ``labels.quality`` 1
    marks the trusted good documents; other labels are not used. At most
    ``most_examples`` good and as many unlabelled documents are learned from, chosen by a
    hash of ``doc_id``; every document is scored. Without any good example all scores are
    0.5. Rows that repeat a ``doc_id`` are scored each; a null text is scored as empty, and an
    empty table gives an empty one.
    """
    seen = stored(shapes(docs), "quality")
    model = _model(seen, labels, usable, most_examples)
    if model is None:
        return seen.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_score(x, model))],
                                                 names=["doc_id", "score"])

    return seen.mapInArrow(score, f"doc_id {seen.schema['doc_id'].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, labels: DataFrame, usable: Column, least: float,
                   most_examples: int = 20_000) -> DataFrame:
    """The rows of ``docs`` whose own text scores at least ``least``, as in :func:`quality_scores`.

    Each row is judged where it is read, so missing and repeated ``doc_id`` do not matter.
    """
    model = _model(stored(shapes(docs), "quality"), labels, usable, most_examples)
    if model is None:
        return docs.where(F.lit(0.5 >= least))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch], "text"):
                x = np.array([text_shape(value.as_py()) for value in part.column("text")], np.float32)
                yield part.filter(pa.array(_score(x, model) >= least))

    return docs.mapInArrow(keep, docs.schema)


def fold(parts: int) -> Column:
    """A fixed part of the documents, from 0, by a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_report(spark, source_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from the labels of three quarters of them."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    return (quality_scores(docs, labels, fold(4) != 2)
            .select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))
