"""Remove passages that occur earlier in the corpus: seed and extend on winnowed anchors.

A window is ``length`` consecutive words. Its anchor is the n-gram with the smallest hash
inside it, so equal windows have equal anchors at equal places, wherever they stand. Runs
of windows that share one anchor give one seed each, about an eighth as many as there are
words. Documents meet on their anchors; a seed is extended both ways over every window
that the anchor serves:

* seeds whose whole extent is equal are settled at once: all but the first repeat it;
* where extents of one anchor differ, the first seed of each kind is compared window by
  window, which happens only at the edges of a repeated passage.

Repeats longer than a window come out as the union of their windows. The cost follows the
number of seeds, however often a passage occurs; nothing is compared pairwise.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accrual.llm.words import hash_words, mixed, slices, words_of
from accrual.session import stored

BASE = 0x9E3779B97F4A7C15
WORD = re.compile(rb"[^ \t-\r]+")


class SpanHashes:
    """Hashes of any run of words, from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, hashes: np.ndarray):
        steps = np.full(len(hashes) + 1, BASE, np.uint64)
        back = np.full(len(hashes) + 1, pow(BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        self.inverse = np.cumprod(back)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * np.cumprod(steps)[:-1])])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])


def seeds(words: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """``anchor, extent, first, count`` per run of windows that share an anchor.

    ``extent`` hashes all words of the run's windows; ``first`` is the first window's
    start and ``count`` the number of windows.
    """
    windows = len(words) - length + 1
    if windows <= 0:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.int32),) * 2
    spans, place = SpanHashes(hash_words(words)), np.arange(len(words) - gram + 1)
    grams = spans.of(place, place + gram)
    best, at = grams[:windows].copy(), place[:windows].copy()
    for step in range(1, length - gram + 1):
        other = grams[step:step + windows]
        lower = other <= best
        best[lower] = other[lower]
        at[lower] = place[step:step + windows][lower]
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(np.append(first, windows))
    extent = spans.of(first, first + count + length - 1) ^ mixed((at[first] - first).astype(np.uint64))
    return best[first].view(np.int64), extent.view(np.int64), first.astype(np.int32), count.astype(np.int32)


def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``one, two`` and place: which repeat an earlier row's keys.

    Yields the later rows of each pair of keys with ``settled`` true, and with ``settled``
    false the first row of each pair of keys where other rows share only ``one``. Holds one
    row besides the batch at hand.
    """
    names = ["doc_id", "version", "first", "count", "settled"]  # rows settled before pass through
    last: tuple | None = None  # keys and place of the first row of the current pair of keys
    waiting: pa.RecordBatch | None = None

    def rows(batch: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names[:4]),
                                           pa.array(np.full(batch.num_rows, settled))], names=names)

    for batch in batches:
        known = batch.column("settled")
        if known.true_count:
            yield rows(batch.filter(known), True)
            batch = batch.filter(pc.invert(known))
        if not batch.num_rows:
            continue
        one, two, place = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("one", "two", "place"))
        before = last if last is not None else (~one[0], two[0], place[0])
        above = np.concatenate([[before[0]], one[:-1]])
        new = (one != above) | (two != np.concatenate([[before[1]], two[:-1]]))
        starts = np.flatnonzero(new)
        origin = np.concatenate([[before[2]], place[starts]])[np.cumsum(new)]
        later = np.flatnonzero(place != origin)
        if len(later):
            yield rows(batch.take(pa.array(later)), True)
        if not len(starts):
            continue
        if waiting is not None and above[starts[0]] == one[starts[0]]:
            yield rows(waiting, False)
        shared = one[starts] == above[starts]
        open_ended = shared | np.append(shared[1:], False)
        if open_ended.any():
            yield rows(batch.take(pa.array(starts[open_ended])), False)
        end = starts[-1]
        waiting = None if shared[-1] else batch.slice(end, 1)
        last = (one[end], two[end], place[end])


def _matched(rows: DataFrame) -> DataFrame:
    """Bring equal keys together in reading order and tell which rows repeat earlier ones."""
    fields = {f.name: f.dataType.simpleString() for f in rows.schema}
    order = ["settled", "one", "two", "doc_id", "version", "first"]
    placed = rows.withColumn("place", F.xxhash64("doc_id", "version", "first"))
    # settled rows need no company and go anywhere, so a frequent passage fills no single task
    return (placed.repartition(F.when(F.col("settled"), F.col("place")).otherwise(F.col("one")))
            .sortWithinPartitions(*order)
            .mapInArrow(repeats, f"doc_id {fields['doc_id']}, version int, first int, count int, "
                                 "settled boolean"))


def _reading_rank(batch: pa.RecordBatch) -> np.ndarray:
    """The place of each document of a batch in reading order; equal ones share a place."""
    keys = [(doc is not None, doc, version) for doc, version in
            zip(batch.column("doc_id").to_pylist(), batch.column("version").to_pylist())]
    place = {key: i for i, key in enumerate(sorted(set(keys)))}
    return np.array([place[key] for key in keys], np.int64)


def _later(rank: np.ndarray, one: np.ndarray, two: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which rows repeat an earlier row of the same batch, so that they need no further search."""
    order = np.lexsort((first, rank, two, one))
    one, two = one[order], two[order]
    new = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])[:len(order)]
    origin = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.empty(len(order), bool)
    later[order] = (rank[order] != rank[origin]) | (first[order] != first[origin])
    return later


def _per_document(source: DataFrame, extract: Callable[..., tuple[np.ndarray, ...]],
                  *given: str) -> DataFrame:
    """Apply ``extract(words, *given)`` to every text; one row per element of its arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            found = [extract(words_of(t.as_py()), *(v.as_py() for v in more))
                     for t, *more in zip(batch.column("text"), *(batch.column(n) for n in given))]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [np.concatenate(c) for c in zip(*found)]
            rank = _reading_rank(batch)[owner.to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(owner), batch.column("version").take(owner),
                 *map(pa.array, columns), pa.array(_later(rank, *columns[:3]))],
                names=["doc_id", "version", "one", "two", "first", "count", "settled"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, version int, one bigint, two bigint, first int, count int, "
                                 "settled boolean")


def repeated_windows(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """``doc_id, version, first, count``: runs of windows that occur earlier in ``docs``.

    ``docs`` has ``doc_id``, ``version`` and ``text`` as binary.
    """
    met = stored(_matched(_per_document(docs, lambda words: seeds(words, length, gram))), "substrings")
    runs = F.collect_list(F.struct("first", "count")).alias("runs")
    unsettled = (met.where("NOT settled").groupBy("doc_id", "version").agg(runs)
                 .withColumnsRenamed({"doc_id": "other_id", "version": "other_version"}))

    def windows(words: list[bytes], wanted: list[dict]) -> tuple[np.ndarray, ...]:
        hashes = hash_words(words)
        first = np.concatenate([np.arange(r["first"], r["first"] + r["count"]) for r in wanted])
        one, two = (SpanHashes(h).of(first, first + length).view(np.int64) for h in (hashes, mixed(hashes)))
        return one, two, first.astype(np.int32), np.ones(len(first), np.int32)

    edges = (docs.join(unsettled, F.col("doc_id").eqNullSafe(F.col("other_id"))
                       & (F.col("version") == F.col("other_version")))
             .select("doc_id", "version", "text", "runs"))
    return (met.where("settled").unionByName(
        _matched(_per_document(edges, windows, "runs")).where("settled")).drop("settled"))


def without_words(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words marked in ``gone`` and the white space that follows them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    return text[:starts[0]] + b"".join(text[starts[a]:starts[b]] for a, b in zip(edges[::2], edges[1::2]))


def drop_repeats(docs: DataFrame, length: int = 20, gram: int = 6, counts: bool = False,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every word removed that lies in an earlier window of ``length`` words.

    Earlier means a smaller ``doc_id`` (NULL first), or the same document and an earlier
    start. Windows are judged on the texts as given. White space around kept words stays;
    null and short texts stay as they are. Rows equal in ``doc_id`` and text count as one
    document; other texts under the same ``doc_id`` are taken in a fixed order. With
    ``counts``, columns ``n_words`` and ``n_removed`` are set, replacing any of that name.
    """
    version = F.hash(text)
    plain = docs.select(F.col(doc_id).alias("doc_id"), version.alias("version"),
                        F.col(text).cast("binary").alias("text"))
    found = (repeated_windows(plain, length, gram).groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("first", "count")).alias("runs")).toDF("_id", "_version", "_runs"))
    own = docs.drop("n_words", "n_removed") if counts else docs
    same = own[doc_id].eqNullSafe(found["_id"]) & (F.hash(own[text]) == found["_version"])
    joined = own.join(found, same, "left").select(*(own[c] for c in own.columns), found["_runs"])
    joined = joined.toDF(*(f"c{i}" for i in range(len(joined.columns))))  # names in docs may clash
    at = own.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for value, runs in zip(batch.column(at).cast(pa.binary()), batch.column(batch.num_columns - 1)):
                value, runs = value.as_py(), runs.as_py()
                if counts or runs:
                    n = len(words_of(value))
                    total.append(n)
                gone = 0
                if runs:
                    cover = np.zeros(n + 1, np.int64)
                    first = np.array([r["first"] for r in runs])
                    np.add.at(cover, first, 1)
                    np.add.at(cover, first + [r["count"] + length - 1 for r in runs], -1)
                    covered = np.cumsum(cover)[:n] > 0
                    gone, value = int(covered.sum()), without_words(value, covered)
                kept.append(value)
                removed.append(gone)
            columns = batch.columns[:-1]
            columns[at] = pa.array(kept, pa.binary()).cast(pa.string())
            if counts:
                columns += [pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    added = ("n_words", "n_removed") if counts else ()
    schema = T.StructType([*own.schema, *(T.StructField(n, T.LongType()) for n in added)])
    names = schema.fieldNames()
    return joined.mapInArrow(cut, schema)


def substring_report(spark, source_dir: str) -> DataFrame:
    """Words and repeated words of all ``documents``, with a digest of what is kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return drop_repeats(docs, counts=True).select("doc_id", "n_words", "n_removed",
                                                  F.sha2(kept, 256).alias("kept_sha256"))
