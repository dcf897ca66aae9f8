"""Pack tokenized documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths). Pieces are placed from long to short. Among the open sequences
with room for a piece in every capacity, the one whose weighted remaining room would be
smallest (by norm) takes it; when none has room a new sequence opens.

Pieces are dealt evenly into groups of at most :data:`GROUP` pieces, whatever their
source or length, and each task packs one group. A group leaves at most a few sequences
part full among thousands, so groups cost next to nothing in sequences, while the work
per piece and the memory of a task stay the same at every corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accrual.llm.vocabularies import byte_level_ids, read_vocabulary
from accrual.llm.words import slices
from accrual.session import stored

#: Pieces packed together in one task.
GROUP = 16_384
#: Weights of the remaining tokens, documents and attention cost in the choice of a sequence.
WEIGHTS = (1.0, 1e-3, 1e-3)


def tokenized_pieces(docs: DataFrame, vocabulary: bytes, max_tokens: int = 2048, end_id: int = 0,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's token ids followed by ``end_id``.

    Only documents of more than ``max_tokens`` ids are cut, into pieces of ``max_tokens``
    of which the first may be shorter. ``ids`` holds little-endian unsigned 32-bit
    numbers. A null text counts as empty; rows that repeat a document are cut each.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            owner, piece, start, length, ids = [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                tokens = byte_level_ids(vocabulary, value.as_py() or "")
                tokens = np.append(tokens, end_id).astype("<u4")
                cuts = [0, *range(len(tokens) % max_tokens or max_tokens, len(tokens), max_tokens)]
                for number, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(tokens)])):
                    owner.append(row)
                    piece.append(number)
                    start.append(a)
                    length.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int, max_cost: float
             ) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece, taken in the order given."""
    full = np.array([max_tokens, max_documents, max_cost], float)
    scale = np.sqrt(WEIGHTS)[:, None] / full[:, None]
    room = np.empty((3, len(lengths)))
    number = np.empty(len(lengths), np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = used = 0
    smallest = lengths.min(initial=max_tokens)
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1, length * length], float)[:, None]
        left = room[:, :used] - need
        fits = np.flatnonzero(left.min(axis=0) >= 0) if used else ()
        if len(fits):
            at = fits[np.argmin(((left[:, fits] * scale) ** 2).sum(axis=0))]
        else:
            at = used
            room[:, at], number[at] = full, opened
            opened, used = opened + 1, used + 1
        bins[i], offsets[i] = number[at], max_tokens - room[0, at]
        room[:, at] -= need[:, 0]
        if room[0, at] < smallest or room[1, at] < 1:  # nothing fits any more
            used -= 1
            room[:, at], number[at] = room[:, used], number[used]
    return bins, offsets


def pack(pieces: DataFrame, max_tokens: int = 2048, max_documents: int = 2048,
         max_cost: float | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (columns of these names are replaced).

    ``length`` holds each piece's tokens, at most ``max_tokens``. ``max_cost`` bounds the sum
    of squared lengths in a sequence and defaults to that of one full piece, which binds
    nothing more than ``max_tokens`` does. Equal lengths are taken in the order of the rows.
    """
    cost = float(max_cost or max_tokens ** 2)
    pieces = stored(pieces.drop("sequence_id", "offset"), "packing")
    groups = max(1, -(-pieces.count() // GROUP))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        lengths = rows.column("length").to_numpy()
        order = np.argsort(-lengths, kind="stable")
        bins, offsets = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        bins[order], offsets[order] = best_fit(lengths[order], max_tokens, max_documents, cost)
        bins += TaskContext.get().partitionId() << 32
        rows = rows.append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offsets))
        yield from rows.to_batches()

    return pieces.repartition(groups).mapInArrow(place, schema)


def packed_documents(docs: DataFrame, vocabulary: bytes, max_tokens: int = 2048) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a CRC-32 of its ids."""
    pieces = tokenized_pieces(docs, vocabulary, max_tokens)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_tokens)


def packing_report(spark, source_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return packed_documents(docs, read_vocabulary("byte_bpe_50k.json"))
