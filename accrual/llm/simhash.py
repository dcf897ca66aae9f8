"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints of 64 bits that differ in at most ``distance`` bits differ in at most
``distance // segments`` bits in at least one of ``segments`` equal parts. So every
distinct fingerprint enters one table per part under its own value, and looks there
under all values within that small Hamming ball; what it meets is verified over all 64
bits. Halves (two segments) keep the keys at 32 bits, which stay selective for billions
of fingerprints.

Documents with equal fingerprints become one entry before the search. Inside a bucket
the verified links are reduced to a spanning forest as they are found, so a large group
of near copies costs as many rows as it has members, not as many as it has pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrual.llm.words import slices, words_of
from accrual.operators.graph import connected_components
from accrual.session import stored

#: Pairs compared at once, and shingles unpacked at once, inside a task.
BLOCK = 1 << 20


def simhash(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number.

    A to Z count as lower case. A bit is set when it is set in over half of the hashes
    (XXH64, seed 42) of the shingles of ``shingle`` words; a text of fewer words is one
    shingle; a null text or one without words has fingerprint 0.
    """
    words = words_of(text and text.lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], ends[:n - 1] + 1]).tolist()
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK >> 4):
        bits = np.unpackbits(hashes[at:at + (BLOCK >> 4)].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (signed 64 bits), one row per row of ``docs``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = [simhash(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {kind}, fingerprint bigint")


def link_fingerprints(distinct: DataFrame, distance: int, segments: int = 2) -> DataFrame:
    """``a, b``: links that join all distinct fingerprints within ``distance`` bits.

    The links are a spanning forest of each bucket, enough for connected components.
    ``segments`` must divide 64.
    """
    width = 64 // segments
    radius, rest = divmod(distance, segments)
    tables = []
    for part in range(segments):
        reach = radius if part <= rest else radius - 1
        masks = [sum(1 << bit for bit in bits) for size in range(reach + 1)
                 for bits in combinations(range(width), size)]
        own = F.shiftrightunsigned("fingerprint", part * width).bitwiseAND(F.lit((1 << width) - 1))
        tables.append(distinct.select(F.lit(part).alias("part"), F.explode(_ball(own, masks)).alias("value"),
                                      "fingerprint"))
    buckets = tables[0]
    for table in tables[1:]:
        buckets = buckets.unionByName(table)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, value, prints in _whole_buckets(batches):
            for a, b in _bucket_links(part, value, prints, width, distance):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (buckets.repartition("part", "value").sortWithinPartitions("part", "value")
            .mapInArrow(search, "a bigint, b bigint"))


def _ball(own: Column, masks: list[int]) -> Column:
    """The values that ``own`` looks up: of two that differ, only the larger looks for the smaller."""
    near = F.transform(F.array(*map(F.lit, masks)), lambda mask: own.bitwiseXOR(mask.cast("bigint")))
    return F.filter(near, lambda value: value <= own)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The sorted rows as arrays that never cut a bucket in two."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if held is not None:
            rows = [np.concatenate(pair) for pair in zip(held, rows)]
        last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
        cut = int(np.argmax(last))
        if cut:
            yield tuple(column[:cut] for column in rows)
        held = [column[cut:] for column in rows]
    if held is not None:
        yield tuple(held)


def _bucket_links(part: np.ndarray, value: np.ndarray, prints: np.ndarray, width: int,
                  distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare every row of a bucket with the fingerprints that own the bucket's value."""
    bits = prints.view(np.uint64)
    keep = np.uint64((1 << width) - 1)
    owner = ((bits >> (part * width).astype(np.uint64)) & keep) == value.view(np.uint64)
    new = np.concatenate([[True], (part[1:] != part[:-1]) | (value[1:] != value[:-1])])
    group = np.cumsum(new) - 1
    order = np.lexsort((~owner, group))
    bits, group, owner = bits[order], group[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))[group]
    owners = np.bincount(group, weights=owner).astype(np.int64)[group]
    # an owner meets only the owners before it, so that no pair is compared twice
    partners = np.where(owner, np.arange(len(bits)) - first, owners)
    todo = np.cumsum(partners)
    start = 0
    while start < len(bits):
        done = todo[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(todo, done + BLOCK, "right")))
        counts = partners[start:stop]
        left = np.repeat(np.arange(start, stop), counts)
        step = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
        right = first[left] + step
        near = np.bitwise_count(bits[left] ^ bits[right]) <= distance
        if near.any():
            yield spanning_forest(bits[left[near]].view(np.int64), bits[right[near]].view(np.int64))
        start = stop


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a - b``, at most one per node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        for side in (a, b):
            np.minimum.at(label, label[side], low)
            np.minimum.at(label, side, low)
        label = label[label]
        if np.array_equal(label, before):
            break
    hung = label != np.arange(len(nodes))
    return nodes[hung], nodes[label[hung]]


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, segments: int = 2,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints that
    differ in at most ``distance`` bits. Null and empty texts share fingerprint 0 and
    link like any other. Rows without ``doc_id`` get their group's component; a group of
    only such rows has none. Rows that repeat a ``doc_id`` are returned each.
    """
    prints = stored(fingerprints(docs, shingle, doc_id, text), "simhash")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    groups = connected_components(link_fingerprints(classes.select("fingerprint"), distance, segments))
    members = (classes.join(groups, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    members = stored(members, "simhash")
    roots = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(members.join(roots, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def near_duplicate_report(spark, source_dir: str) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id`` of all ``documents``."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
