"""Near-duplicate embeddings: cross-polytope hashing after fast Hadamard rotations.

A vector is rotated at random (signs and Hadamard transforms, three times) and hashed to
the axis it then lies closest to. Two such hashes make a bucket, and each table has its own
rotations. Besides its own bucket a vector looks into the buckets of its second-best axes.
Every pair that meets is verified by its cosine in double precision, and counted once: in
the first table, and there in the first bucket, that brings it together.

Equal vectors are one entry with a number of copies. A bucket with more than
:data:`CELL` entries is cut into chunks, and each pair of chunks is compared in a task of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.llm.simhash import spanning_forest
from accrual.llm.words import mixed
from accrual.operators.graph import connected_components
from accrual.session import stored

#: Entries of a bucket that are compared in one task, and rows of one matrix product.
CELL, BLOCK = 4096, 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of every row; the width is a power of two."""
    n, width, h = *x.shape, 1
    while h < width:
        halves = x.reshape(n, -1, 2, h)
        x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2).reshape(n, width)
        h *= 2
    return x / np.sqrt(width)


def axes(x: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The signed axes that lie closest and second closest to every rotated row."""
    width = x.shape[1]
    for turn in range(3):
        bits = mixed(np.arange(width, dtype=np.uint64) + np.uint64((3 * seed + turn + 1) << 32))
        x = hadamard(x * np.where(bits >> np.uint64(63), -1.0, 1.0))
    size = np.abs(x)
    best = size.argmax(axis=1)
    rows = np.arange(len(x))
    size[rows, best] = -1
    second = size.argmax(axis=1)
    return tuple(2 * at + (x[rows, at] < 0) for at in (best, second))


def bucket_keys(x: np.ndarray, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Own bucket per table, and two buckets per table to look into."""
    span, own, probes = 2 * x.shape[1], [], []
    for table in range(tables):
        (a, a2), (b, b2) = axes(x, 2 * table), axes(x, 2 * table + 1)
        own.append(a * span + b)
        probes += [a2 * span + b, a * span + b2]
    return np.stack(own, 1), np.stack(probes, 1)


def _hashed(classes: DataFrame, tables: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").to_pylist()
            # the rotation follows from the vector's own length, whatever else is in the batch
            widths = np.array([1 << max(1, (len(vector) - 1).bit_length()) for vector in vectors])
            own = np.empty((len(vectors), tables), np.int64)
            probes = np.empty((len(vectors), 2 * tables), np.int64)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                x = np.zeros((len(rows), width))
                for at, row in enumerate(rows):
                    x[at, :len(vectors[row])] = vectors[row]
                own[rows], probes[rows] = bucket_keys(x, tables)
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.tolist(), kind),
                                              pa.array(probes.tolist(), kind)],
                                             names=[*batch.schema.names, "own", "probes"])

    return classes.mapInArrow(run, "first_id bigint, copies bigint, label string, vector array<double>, "
                                   "own array<bigint>, probes array<bigint>")


def _compared(threshold: float, tables: int):
    """Compare the rows of each cell; yields links as ``a, b`` and counts as ``a, n``."""
    def canonical(x: dict, i: np.ndarray, y: dict, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first table and bucket in which each pair meets."""
        own_i, own_j = x["own"][i], y["own"][j]
        far = np.int64(1 << 62)
        probes_i, probes_j = (z["probes"][k].reshape(len(k), tables, 2) for z, k in ((x, i), (y, j)))
        there = np.where((probes_i == own_j[:, :, None]).any(axis=2), own_j, far)
        here = np.where((probes_j == own_i[:, :, None]).any(axis=2), own_i, far)
        bucket = np.where(own_i == own_j, own_i, np.minimum(there, here))
        table = (bucket < far).argmax(axis=1)
        return table, bucket[np.arange(len(table)), table]

    def cell(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        table, key, left, right = (rows.column(n)[0].as_py() for n in ("table", "key", "left", "right"))
        n = rows.num_rows
        data = {name: rows.column(name).combine_chunks().flatten().to_numpy().reshape(n, -1)
                for name in ("vector", "own", "probes")}
        data |= {name: rows.column(name).to_numpy() for name in ("first_id", "copies", "chunk")}
        data["vector"] = data["vector"] / np.linalg.norm(data["vector"], axis=1, keepdims=True)
        sides = [{k: v[data["chunk"] == side] for k, v in data.items()} for side in (left, right)]
        for a in range(0, len(sides[0]["first_id"]), BLOCK):
            x = {k: v[a:a + BLOCK] for k, v in sides[0].items()}
            for b in range(a if left == right else 0, len(sides[1]["first_id"]), BLOCK):
                y = {k: v[b:b + BLOCK] for k, v in sides[1].items()}
                near = x["vector"] @ y["vector"].T >= threshold
                i, j = np.nonzero(np.triu(near, 1) if left == right and a == b else near)
                if not len(i):
                    continue
                first = canonical(x, i, y, j)
                i, j = (k[(first[0] == table) & (first[1] == key)] for k in (i, j))
                if not len(i):
                    continue
                ends = spanning_forest(x["first_id"][i], y["first_id"][j])
                yield pa.RecordBatch.from_arrays([*map(pa.array, ends), pa.nulls(len(ends[0]), pa.int64())],
                                                 names=["a", "b", "n"])
                for one, at, other, to in ((x, i, y, j), (y, j, x, i)):
                    n = np.bincount(at, weights=other["copies"][to]).astype(np.int64)
                    seen = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(one["first_id"][seen]), pa.nulls(len(seen), pa.int64()), pa.array(n[seen])],
                        names=["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1), len(cells)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if cells[a] != current:
                    if sum(h.num_rows for h in held) > 1:
                        yield from cell(pa.Table.from_batches(held))
                    held, current = [], cells[a]
                held.append(batch.slice(a, b - a))
        if sum(h.num_rows for h in held) > 1:
            yield from cell(pa.Table.from_batches(held))

    return run


def near_embeddings(rows: DataFrame, threshold: float = 0.98, tables: int = 6, vec_id: str = "vec_id",
                    vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors link when their labels are equal and not null and their cosine is at least
    ``threshold``. ``component_id`` is the smallest ``vec_id`` (a whole number) reachable by
    links. Null and zero vectors, and vectors with null or non-finite parts, link with
    nothing, nor do vectors of different lengths. Rows that repeat a ``vec_id`` count as
    separate vectors. More ``tables`` find more of the pairs near the threshold.
    """
    plain = rows.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).cast("string").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"))
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull()
             & F.coalesce(F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False))
             & F.exists("vector", lambda v: v != 0))
    # only vectors of one label and length can link; others have no group
    plain = plain.select("vec_id", "vector", F.when(sound, F.concat_ws(":", "label", F.size("vector"))).alias("label"))
    classes = (plain.where("label IS NOT NULL").groupBy("label", "vector")
               .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
               .select("first_id", "copies", "label", "vector"))
    hashed = stored(_hashed(classes, tables), "embeddings")
    own = F.transform("own", lambda k, t: F.struct(t.alias("table"), k.alias("key")))
    probes = F.transform("probes", lambda k, t: F.struct((t / 2).cast("int").alias("table"), k.alias("key")))
    places = hashed.select("*", F.explode(F.concat(own, probes)).alias("at")).select("*", "at.*").drop("at")
    large = (places.groupBy("label", "table", "key").agg(F.count(F.lit(1)).alias("size"))
             .where(F.col("size") > CELL).withColumn("chunks", F.ceil(F.col("size") / CELL).cast("int")))
    chunks = F.coalesce("chunks", F.lit(1))
    cells = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(
        F.least("chunk", other).alias("left"), F.greatest("chunk", other).alias("right")))
    spread = (places.join(large.drop("size"), ["label", "table", "key"], "left").withColumn("chunks", chunks)
              .withColumn("chunk", F.pmod(F.xxhash64("first_id"), F.col("chunks")).cast("int"))
              .withColumn("cells", F.explode(cells)).select("*", "cells.*")
              .withColumn("cell", F.xxhash64("label", "table", "key", "left", "right"))
              .select("cell", "table", "key", "left", "right", "chunk", "first_id", "copies", "vector", "own", "probes"))
    met = stored(spread.repartition("cell").sortWithinPartitions("cell")
                 .mapInArrow(_compared(threshold, tables), "a bigint, b bigint, n bigint"), "embeddings")
    links = met.where("n IS NOT NULL").groupBy("a").agg(F.sum("n").alias("links"))
    groups = connected_components(met.where("n IS NULL").select("a", "b"))
    known = (hashed.select("first_id", "copies", "label", "vector")
             .join(links, F.col("first_id") == F.col("a"), "left")
             .join(groups, F.col("first_id") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (plain.join(known, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_report(spark, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` at a cosine of 0.98."""
    return near_embeddings(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
