"""Merkle manifest of a dataset: one digest for all rows, with a proof for each.

Every row is a leaf with a digest. The leaves of each source form a tree in which up to three
neighbours share a parent; the roots of the sources form one more tree above. Every node is
labelled with the interval of leaf ranks that it covers. Ancestors are attached from the top
down, level by level: a node belongs to the node above whose interval contains its own, and
its siblings are what the parent covers besides it.

Each level is a third of the one below, so all levels together move little more than the
leaves do, and no task ever holds more than one family of a tree, whatever a source holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrual.operators.running import running
from accrual.session import stored

#: Nodes that share a parent.
ARITY = 3


def row_digest(*columns: Column) -> Column:
    """SHA-256 of some values: each as its length in UTF-8 bytes, a colon and its text, NULL as ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


#: The siblings before and after a node, level by level up to the root.
PATH = "array<struct<before: string, after: string>>"


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _ranked(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """``leaves`` with the ``size`` of their tree and the interval ``low`` to before ``high`` of their rank."""
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    return stored(running(leaves, ["tree"], order, high=("sum", F.lit(1))).withColumn("low", F.col("high") - 1)
                  .join(sizes, "tree"), "manifest")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The families of each level above ``leaves``, up to the root of the largest tree.

    A family has its ``tree``, its ``number`` in the level, its ``children``, the interval they
    cover, their common ``digest``, and whether it is the ``top`` of its tree.
    """
    nodes, width, levels = leaves, 1, []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        several, width = nodes.where(F.col("size") > width), width * ARITY
        child = F.struct(*(c for c in ("low", "high", "digest", "row") if c in nodes.columns))
        in_order = F.array_sort(F.collect_list(child), lambda a, b: F.when(a["low"] < b["low"], -1).otherwise(1))
        families = (several.groupBy("tree", "size", F.floor(F.col("low") / width).alias("number"))
                    .agg(in_order.alias("children")))
        levels.append(stored(families.select(
            "tree", "size", "number", "children", F.col("children")[0]["low"].alias("low"),
            F.element_at("children", -1)["high"].alias("high"), F.sha2(_joined(F.col("children")), 256).alias("digest"),
            (F.col("size") <= width).alias("top")), "manifest"))
        nodes = levels[-1].select("tree", "size", "low", "high", "digest")
    return levels


def _step(children: Column, low: Column) -> Column:
    """The siblings of the child that begins at ``low``: what the others of the family cover."""
    return F.struct(_joined(F.filter(children, lambda node: node["low"] < low)).alias("before"),
                    _joined(F.filter(children, lambda node: node["low"] > low)).alias("after"))


def _with_paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``row, digest, path`` for every leaf, and the other columns of ``above``.

    ``above`` has for each ``tree`` the ``path`` from its root on.
    """
    given = [c for c in above.columns if c not in ("tree", "path")]
    found = leaves.where("size = 1").join(above, "tree").select("row", "digest", "path", *given)
    parents = None
    for level in reversed(levels):
        placed = level.where("top").join(above, "tree").select("tree", "number", "low", "high", "children", "path", *given)
        if parents is not None:
            node, parent = level.where("NOT top").alias("node"), parents.alias("parent")
            inside = ((F.col("node.tree") == F.col("parent.tree"))
                      & (F.floor(F.col("node.number") / ARITY) == F.col("parent.number"))
                      & (F.col("node.low") >= F.col("parent.low")) & (F.col("node.high") <= F.col("parent.high")))
            path = F.concat(F.array(_step(F.col("parent.children"), F.col("node.low"))), "parent.path").alias("path")
            placed = placed.union(node.join(parent, inside).select(
                *(f"node.{c}" for c in ("tree", "number", "low", "high", "children")), path,
                *(f"parent.{c}" for c in given)))
        parents = placed
    if parents is None:
        return found
    leaf = parents.select("*", F.explode("children").alias("leaf"))
    path = F.concat(F.array(_step(F.col("children"), F.col("leaf.low"))), "path").alias("path")
    return found.union(leaf.select("leaf.row", "leaf.digest", path, *given))


def manifest(rows: DataFrame, source: str = "source", order: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of their source), ``root`` and ``path``, the proof of each row.

    Leaves stand by ``order`` and then ``digest``, sources by name, NULL first in both; equal rows
    are a leaf each. :func:`folded` computes the root again from a leaf and its ``path``. Columns
    named ``subroot``, ``root`` or ``path`` are replaced. An empty table has no root and gives no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = _ranked(rows.select(F.struct(F.col(source).alias("source")).alias("tree"), F.col(digest).alias("digest"),
                                 F.struct(*kept).alias("row")), [F.col("row")[order], F.col("digest")])
    levels = _levels(leaves)
    tops = reduce(DataFrame.union, [leaves.where("size = 1").select("tree", "digest"),
                                    *(level.where("top").select("tree", "digest") for level in levels)])
    sources = _ranked(tops.select(F.lit("all").alias("tree"), "digest", F.struct("tree").alias("row")), [F.col("row.tree")])
    above = _levels(sources)
    root = (above[-1] if above else sources).select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    by_source = stored(_with_paths(sources, above, root).select("row.tree", "path", F.col("digest").alias("subroot"), "root"),
                       "manifest")
    return _with_paths(leaves, levels, by_source).select("row.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path in one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
