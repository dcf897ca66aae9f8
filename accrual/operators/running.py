"""Running totals over groups of any size, spread over many tasks.

A window function hands all rows of a group to one task. Here the rows are cut into even
chunks in sort order instead. Each chunk is totalled by itself, and where a group goes on
from an earlier chunk, what those chunks held is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.session import stored

#: Aggregates that can run, with how two of their results combine.
COMBINE = {
    "sum": (F.sum, lambda earlier, own: F.coalesce(earlier, F.lit(0)) + own),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def running(rows: DataFrame, groups: list[str], order: list[Column], **columns: tuple[str, Column]) -> DataFrame:
    """``rows`` with, for each of ``columns``, its aggregate over the group up to and including the row.

    A column is given as ``name=("sum" | "min" | "max", value)``. ``order`` must tell the rows
    of a group apart, or equal ones must be interchangeable. NULL groups are groups like any other.
    """
    group = F.struct(*groups)
    chunks = stored(rows.repartitionByRange(*groups, *order)
                    .withColumns({"chunk": F.spark_partition_id(), "chunk_group": group}), "running")
    so_far = (Window.partitionBy("chunk", "chunk_group").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = chunks.withColumns({name: COMBINE[kind][0](value).over(so_far)
                                 for name, (kind, value) in columns.items()})
    held = chunks.groupBy("chunk", "chunk_group").agg(
        F.lit(True).alias("follows"), *(COMBINE[kind][0](value).alias(name) for name, (kind, value) in columns.items()))
    before = (Window.partitionBy("chunk_group").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    earlier = held.select("chunk", "chunk_group", F.max("follows").over(before).alias("follows"),
                          *(COMBINE[kind][0](name).over(before).alias(f"earlier_{name}")
                            for name, (kind, _) in columns.items())).where("follows")
    # only the first group of a chunk can follow on, so there are fewer such rows than chunks
    joined = within.join(F.broadcast(earlier), ["chunk", "chunk_group"], "left")
    return joined.select(*rows.columns, *(COMBINE[kind][1](F.col(f"earlier_{name}"), F.col(name))
                                          .cast(within.schema[name].dataType).alias(name)
                                          for name, (kind, _) in columns.items()))
