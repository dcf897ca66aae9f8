"""Dealing rows out to as many tasks as they need.

Adaptive execution merges the small partitions of a shuffle until about one per core is left,
so what a task holds grows with the table. Steps that keep a row per key in memory, where
nearly every row has a key of its own, deal their rows out with :func:`spread` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task gets, about.
TASK_ROWS = 500_000


def task_count(table: DataFrame) -> int:
    """Tasks that the rows of ``table`` need. Counts them, which is cheap for a stored table."""
    return max(table.count() // TASK_ROWS + 1, table.sparkSession.sparkContext.defaultParallelism)


def spread(table: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """``table`` with all rows of equal ``keys`` in one of ``tasks`` partitions, which are never merged.

    Grouping by the keys then needs no further shuffle. No key should hold a large share of the rows.
    """
    return table.repartition(tasks or task_count(table), *keys)
