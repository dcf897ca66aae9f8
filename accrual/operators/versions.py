"""Invoice versions: re-sent copies and corrected reloads.

An ``invoice_id`` may be loaded several times. Rows equal in ``invoice_id`` and
``loaded_at`` are identical copies; a later ``loaded_at`` is a correction that
replaces the earlier version. The current version is the latest load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_versions(invoices: DataFrame) -> DataFrame:
    """One row per ``invoice_id``: its latest load, copies collapsed.

    ``row_number() = 1`` over ``invoice_id`` lets Catalyst insert a partial
    window group limit before the shuffle, so each map task already drops
    superseded rows it holds; the shuffle is keyed by ``invoice_id``, which is
    close to unique and cannot be skewed by a large account.
    """
    w = Window.partitionBy("invoice_id").orderBy(F.col("loaded_at").desc())
    return (invoices
            .withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def loaded_by(invoices: DataFrame, cutoff: str, inclusive: bool = True) -> DataFrame:
    """Rows loaded at or before ``cutoff`` (a timestamp literal); pushed into the scan."""
    ts = F.lit(cutoff).cast("timestamp_ntz")
    cond = F.col("loaded_at") <= ts if inclusive else F.col("loaded_at") < ts
    return invoices.where(cond)


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by ``invoice_id``, the latest load winning.

    Idempotent: merging a table with itself, or with rows it already holds,
    gives the same rows.
    """
    return current_versions(stored.unionByName(incoming))
