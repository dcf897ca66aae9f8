"""Stored tables: versions, readers never see an uncommitted write, reruns replace."""

from __future__ import annotations

import os

import pytest

from accrual.sources.tables import (
    latest_commit, read_table, table_exists, write_split_tables, write_table,
)


def test_replace_and_read_latest(spark, scratch):
    assert not table_exists(spark, scratch, "t")
    with pytest.raises(FileNotFoundError):
        read_table(spark, scratch, "t")
    write_table(spark.range(3), scratch, "t", tag="1")
    write_table(spark.range(5), scratch, "t", tag="2")
    assert read_table(spark, scratch, "t").count() == 5
    assert latest_commit(spark, scratch, "t")["tag"] == "2"


def test_uncommitted_version_is_invisible(spark, scratch):
    write_table(spark.range(2), scratch, "t")
    # a writer that stopped after its data but before its commit record
    spark.range(100).write.parquet(os.path.join(scratch, "t", "v=99999999999999999999-deadbeef"))
    assert read_table(spark, scratch, "t").count() == 2


def test_split_tables_from_one_pass(spark, scratch):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    df = spark.range(10).withColumn("side", F.when(F.col("id") < 3, "left").otherwise("right"))
    schema = T.StructType([T.StructField("id", T.LongType())])
    out = write_split_tables(df, scratch, "side", {"left": ("l", schema), "right": ("r", schema),
                                                   "none": ("n", schema)})
    assert sorted(r.id for r in out["l"].collect()) == [0, 1, 2]
    assert read_table(spark, scratch, "r").count() == 7
    assert read_table(spark, scratch, "n").count() == 0
