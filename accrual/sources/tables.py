"""Stored tables that are replaced in full and never seen half-written.

A table lives in a folder ``{root}/{name}``. Each write puts its rows in a new
version folder and only then appends one small record to ``_commits``; readers
take the newest committed version. A writer stopped part way leaves an
uncommitted folder that no reader ever resolves, so rerunning the job is all a
restart needs, and a reader sees either the old or the new table, never a mix.

Older versions are kept; they are what a reader that started before the
replacement is still scanning.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("tag", T.StringType()),
])


def _table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def new_version() -> str:
    """A name that sorts after those of all earlier versions."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, root: str, name: str, version: str, path: str, tag: str) -> None:
    """Make ``path`` the newest version of table ``name``: one appended record."""
    record = spark.createDataFrame([(version, path, None, tag)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{_table_dir(root, name)}/_commits")


def version_path(root: str, name: str, version: str) -> str:
    return f"{_table_dir(root, name)}/v={version}"


def write_table(df: DataFrame, root: str, name: str, tag: str = "",
                partition_by: list[str] | None = None, version: str | None = None) -> DataFrame:
    """Replace table ``name`` under ``root`` with the rows of ``df``.

    ``tag`` is stored with the commit (a streaming batch id, for instance) so a
    replayed writer can tell that its work is already committed. Tables that are
    written together may share a ``version``. Returns the committed table read back, which also cuts the lineage of ``df``.
    """
    spark = df.sparkSession
    version = version or new_version()
    path = version_path(root, name, version)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    commit_version(spark, root, name, version, path, tag)
    return stored


def write_split_tables(df: DataFrame, root: str, column: str,
                       tables: dict[str, tuple[str, T.StructType]], tag: str = ""
                       ) -> dict[str, DataFrame]:
    """Replace several tables from one pass over ``df``, routed by ``column``.

    ``tables`` maps each value of ``column`` to (table name, schema). The rows
    are written once, partitioned by ``column``; each partition folder then
    becomes the new version of its own table. One evaluation of ``df`` feeds
    every table, with no intermediate copy. Returns each table read back with
    its schema.
    """
    spark = df.sparkSession
    version = new_version()
    base = f"{root.rstrip('/')}/_split/{version}"
    df.write.mode("errorifexists").partitionBy(column).parquet(base)
    out = {}
    for value, (name, schema) in tables.items():
        path = f"{base}/{column}={value}"
        try:
            stored = spark.read.schema(schema).parquet(path)
        except Exception as exc:  # no row carried this value, so no folder
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            out[name] = write_table(spark.createDataFrame([], schema), root, name, tag=tag)
            continue
        commit_version(spark, root, name, version, path, tag)
        out[name] = stored
    return out


def _commits(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    location = f"{_table_dir(root, name)}/_commits"
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(location)
    except Exception as exc:  # no commit yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_commit(spark: SparkSession, root: str, name: str) -> dict | None:
    """The newest commit record of a table, or None when it was never written."""
    commits = _commits(spark, root, name)
    if commits is None:
        return None
    row = commits.orderBy(F.col("version").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return latest_commit(spark, root, name) is not None


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of a stored table."""
    commit = latest_commit(spark, root, name)
    if commit is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(commit["path"])


def read_tagged(spark: SparkSession, root: str, name: str, schema: T.StructType | str,
                before: int | None = None) -> DataFrame | None:
    """The rows written under all tags of a table that numbered deliveries add to, or None.

    A delivery written twice counts once, as last written. With ``before``, only deliveries of
    a lower number are read.
    """
    commits = _commits(spark, root, name)
    if commits is None:
        return None
    number = F.col("tag").cast("long")
    newest = (commits.where(number < before) if before is not None else commits).groupBy("tag").agg(
        F.max_by("path", "version").alias("path"))
    paths = [row.path for row in newest.collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else None
