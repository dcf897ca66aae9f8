"""Reading the raw billing sources.

Parquet exports are read with their declared schema, so a column whose stored
type does not fit fails the read instead of silently becoming NULL. CSV seeds
are parsed with ``FAILFAST`` for the same reason.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accrual.sources.schemas import SOURCES

#: A CSV line on which every quoted field also ends. Lines with quotes elsewhere do not match.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
WHOLE_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def read_source(spark: SparkSession, location: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Full scan of one raw source, ``{location}/{name}.parquet`` or, in a seed folder, ``.csv``.

    The declared schema is applied on read; Catalyst prunes the columns and
    pushes filters of later steps into the Parquet scan. A CSV seed is read only
    where the folder holds no Parquet file of that name.
    """
    schema = schema or SOURCES[name]
    path = f"{location.rstrip('/')}/{name}"
    try:
        return spark.read.schema(schema).parquet(f"{path}.parquet")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return load_seed(spark, f"{path}.csv", schema)


def load_sources(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """All five raw sources of a folder, by name."""
    return {name: read_source(spark, location, name) for name in SOURCES}


def quotes_span_lines(spark: SparkSession, path: str, line_end: str) -> bool:
    """Whether quoted text of a CSV seed may hold line ends, from one scan of its lines."""
    lines = spark.read.option("lineSep", line_end).text(path)
    return lines.where(F.col("value").contains('"') & ~F.col("value").rlike(WHOLE_LINE)).count() > 0


def load_seed(spark: SparkSession, path: str, schema: T.StructType, line_end: str | None = None) -> DataFrame:
    """A headered CSV seed (a file or a folder of files) with a declared schema.

    Quotes are doubled inside quoted text, which may span lines; an empty field is NULL. A
    value that does not fit its type fails the job, also an amount with more decimals than
    declared, which Spark alone would round. Without ``line_end`` any line end is read, and
    breaks inside quoted text become plain newlines; with it, they stay as they are.

    With ``line_end``, several tasks share a large file, unless quoted text in the seed spans
    lines: then where a record starts is only known from the start of its file.
    """
    exact = T.DecimalType(38, 18)
    raw = T.StructType([T.StructField(f.name, exact if isinstance(f.dataType, T.DecimalType) else f.dataType)
                        for f in schema.fields])
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    rows = (reader.schema(raw)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .option("multiLine", line_end is None or quotes_span_lines(spark, path, line_end))
            .option("escape", '"')
            .csv(path))

    def declared(field: T.StructField) -> F.Column:
        value = F.col(field.name)
        if not isinstance(field.dataType, T.DecimalType):
            return value
        fitted = value.cast(field.dataType)
        misfit = F.raise_error(F.concat(F.lit(f"{field.name} does not fit its type: "), value.cast("string")))
        return F.when(value.isNull() | (fitted == value), fitted).otherwise(misfit).alias(field.name)

    return rows.select(*map(declared, schema.fields))


def check_stored_types(spark: SparkSession, location: str, name: str,
                       schema: T.StructType | None = None) -> None:
    """Fail unless the stored file's column types are the declared ones.

    Reads only the Parquet footer. Declaring a schema on read does not convert
    values, and a column that a query never touches is never decoded, so a
    loader checks the stored types up front: a text amount or a date stored as
    a string fails the load instead of surfacing later, or never.
    """
    schema = schema or SOURCES[name]
    stored = {f.name: f.dataType for f in
              spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet").schema.fields}
    wrong = [f"{f.name}: stored {stored.get(f.name)}, declared {f.dataType.simpleString()}"
             for f in schema.fields if stored.get(f.name) != f.dataType]
    if wrong:
        raise TypeError(f"source {name!r} does not fit its declared schema: " + "; ".join(wrong))


def publish_views(sources: dict[str, DataFrame]) -> None:
    """Publish each source under its own name for SQL, storing no rows."""
    for name, frame in sources.items():
        frame.createOrReplaceTempView(name)


def seed_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the five sources with declared schemas, publish them, count rows.

    Every source's stored types are checked against its declared schema first.
    Returns one row per source: ``table_name`` and ``row_count`` (repeated rows
    included). The counts run as one Spark job over a union of per-source
    counts, each a partial aggregate over a column-free scan.
    """
    for name in SOURCES:
        check_stored_types(spark, location, name)
    sources = load_sources(spark, location)
    publish_views(sources)
    counts = [
        frame.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, frame in sources.items()
    ]
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result
