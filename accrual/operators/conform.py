"""One standard spelling for each dimension value.

Values are alike when they are equal without white space at both ends and in lower case.
A column with a list of accepted values takes its standard spellings from there; for
countries, which have no list, the spelling found on the most rows is the standard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.operators.checks import ACCEPTED_VALUES

#: (model, column, accepted values or None where the rows decide).
COLUMNS = [("stg_customers", "country", None), *ACCEPTED_VALUES]
DIMENSIONS = ["customers", "schools", "subscriptions", "products"]


def _trimmed(value: str) -> F.Column:
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")


def _spellings(table: DataFrame, column: str, accepted: list[str] | None) -> DataFrame:
    """``value_field, standard_value, n_records`` of one column."""
    found = (table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value_field"))
             .agg(F.count(F.lit(1)).alias("n_records"))
             .withColumn("spelling", _trimmed("value_field")).withColumn("alike", F.lower("spelling")))
    if accepted:
        return found.withColumn("standard_value", F.when(F.col("alike").isin(accepted), F.col("alike")))
    rows = found.groupBy("alike", "spelling").agg(F.sum("n_records").alias("rows"))
    most = rows.groupBy("alike").agg(F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("most"))
    return found.join(most, "alike").withColumn("standard_value", F.nullif("most", F.lit("")))


def standard_values(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per column and stored value, with its standard form (NULL if it has none)."""
    return reduce(DataFrame.unionByName, (
        _spellings(sources[model.removeprefix("stg_")], column, accepted)
        .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                "value_field", "standard_value", "n_records")
        for model, column, accepted in COLUMNS))


def conformed(table: DataFrame, name: str, spellings: DataFrame) -> DataFrame:
    """``table`` with standard values in place of stored ones; all else stays."""
    out = table
    for model, column, _ in COLUMNS:
        if model == f"stg_{name}":
            known = (spellings.where((F.col("model") == model) & (F.col("column_name") == column))
                     .select(F.col("value_field").alias(column), "standard_value"))
            out = (out.join(known, column, "left")
                   .withColumn(column, F.coalesce("standard_value", column)).drop("standard_value"))
    return out.select(table.columns)
