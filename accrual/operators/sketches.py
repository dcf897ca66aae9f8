"""Approximate aggregates with bounded memory per group.

Each uses a mergeable sketch that Spark builds as a partial aggregate in every
task and merges after the shuffle, so memory per group is fixed by the
sketch's accuracy parameter, not by the number of rows or distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.dates import usable_period
from accrual.operators.amortize import explode_months, month_spine

#: HyperLogLog++ relative standard deviation for distinct accounts (1%).
DISTINCT_RSD = 0.01
#: Size of a month's stored set of accounts, as a power of two; the relative error is about 0.6%.
SPAN_SKETCH = 15
#: Quantile sketch accuracy: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000
#: Frequent-items sketch: candidates returned and map size tracked.
HEAVY_HITTER_CANDIDATES = 250
HEAVY_HITTER_TRACKED = 16384


def approx_distinct_customers_by_month(current: DataFrame) -> DataFrame:
    """Estimated distinct accounts with a slice (non-NULL amount) in each month."""
    usable = current.where(F.col("amount_usd").isNotNull()).select(
        "customer_id", "billing_start_date", "billing_end_date")
    return (explode_months(usable).groupBy("month")
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                 .alias("customers_est")))


def approx_amount_quantiles_by_product(current: DataFrame) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of positive amounts."""
    positive = current.where(F.col("amount_usd") > 0)
    q = F.percentile_approx(F.col("amount_usd").cast("double"), [0.5, 0.9, 0.99],
                            QUANTILE_ACCURACY)
    return (positive.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("product_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_hitter_customers(invoices: DataFrame, share: float = 0.01,
                                  slack: float = 0.0005) -> DataFrame:
    """Accounts holding at least ``share`` of all invoice rows, with estimated counts.

    One pass builds a frequent-items sketch of ``customer_id`` next to the exact
    row count. The sketch's count error is a small fraction of the row count, so
    reporting estimates at or above ``share - slack`` of the rows keeps every
    true heavy hitter and excludes accounts clearly below the share.
    """
    sketch = F.expr(f"approx_top_k(customer_id, {HEAVY_HITTER_CANDIDATES}, "
                    f"{HEAVY_HITTER_TRACKED})")
    agg = invoices.agg(F.count(F.lit(1)).alias("n_rows"), sketch.alias("top"))
    items = agg.select("n_rows", F.explode("top").alias("t")).select(
        "n_rows", F.col("t.item").alias("customer_id"), F.col("t.count").cast("double").alias("rows_est"))
    return (items.where(F.col("customer_id").isNotNull()
                        & (F.col("rows_est") >= F.col("n_rows") * (share - slack)))
            .select("customer_id", "rows_est"))


def account_sets(current: DataFrame) -> DataFrame:
    """``month, accounts``: the accounts present in each calendar month, as a mergeable sketch.

    Every month between the first and the last has a row; ``accounts`` is NULL where none was
    present. A sketch takes at most 32 KB, whatever the number of accounts.
    """
    counted = current.where(F.col("amount_usd").isNotNull() & F.col("customer_id").isNotNull() & usable_period())
    present = explode_months(counted.select("customer_id", "billing_start_date", "billing_end_date"))
    sets = present.groupBy("month").agg(F.hll_sketch_agg("customer_id", SPAN_SKETCH).alias("accounts"))
    return month_spine(counted).join(sets, "month", "left")


def distinct_accounts_any_period(sets: DataFrame) -> DataFrame:
    """``from_month, to_month, customers_est`` for every span of months, from :func:`account_sets` alone.

    One running union per first month answers all spans that start there.
    """
    spans = (sets.select(F.col("month").alias("from_month"))
             .join(sets.withColumnRenamed("month", "to_month"), F.col("from_month") <= F.col("to_month")))
    union = F.hll_union_agg("accounts").over(Window.partitionBy("from_month").orderBy("to_month"))
    return spans.select("from_month", "to_month",
                        F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).cast("double").alias("customers_est"))
