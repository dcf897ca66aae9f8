"""Price levels of products over time, by optimal segmentation.

A product's months are cut into levels, each with the price most of its invoices have. Spark
counts, for every span of months, the invoices at its most frequent price. That table is
bounded by the calendar, and the best cut follows from it product by product.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.dates import month_of
from accrual.sources.schemas import MONEY

LEVELS = ("product_id string, from_month date, to_month date, price_usd decimal(18,2), fitting_invoices bigint, "
          "invoices bigint")


def span_prices(invoices: DataFrame) -> DataFrame:
    """``product_id, first, last, price``: the most frequent amounts of spans of months.

    ``invoices`` has ``product_id, month, amount_usd``. Each amount gives a row for every two
    months in which it occurs, so an amount seen once gives one; of each span the row with most
    invoices stays, ties to the higher amount. A span without a row has the price of a part of it.
    """
    counts = invoices.groupBy("product_id", "amount_usd", "month").agg(F.count("*").alias("n"))
    months = F.array_sort(F.collect_list(F.struct("month", "n"))).alias("months")
    amounts = counts.groupBy("product_id", "amount_usd").agg(months)
    starts = amounts.select("product_id", "amount_usd", "months", F.posexplode("months").alias("at", "start"))
    later = F.slice("months", F.col("at") + 1, F.size("months"))
    spans = starts.select("product_id", "amount_usd", F.col("start.month").alias("first"),
                          F.explode(later).alias("end"))
    so_far = (Window.partitionBy("product_id", "amount_usd", "first").orderBy("end.month"))
    return (spans.select("product_id", "first", F.col("end.month").alias("last"),
                         F.struct(F.sum("end.n").over(so_far).alias("fitting"), F.col("amount_usd").alias("usd")).alias("price"))
            .groupBy("product_id", "first", "last").agg(F.max("price").alias("price")))


def best_levels(months: list, invoices: list[int], prices: dict, cost: float) -> Iterator[tuple]:
    """The best cut of one product's ``months``: first and last month, price, fitting, invoices.

    ``prices`` maps two months to (fitting invoices, price). Every level costs a share ``cost``
    of all invoices. Ties go to fewer levels, then to the earliest changes.
    """
    n, total = len(months), sum(invoices)
    best = {}
    for width in range(n):
        for i in range(n - width):
            j = i + width
            inner = [best[i + 1, j], best[i, j - 1]] if width else []
            best[i, j] = max([prices.get((months[i], months[j]), (0, 0)), *inner])
    after = [(0.0, 0, 0)] * (n + 1)  # value, minus levels and minus the end of the first level, from a month on
    for i in reversed(range(n)):
        after[i] = max((round(best[i, j][0] - cost * total + after[j + 1][0], 6), after[j + 1][1] - 1, -j)
                       for j in range(i, n))
    start = 0
    while start < n:
        end = -after[start][2]
        fitting, usd = best[start, end]
        yield months[start], months[end], usd, fitting, sum(invoices[start:end + 1])
        start = end + 1


def price_change_points(current: DataFrame, cost: float = 0.01) -> DataFrame:
    """One row per product and price level, with the invoices that have the level's price."""
    invoices = current.where((F.col("amount_usd") > 0) & F.col("product_id").isNotNull()
                             & F.col("billing_start_date").isNotNull()).select(
        "product_id", month_of("billing_start_date").alias("month"), F.col("amount_usd").cast(MONEY))
    counts = invoices.groupBy("product_id", "month").agg(F.count("*").alias("invoices"))
    table = (span_prices(invoices).select("product_id", "first", "last", "price.fitting", "price.usd")
             .unionByName(counts.select("product_id", F.col("month").alias("first"), "invoices"), allowMissingColumns=True))

    def levels(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows["invoices"].notna()].sort_values("first")
        spans = rows[rows["invoices"].isna()]
        prices = {(a, b): (int(n), usd) for a, b, n, usd in
                  zip(spans["first"], spans["last"], spans["fitting"], spans["usd"])}
        found = best_levels(list(own["first"]), [int(n) for n in own["invoices"]], prices, cost)
        return pd.DataFrame([(rows["product_id"].iloc[0], *level) for level in found],
                            columns=[c.split()[0] for c in LEVELS.split(", ")])

    return table.groupBy("product_id").applyInPandas(levels, LEVELS)
