"""Revenue in whole cents: monthly slices that add up to the invoice exactly.

Each month gets the whole cents of its exact share. The cents left over go one each to the
months that lost the largest fractions, so no sum ever needs a tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.functions.dates import months_between_inclusive, overlap_days, period_days, usable_period
from accrual.operators.enrich import attach_dimensions
from accrual.sources.schemas import MONEY, TOTAL_MONEY

START, END = "billing_start_date", "billing_end_date"
GROUP = ["use_case", "country"]


def spread_invoices(current: DataFrame, subscriptions: DataFrame, schools: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """The invoices that can be spread (amount and usable period), with use case and country."""
    usable = current.where(F.col("amount_usd").isNotNull() & usable_period(START, END)).select(
        "invoice_id", "customer_id", "subscription_id", START, END, "amount_usd")
    return attach_dimensions(usable, subscriptions, schools, customers, distinct_customers=True).select(
        "invoice_id", START, END, "amount_usd", *GROUP)


def cent_slices(invoices: DataFrame) -> DataFrame:
    """One row per invoice of :func:`spread_invoices` and month, in whole cents.

    All months of an invoice are shared out inside its own row, without a shuffle. Whole
    periods are split off before multiplying, so that no product exceeds a long.
    """
    days = period_days(START, END).cast("long")
    cents = (F.abs("amount_usd") * 100).cast("long")

    def whole(column: str) -> F.Column:
        return F.call_function("div", F.col(column), F.col("days"))

    def billed(month: F.Column) -> F.Column:
        return F.struct(month.alias("month"), overlap_days(START, END, month).alias("days_in_month"))

    def share(part: F.Column) -> F.Column:
        own = part["days_in_month"]
        rest = (F.col("cents") % F.col("days")) * own
        return F.struct((-(rest % F.col("days"))).alias("cut_off"), part["month"].alias("month"), own.alias("days_in_month"),
                        (whole("cents") * own + F.call_function("div", rest, F.col("days"))).alias("cents"))

    shares = (invoices.withColumns({"days": days, "cents": cents})
              .withColumn("shares", F.array_sort(F.transform(
                  F.transform(months_between_inclusive(START, END), billed), share))))
    # the fractions cut off add up to whole cents; no invoice is without months, and an outer explode
    # spares Spark the filter on them, which would work out all shares once more
    cut_off = F.aggregate("shares", F.lit(0).cast("long"), lambda total, s: total - s["cut_off"])
    placed = (shares.withColumn("cut_off", cut_off).withColumn("left_over", whole("cut_off"))
              .select("invoice_id", *GROUP, "amount_usd", "left_over", F.posexplode_outer("shares").alias("place", "share")))
    cents = F.col("share.cents") + F.when(F.col("place") < F.col("left_over"), 1).otherwise(0)
    usd = (cents.cast("decimal(18,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(MONEY)
    return placed.select("invoice_id", F.col("share.month").alias("month"), "country", "use_case",
                         F.col("share.days_in_month").alias("days_in_month"),
                         F.when(F.col("amount_usd") < 0, -usd).otherwise(usd).cast(MONEY).alias("mrr_usd"))


def cent_mart(slices: DataFrame) -> DataFrame:
    """MRR per month, use case and country, without any rounding."""
    return slices.groupBy("month", *GROUP).agg(F.sum("mrr_usd").cast(TOTAL_MONEY).alias("mrr_usd"))


def unequal_totals(mart: DataFrame, invoices: DataFrame) -> DataFrame:
    """Use cases and countries whose mart total is not exactly that of the spread invoices."""
    sides = (mart.select(*GROUP, F.col("mrr_usd").alias("difference"))
             .unionByName(invoices.select(*GROUP, (-F.col("amount_usd")).cast(TOTAL_MONEY).alias("difference"))))
    return sides.groupBy(*GROUP).agg(F.sum("difference").alias("difference")).where("difference != 0")
