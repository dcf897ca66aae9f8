"""Spreading invoices over calendar months (and days) by day count.

The interval join of invoices against a month calendar is rewritten as a
``Generate``: each usable period explodes into exactly the months it touches,
``sequence(trunc(start), trunc(end), 1 month)``. That is the same result as
joining a month spine on ``start <= month_end AND end >= month`` but needs no
nested-loop join, no second scan for the calendar bounds and no shuffle; the
work is proportional to the number of slices produced.

A slice is ``amount_usd * days_in_month / billing_days``: multiply first, one
division rounded half away from zero at 11 decimals. Rows with a NULL date or
an end before the start produce no slice; a NULL amount gives a NULL slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.dates import (
    month_of, months_between_inclusive, overlap_days, period_days, usable_period,
)
from accrual.functions.money import daily_rate, prorate, round_cents
from accrual.operators.enrich import attach_dimensions

START, END = "billing_start_date", "billing_end_date"


def month_spine(invoices: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Every first-of-month from the earliest start's month to the latest end's.

    Gaps are included. Empty when either column has no value or the range runs
    backwards. The bounds are one global aggregate (a partial aggregate per task
    and a single tiny final step); the calendar itself is generated from them.
    """
    bounds = invoices.agg(F.min(start).alias("lo"), F.max(end).alias("hi"))
    ok = F.col("lo").isNotNull() & F.col("hi").isNotNull() & (month_of("hi") >= month_of("lo"))
    return (bounds.where(ok)
            .select(F.explode(months_between_inclusive("lo", "hi")).alias("month")))


def explode_months(df: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """One row per usable input row and calendar month its period overlaps.

    Adds ``month``, ``billing_days`` and ``days_in_month``.
    """
    return (df.where(usable_period(start, end))
            .withColumn("month", F.explode(months_between_inclusive(start, end)))
            .withColumn("billing_days", period_days(start, end))
            .withColumn("days_in_month", overlap_days(start, end, "month")))


def monthly_slices(invoices: DataFrame, start: str = START, end: str = END,
                   amount: str = "amount_usd") -> DataFrame:
    """Input rows exploded to months with ``mrr_usd``, the prorated share."""
    return (explode_months(invoices, start, end)
            .withColumn("mrr_usd", prorate(amount, "days_in_month", "billing_days")))


def invoice_amortized(invoices: DataFrame, subscriptions: DataFrame, schools: DataFrame,
                      customers: DataFrame, distinct_customers: bool = False) -> DataFrame:
    """The slice table: one row per invoice row and overlapped month.

    Columns: ``month, invoice_id, country, use_case, amount_usd, billing_days,
    days_in_month, mrr_usd``. Dimensions are joined before the explode, so the
    joins move invoice rows, not slices.
    """
    enriched = attach_dimensions(
        invoices.select("invoice_id", "customer_id", "subscription_id", START, END, "amount_usd"),
        subscriptions, schools, customers, distinct_customers)
    return monthly_slices(enriched).select(
        "month", "invoice_id", "country", "use_case", "amount_usd",
        "billing_days", "days_in_month", "mrr_usd")


def daily_recognition(invoices: DataFrame, start: str = START, end: str = END,
                      amount: str = "amount_usd") -> DataFrame:
    """Revenue recognized per calendar day, each document spread evenly over its days.

    Returns ``day, revenue_usd, invoices`` for every day at least one usable
    document covers. Rather than exploding documents into days (a blow-up by
    the period length), each document adds its daily rate at its start and
    removes it the day after its end. The changes are aggregated per day
    (map-side combined), so what reaches the running sum is one row per
    distinct boundary day: bounded by the calendar, not by the data.
    """
    usable = invoices.where(usable_period(start, end) & F.col(amount).isNotNull())
    rate = daily_rate(amount, period_days(start, end))
    events = usable.select(
        F.explode(F.array(
            F.struct(F.col(start).alias("day"), rate.alias("delta"), F.lit(1).alias("n")),
            F.struct(F.date_add(F.col(end), 1).alias("day"), (-rate).alias("delta"),
                     F.lit(-1).alias("n")),
        )).alias("e")).select("e.*")
    per_day = events.groupBy("day").agg(F.sum("delta").alias("delta"), F.sum("n").alias("n"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (per_day
               .withColumn("value", F.sum("delta").over(w))
               .withColumn("covering", F.sum("n").over(w))
               .withColumn("next_day", F.lead("day").over(Window.orderBy("day"))))
    segments = running.where(F.col("covering") > 0)
    return (segments
            .select(F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day"),
                    "value", "covering")
            .select("day", round_cents("value").alias("revenue_usd"),
                    F.col("covering").cast("long").alias("invoices")))
