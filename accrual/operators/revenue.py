"""Billing against recognition, point-in-time marts and restatement of closed months.

Per-month series here are tiny (one row per calendar month), so their running
sums use a window over the calendar; the heavy work is the slicing and the
partial aggregates that produce those series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.dates import month_of, usable_period
from accrual.functions.money import ratio, round_cents
from accrual.operators.amortize import invoice_amortized, monthly_slices
from accrual.operators.marts import MART_KEYS, mart_mrr_by_use_case
from accrual.operators.versions import current_versions, loaded_by

START, END = "billing_start_date", "billing_end_date"
MONEY2 = "decimal(38,2)"


def _months(*frames: DataFrame) -> DataFrame:
    """Calendar from the smallest to the largest ``month`` of the frames, gaps included."""
    union = frames[0].select("month")
    for f in frames[1:]:
        union = union.unionByName(f.select("month"))
    bounds = union.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    return (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))


def recognized_by_month(current: DataFrame) -> DataFrame:
    """Exact recognized revenue per month (``_recognized``) of usable rows with an amount."""
    return (monthly_slices(current.where(F.col("amount_usd").isNotNull())
                           .select(START, END, "amount_usd"))
            .groupBy("month").agg(F.sum("mrr_usd").alias("_recognized")))


def billings_vs_recognized(current: DataFrame) -> DataFrame:
    """Per month: amounts invoiced (by issue date) against revenue recognized."""
    billed = (current.where(F.col("invoice_date").isNotNull())
              .groupBy(month_of("invoice_date").alias("month"))
              .agg(F.sum("amount_usd").alias("_billed")))
    recognized = recognized_by_month(current)
    j = billed.join(recognized, "month", "full_outer")
    zero = F.lit(0)
    return j.select("month", round_cents(F.coalesce("_billed", zero)).alias("billed_usd"),
                    round_cents(F.coalesce("_recognized", zero)).alias("recognized_usd"))


def deferred_revenue_balance(current: DataFrame) -> DataFrame:
    """Month-end deferred revenue: billed to date less recognized to date."""
    usable = current.where(F.col("amount_usd").isNotNull() & F.col("invoice_date").isNotNull()
                           & usable_period(START, END))
    billed = (usable.groupBy(month_of("invoice_date").alias("month"))
              .agg(F.sum("amount_usd").alias("_billed")))
    recognized = recognized_by_month(usable)
    cal = _months(billed, recognized)
    j = cal.join(billed, "month", "left").join(recognized, "month", "left")
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0)
    b = F.sum(F.coalesce("_billed", zero)).over(w)
    r = F.sum(F.coalesce("_recognized", zero)).over(w)
    return j.select("month", b.alias("_b"), r.alias("_r")).select(
        "month", round_cents("_b").alias("billed_to_date"),
        round_cents("_r").alias("recognized_to_date"),
        round_cents(F.col("_b").cast("decimal(37,11)") - F.col("_r").cast("decimal(37,11)")).alias("deferred_balance"))


def credit_note_rate_by_product(current: DataFrame) -> DataFrame:
    """Per product: invoices, credit notes, amounts billed and credited, credit ratio."""
    amt = F.col("amount_usd")
    agg = (current.where(amt.isNotNull() & (amt != 0)).groupBy("product_id").agg(
        F.count(F.when(amt > 0, 1)).alias("invoices"),
        F.count(F.when(amt < 0, 1)).alias("credit_notes"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast(MONEY2).alias("billed_usd"),
        F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0)).cast(MONEY2).alias("credited_usd")))
    return agg.withColumn("credit_ratio", ratio("credited_usd", "billed_usd"))


def mart_as_of(sources: dict[str, DataFrame], cutoff: str) -> DataFrame:
    """The flagship mart over rows loaded by ``cutoff``, latest version per invoice."""
    current = current_versions(loaded_by(sources["invoices"], cutoff))
    slices = invoice_amortized(current, sources["subscriptions"], sources["schools"],
                               sources["customers"])
    return mart_mrr_by_use_case(slices)


def mart_snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups whose value changed, appeared or vanished between two marts."""
    b = before.select(*[F.col(k).alias(f"b_{k}") for k in MART_KEYS],
                      F.col("mrr_usd").alias("mrr_before"), F.lit(True).alias("_b"))
    a = after.select(*[F.col(k).alias(f"a_{k}") for k in MART_KEYS],
                     F.col("mrr_usd").alias("mrr_after"), F.lit(True).alias("_a"))
    cond = None
    for k in MART_KEYS:
        c = F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}"))
        cond = c if cond is None else cond & c
    j = b.join(a, cond, "full_outer")
    keys = [F.when(F.col("_a").isNotNull(), F.col(f"a_{k}")).otherwise(F.col(f"b_{k}")).alias(k)
            for k in MART_KEYS]
    zero = F.lit(0).cast(MONEY2)
    differs = (F.col("_a").isNull() | F.col("_b").isNull()
               | ~F.col("mrr_before").eqNullSafe(F.col("mrr_after")))
    return j.where(differs).select(
        *keys, F.col("mrr_before").cast(MONEY2).alias("mrr_before"),
        F.col("mrr_after").cast(MONEY2).alias("mrr_after"),
        (F.coalesce("mrr_after", zero) - F.coalesce("mrr_before", zero)).cast(MONEY2).alias("delta"))


def late_load_restatement(invoices: DataFrame, close_days: int = 5) -> DataFrame:
    """Per month: MRR as closed ``close_days`` days after month end versus from all rows.

    A month's close is 00:00 on day ``close_days + 1`` of the following month.
    Instead of rebuilding once per month, each distinct version learns when it
    was superseded (the next load of its invoice_id); a slice of month M counts
    toward the closed view when its version was loaded before M's close and not
    yet superseded by then, and toward the final view when it is the latest
    version. One pass over all versions serves every month.
    """
    versions = invoices.dropDuplicates(["invoice_id", "loaded_at"])
    w = Window.partitionBy("invoice_id").orderBy("loaded_at")
    versions = versions.withColumn("_next_load", F.lead("loaded_at").over(w))
    slices = monthly_slices(versions.select("invoice_id", "loaded_at", "_next_load",
                                            START, END, "amount_usd"))
    close = F.date_add(F.add_months("month", 1), close_days).cast("timestamp_ntz")
    in_closed = (F.col("loaded_at") < close) & (F.col("_next_load").isNull()
                                               | (F.col("_next_load") >= close))
    in_final = F.col("_next_load").isNull()
    per_month = (slices.where(in_closed | in_final)
                 .groupBy("month")
                 .agg(F.sum(F.when(in_closed, F.col("mrr_usd"))).alias("_closed"),
                      F.sum(F.when(in_final, F.col("mrr_usd"))).alias("_final")))
    zero = F.lit(0)
    out = per_month.select("month", round_cents(F.coalesce("_closed", zero)).alias("closed_mrr"),
                           round_cents(F.coalesce("_final", zero)).alias("final_mrr"))
    return out.withColumn("restatement", (F.col("final_mrr") - F.col("closed_mrr")).cast(MONEY2))
