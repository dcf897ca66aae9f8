"""Reports on how invoices and revenue changed over time.

* :func:`version_history` lists every loaded version of every invoice with the time it
  was valid and what it changed.
* :func:`close_ledger` books revenue month by month: a closed month stays closed, and what
  later loads change is posted at the next close.
* :func:`deferred_runoff` shows when revenue already invoiced will be recognized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.dates import month_of
from accrual.functions.money import round_cents
from accrual.operators.amortize import monthly_slices
from accrual.sources.schemas import INVOICES, SLICE_MONEY

#: Days after the end of a month during which its close still takes new loads.
CLOSE_DAYS = 5


def version_history(invoices: DataFrame) -> DataFrame:
    """One row per distinct (``invoice_id``, ``loaded_at``), numbered in load order.

    ``changed_columns`` names the columns that differ from the version before (NULL equals
    NULL); it is empty for the first version and for a reload that changes nothing.
    """
    in_order = Window.partitionBy("invoice_id").orderBy("loaded_at")
    last_load = F.lag("loaded_at").over(in_order)
    versions = (invoices.withColumn("last_load", last_load)
                .where(F.col("last_load").isNull() | (F.col("last_load") < F.col("loaded_at"))))
    compared = [c for c in INVOICES.fieldNames() if c not in ("invoice_id", "loaded_at")]
    numbered = (versions.withColumn("version_no", F.row_number().over(in_order))
                .withColumn("valid_to", F.lead("loaded_at").over(in_order))
                .withColumn("previous", F.lag(F.struct(*compared)).over(in_order)))
    changed = F.array_compact(F.array(*(
        F.when(~F.col(c).eqNullSafe(F.col("previous")[c]), F.lit(c)) for c in compared)))
    return numbered.select(
        "invoice_id", "version_no", F.col("loaded_at").alias("valid_from"), "valid_to", "amount_usd",
        (F.col("amount_usd") - F.col("previous.amount_usd")).cast("decimal(38,2)").alias("amount_change"),
        F.when(F.col("previous").isNull(), F.array().cast("array<string>")).otherwise(changed)
        .alias("changed_columns"))


def close_ledger(invoices: DataFrame) -> DataFrame:
    """``close_month, service_month, posted_usd``: what each monthly close posts.

    The close of a month takes the rows loaded up to five days after its end. Each version
    adds its slices at its close and takes back those of the version it replaces, so the
    invoices are read once whatever the number of closes. A service month is first posted
    at its own close, in full. Months after the last close are not posted yet.
    """
    closes = month_of(F.date_sub(F.col("loaded_at").cast("date"), CLOSE_DAYS))
    latest = Window.partitionBy("invoice_id", "close_month").orderBy(F.col("loaded_at").desc())
    taken = (invoices.withColumn("close_month", closes)
             .withColumn("rank", F.row_number().over(latest)).where("rank = 1"))
    until = F.lead("close_month").over(Window.partitionBy("invoice_id").orderBy("close_month"))
    slices = (monthly_slices(taken.withColumn("until", until))
              .where(F.col("mrr_usd").isNotNull())
              .select("month", "mrr_usd", F.explode(F.array(
                  F.struct(F.col("close_month").alias("at"), F.lit(False).alias("back")),
                  F.struct(F.col("until").alias("at"), F.lit(True).alias("back")))).alias("change"))
              .where(F.col("change.at").isNotNull()))
    signed = F.when(F.col("change.back"), -F.col("mrr_usd")).otherwise(F.col("mrr_usd"))
    changes = (slices.groupBy(F.greatest("change.at", "month").alias("close_month"),
                              F.col("month").alias("service_month"))
               .agg(F.sum(signed).cast(SLICE_MONEY).alias("change")))
    by_close = Window.partitionBy("service_month").orderBy("close_month")
    value = round_cents(F.sum("change").over(by_close))
    last_close = invoices.agg(F.max(closes)).scalar()
    return (changes.withColumn("value", value)
            .withColumn("posted_usd", (F.col("value") - F.coalesce(F.lag("value").over(by_close), F.lit(0)))
                        .cast("decimal(38,2)"))
            .where((F.col("posted_usd") != 0) & (F.col("close_month") <= last_close))
            .select("close_month", "service_month", "posted_usd"))


def deferred_runoff(current: DataFrame) -> DataFrame:
    """``balance_month, month, invoices, scheduled_usd`` for revenue invoiced but not yet earned.

    Slices are summed per month of issue and month of service first. That table is bounded
    by the calendar, and only its rows are repeated for every month end between the two.
    """
    issued = month_of("invoice_date")
    sums = (monthly_slices(current.where(F.col("invoice_date").isNotNull() & F.col("amount_usd").isNotNull()))
            .where(issued < F.col("month"))
            .groupBy(issued.alias("issued"), "month")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("mrr_usd").alias("scheduled")))
    month_ends = F.sequence("issued", F.add_months("month", -1), F.expr("INTERVAL 1 MONTH"))
    return (sums.withColumn("balance_month", F.explode(month_ends))
            .groupBy("balance_month", "month")
            .agg(F.sum("invoices").alias("invoices"), round_cents(F.sum("scheduled")).alias("scheduled_usd")))
