"""Settling credit notes against invoices, as receivables accounting does.

Each subscription has a queue of invoices and a queue of credit notes. Laid end to end, both
queues measure out the same line of dollars, and a credit note is set against the invoices
that cover its stretch of that line. Running totals give the stretches and a running minimum
finds what covers them, so no credit note is compared with all invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.operators.running import running
from accrual.sources.schemas import TOTAL_MONEY


def credit_note_allocation(current: DataFrame) -> DataFrame:
    """``credit_invoice_id, invoice_id, subscription_id, credited_usd``: oldest invoices first.

    Queues follow the billing start (NULL last), then ``invoice_id``. What no invoice of the
    subscription can take any more comes with ``invoice_id`` NULL.
    """
    amount = F.col("amount_usd")
    documents = current.where(F.col("subscription_id").isNotNull() & (amount != 0)).select(
        "subscription_id", (amount < 0).alias("is_credit"), F.lit(False).alias("is_rest"), "billing_start_date",
        "invoice_id", F.abs(amount).cast(TOTAL_MONEY).alias("usd"))
    credited = (documents.where("is_credit").groupBy("subscription_id")
                .agg(F.sum("usd").cast(TOTAL_MONEY).alias("usd")))
    # the end of each invoice queue takes whatever the invoices before it cannot
    rest = credited.select("subscription_id", F.lit(False).alias("is_credit"), F.lit(True).alias("is_rest"), "usd")
    queued = (documents.join(credited.select("subscription_id"), "subscription_id", "left_semi")
              .unionByName(rest, allowMissingColumns=True))
    ends = running(queued, ["subscription_id", "is_credit"],
                   [F.col("is_rest"), F.col("billing_start_date").asc_nulls_last(), F.col("invoice_id")],
                   end=("sum", F.col("usd")))
    stretch = F.struct("end", "usd", "invoice_id")
    # from the far end of the line: the nearest document seen so far of either queue covers this place
    covered = running(ends, ["subscription_id"], [F.col("end").desc(), F.col("is_credit"), F.col("usd")],
                      credit=("min", F.when(F.col("is_credit"), stretch)),
                      invoice=("min", F.when(~F.col("is_credit"), stretch)))
    shared = (F.least("credit.end", "invoice.end")
              - F.greatest(F.col("credit.end") - F.col("credit.usd"), F.col("invoice.end") - F.col("invoice.usd")))
    return (covered.select(F.col("credit.invoice_id").alias("credit_invoice_id"),
                           F.col("invoice.invoice_id").alias("invoice_id"), "subscription_id",
                           shared.cast(TOTAL_MONEY).alias("credited_usd"))
            .where("credit_invoice_id IS NOT NULL AND credited_usd > 0"))
