"""Attaching customer country and school use case to invoice rows.

Both attributes hang off different keys of an invoice (``customer_id`` and
``subscription_id``). Joining the invoice rows twice would shuffle the largest table
twice. Instead the distinct ``(subscription_id, customer_id)`` pairs are taken first (a
map-side combined aggregate, about one pair per subscription), the dimensions are joined
to those pairs, and the invoice rows are joined once, on both keys with NULL-safe
equality. Adaptive execution broadcasts whatever turns out small and otherwise splits
skewed partitions; the join key includes the subscription, so one large account does not
pile its rows onto one task.

Matching follows plain SQL left joins: exact text, NULL keys match nothing, an
unmatched row gets NULL, and repeated dimension rows repeat the invoice row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.functions.dates import period_days


def subscription_use_case(subscriptions: DataFrame, schools: DataFrame) -> DataFrame:
    """``subscription_id, use_case``: each subscription left-joined to its school."""
    subs = subscriptions.select("subscription_id", "school_id")
    sch = schools.select("school_id", "use_case")
    return subs.join(sch, "school_id", "left").select("subscription_id", "use_case")


def pair_dimensions(invoices: DataFrame, subscriptions: DataFrame, schools: DataFrame,
                    customers: DataFrame, distinct_customers: bool = False) -> DataFrame:
    """``subscription_id, customer_id, use_case, country`` for every key pair on invoices."""
    pairs = invoices.select("subscription_id", "customer_id").distinct()
    cust = customers.select("customer_id", "country")
    if distinct_customers:
        cust = customers.dropDuplicates().select("customer_id", "country")
    uc = subscription_use_case(subscriptions, schools)
    return (pairs
            .join(uc, "subscription_id", "left")
            .join(cust, "customer_id", "left")
            .select("subscription_id", "customer_id", "use_case", "country"))


def attach_dimensions(invoices: DataFrame, subscriptions: DataFrame, schools: DataFrame,
                      customers: DataFrame, distinct_customers: bool = False) -> DataFrame:
    """Invoice rows with ``use_case`` and ``country`` added (left-join semantics).

    ``distinct_customers`` counts identical repeated customer rows once instead
    of repeating the invoice per copy.
    """
    dims = pair_dimensions(invoices, subscriptions, schools, customers, distinct_customers)
    d = dims.alias("d")
    i = invoices.alias("i")
    cond = (F.col("i.subscription_id").eqNullSafe(F.col("d.subscription_id"))
            & F.col("i.customer_id").eqNullSafe(F.col("d.customer_id")))
    return i.join(d, cond, "inner").select("i.*", "d.use_case", "d.country")


def enrich_invoices(invoices: DataFrame, subscriptions: DataFrame, schools: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """Every invoice row with country, use case and its inclusive period length.

    Columns: ``invoice_id, amount_usd, billing_start_date, billing_end_date,
    billing_days, country, use_case``.
    """
    joined = attach_dimensions(invoices, subscriptions, schools, customers)
    return joined.select(
        "invoice_id", "amount_usd", "billing_start_date", "billing_end_date",
        period_days("billing_start_date", "billing_end_date").alias("billing_days"),
        "country", "use_case")
