"""Declared schemas of the five raw billing sources and of the stored tables.

Every column is nullable: constraints are asserted by the data checks in
``accrual.operators.checks``, so rows that break them must still load.
Identifiers are text, money is ``DECIMAL(18,2)`` in US dollars, and load times
are zone-free timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
#: A slice: money times a day count over a day count, kept to 11 decimals.
SLICE_MONEY = T.DecimalType(38, 11)
#: A rounded aggregate of money.
TOTAL_MONEY = T.DecimalType(38, 2)


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


INVOICES = _fields(
    ("invoice_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("subscription_id", T.StringType()),
    ("product_id", T.StringType()),
    ("invoice_date", T.DateType()),
    ("billing_start_date", T.DateType()),
    ("billing_end_date", T.DateType()),
    ("amount_usd", MONEY),
    ("loaded_at", T.TimestampNTZType()),
)

SUBSCRIPTIONS = _fields(
    ("subscription_id", T.StringType()),
    ("subscription_type", T.StringType()),
    ("school_id", T.StringType()),
    ("billing_method", T.StringType()),
    ("status", T.StringType()),
    ("start_date", T.DateType()),
    ("billed_until_date", T.DateType()),
)

CUSTOMERS = _fields(
    ("customer_id", T.StringType()),
    ("company_name", T.StringType()),
    ("country", T.StringType()),
    ("default_billing_method", T.StringType()),
)

SCHOOLS = _fields(
    ("school_id", T.StringType()),
    ("school_name", T.StringType()),
    ("use_case", T.StringType()),
)

PRODUCTS = _fields(
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("billing_frequency", T.StringType()),
)

#: The five raw sources by name, in load order.
SOURCES: dict[str, T.StructType] = {
    "invoices": INVOICES,
    "subscriptions": SUBSCRIPTIONS,
    "customers": CUSTOMERS,
    "schools": SCHOOLS,
    "products": PRODUCTS,
}

#: Primary key of each source.
PRIMARY_KEYS: dict[str, str] = {
    "invoices": "invoice_id",
    "customers": "customer_id",
    "products": "product_id",
    "subscriptions": "subscription_id",
    "schools": "school_id",
}

SLICES = _fields(
    ("month", T.DateType()),
    ("invoice_id", T.StringType()),
    ("country", T.StringType()),
    ("use_case", T.StringType()),
    ("amount_usd", MONEY),
    ("billing_days", T.IntegerType()),
    ("days_in_month", T.IntegerType()),
    ("mrr_usd", SLICE_MONEY),
)

MART = _fields(
    ("month", T.DateType()),
    ("use_case", T.StringType()),
    ("country", T.StringType()),
    ("mrr_usd", TOTAL_MONEY),
)
