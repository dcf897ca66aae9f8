"""Staging: typed projections of the raw sources.

Staging keeps every row (credit notes, cancelled subscriptions, repeated rows)
and only fixes the column list and types; nothing is filtered, renamed or
deduplicated, so the data checks see the sources exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.sources.schemas import CUSTOMERS, INVOICES, PRODUCTS, SCHOOLS, SUBSCRIPTIONS


def _typed(raw: DataFrame, schema, columns: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in schema.fields}
    return raw.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])


def stg_invoices(raw: DataFrame) -> DataFrame:
    """The eight business columns of an invoice, dates and amount typed."""
    return _typed(raw, INVOICES, [
        "invoice_id", "customer_id", "subscription_id", "product_id",
        "invoice_date", "billing_start_date", "billing_end_date", "amount_usd"])


def stg_subscriptions(raw: DataFrame) -> DataFrame:
    return _typed(raw, SUBSCRIPTIONS, [f.name for f in SUBSCRIPTIONS.fields])


def stg_customers(raw: DataFrame) -> DataFrame:
    return _typed(raw, CUSTOMERS, [f.name for f in CUSTOMERS.fields])


def stg_schools(raw: DataFrame) -> DataFrame:
    return _typed(raw, SCHOOLS, [f.name for f in SCHOOLS.fields])


def stg_products(raw: DataFrame) -> DataFrame:
    return _typed(raw, PRODUCTS, [f.name for f in PRODUCTS.fields])


def stage_all(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged frames of the five sources, keyed ``stg_<name>``."""
    return {
        "stg_invoices": stg_invoices(sources["invoices"]),
        "stg_subscriptions": stg_subscriptions(sources["subscriptions"]),
        "stg_customers": stg_customers(sources["customers"]),
        "stg_schools": stg_schools(sources["schools"]),
        "stg_products": stg_products(sources["products"]),
    }
