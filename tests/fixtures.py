"""Small hand-made billing tables used across tests.

The golden set covers a full year, a year boundary, a leap February, a credit
note on a cancelled subscription, a zero amount, a half-cent tie and a
subscription without invoices.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from accrual.sources.schemas import SOURCES

D = dt.date.fromisoformat
T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def invoice(iid, cust, sub, prod, issued, start, end, amount, loaded=T0):
    return (iid, cust, sub, prod, D(issued) if issued else None, D(start) if start else None,
            D(end) if end else None, None if amount is None else Decimal(amount), loaded)


GOLDEN = {
    "customers": [("c1", "Alder", "Canada", "credit_card"), ("c2", "Birch", "Brazil", "wire"),
                  ("c3", "Cedar", "France", "debit_card")],
    "schools": [("h1", "Alder School", "b2c_course_sellers"), ("h2", "Birch School", "government_ngos"),
                ("h3", "Cedar School", "customer_training")],
    "products": [("pm", "Monthly", "monthly"), ("pq", "Quarterly", "quarterly"),
                 ("pa", "Annual", "annual")],
    "subscriptions": [
        ("s1", "standard", "h1", "credit_card", "active", D("2023-01-01"), D("2023-12-31")),
        ("s2", "standard", "h2", "wire", "cancelled", D("2023-12-16"), D("2024-02-13")),
        ("s3", "standard", "h3", "debit_card", "active", D("2024-01-15"), D("2024-05-01")),
        ("s4", "standard", "h3", "debit_card", "cancelled", D("2024-01-01"), D("2024-01-31")),
    ],
    "invoices": [
        invoice("i1", "c1", "s1", "pa", "2023-01-01", "2023-01-01", "2023-12-31", "1200.00"),
        invoice("i2", "c2", "s2", "pq", "2023-12-16", "2023-12-16", "2024-03-14", "900.00"),
        invoice("i3", "c2", "s2", "pq", "2024-02-14", "2024-02-14", "2024-03-14", "-300.00"),
        invoice("i4", "c3", "s3", "pm", "2024-01-15", "2024-01-15", "2024-02-12", "290.00"),
        invoice("i5", "c3", "s3", "pm", "2024-03-31", "2024-03-01", "2024-03-31", "0.00"),
        invoice("i6", "c3", "s3", "pm", "2024-04-30", "2024-04-30", "2024-05-01", "0.25"),
    ],
}


def frames(spark: SparkSession, tables: dict[str, list] | None = None,
           **overrides: list) -> dict[str, DataFrame]:
    """DataFrames of the golden tables, with any table replaced by ``overrides``."""
    rows = dict(GOLDEN if tables is None else tables)
    rows.update(overrides)
    return {name: spark.createDataFrame(rows[name], SOURCES[name]) for name in SOURCES}
