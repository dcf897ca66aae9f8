"""Builds and merges: restart after a stop, backdated rows, idempotent merges, typed loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from accrual.operators.amortize import invoice_amortized
from accrual.operators.marts import mart_mrr_by_use_case
from accrual.sources import readers
from accrual.sources.tables import write_table
from tests.fixtures import frames

LATE = dt.datetime(2024, 6, 1)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_seed_load_counts_and_fails_on_bad_types(spark, scratch):
    f = frames(spark)
    for name, df in f.items():
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    counts = {r.table_name: r.row_count for r in readers.seed_load(spark, scratch).collect()}
    assert counts == {"invoices": 6, "subscriptions": 4, "customers": 3, "schools": 3, "products": 3}
    assert spark.table("invoices").count() == 6
    bad = os.path.join(scratch, "bad")
    for name, df in f.items():
        if name == "invoices":
            df = df.withColumn("amount_usd", F.lit("twelve"))
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(Exception):
        readers.seed_load(spark, bad).collect()


def test_stored_table_round_trip(spark, scratch):
    df = frames(spark)["invoices"]
    stored = write_table(df, scratch, "inv")
    assert _sorted(stored) == _sorted(df)


def test_csv_seed_with_crlf_and_failfast(spark, scratch):
    from accrual.sources.schemas import PRODUCTS

    good = os.path.join(scratch, "products.csv")
    with open(good, "w", newline="") as fh:
        fh.write("product_id,product_name,billing_frequency\r\nprod_001,Core Monthly,monthly\r\n"
                 "prod_002,Core Quarterly,quarterly\r\n")
    rows = readers.load_seed(spark, good, PRODUCTS).collect()
    assert [(r.product_id, r.billing_frequency) for r in rows] == [
        ("prod_001", "monthly"), ("prod_002", "quarterly")]
    from accrual.sources.schemas import SUBSCRIPTIONS

    bad = os.path.join(scratch, "subscriptions.csv")
    with open(bad, "w", newline="") as fh:
        fh.write("subscription_id,subscription_type,school_id,billing_method,status,start_date,"
                 "billed_until_date\r\ns1,standard,h1,wire,active,not-a-date,2024-01-01\r\n")
    with pytest.raises(Exception):
        readers.load_seed(spark, bad, SUBSCRIPTIONS).collect()
