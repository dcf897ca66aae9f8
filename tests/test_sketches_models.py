"""Approximate and learned reports: error bounds, held-out accuracy, interval coverage."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from accrual.operators import sketches
from accrual.operators.amortize import explode_months
from accrual.operators.marts import mrr_by_month
from accrual.operators.versions import current_versions
from accrual.sources.readers import load_sources


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return load_sources(spark, os.path.join(data_dir, "sf0.01"))


def test_distinct_customers_within_five_percent(src):
    cur = current_versions(src["invoices"])
    est = {r.month: r.customers_est for r in sketches.approx_distinct_customers_by_month(cur).collect()}
    exact = {r.month: r.n for r in explode_months(cur.where("amount_usd is not null"))
             .groupBy("month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_rank_tolerance(src):
    cur = current_versions(src["invoices"])
    got = {r.product_id: r for r in sketches.approx_amount_quantiles_by_product(cur).collect()}
    amounts: dict = {}
    for r in cur.where("amount_usd > 0").select("product_id", "amount_usd").collect():
        amounts.setdefault(r.product_id, []).append(float(r.amount_usd))
    for pid, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert got[pid].n == n
        for q, v in ((0.5, got[pid].p50), (0.9, got[pid].p90), (0.99, got[pid].p99)):
            exact_rank = math.ceil(q * n)
            exact = vals[exact_rank - 1]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            ok_rank = any(abs(r - exact_rank) <= 0.01 * n for r in ranks)
            assert ok_rank or abs(v - exact) <= 0.05 * abs(exact)


def test_heavy_hitters_complete_and_accurate(src):
    inv = src["invoices"]
    n = inv.count()
    exact = {r.customer_id: r["count"] for r in inv.where("customer_id is not null")
             .groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.rows_est for r in sketches.approx_heavy_hitter_customers(inv).collect()}
    for c, f in exact.items():
        if f >= 0.01 * n:
            assert c in got and abs(got[c] - f) <= 0.001 * n
        if f < 0.009 * n:
            assert c not in got
