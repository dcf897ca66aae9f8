"""Reports that keep a row per key in memory deal large tables out to more tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from accrual.operators import checks, intervals, marts, spreading
from tests.fixtures import frames, invoice


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spreading, "TASK_ROWS", 10)


def test_unique_keys_are_counted_in_small_tasks(spark, small_tasks):
    rows = spark.range(1000).select((F.col("id") % 999).alias("key"))
    found = checks.check_unique(rows, "key", "m")
    assert [tuple(r) for r in found.collect()] == [("m", "key", "0", 2)]
    assert found.rdd.getNumPartitions() == 101


def test_slices_are_counted_in_small_tasks(spark, small_tasks):
    key = F.col("id") % 999
    slices = spark.range(1000).select(F.date_from_unix_date(key.cast("int")).alias("month"), key.cast("string").alias("invoice_id"))
    mart = slices.select("month", F.lit("u").alias("use_case"), F.lit("c").alias("country")).limit(1)
    found = checks.check_unique_combinations({"int_invoice_amortized": slices, "mart_mrr_by_use_case": mart})
    assert [(r.invoice_id, r.n_records) for r in found.collect()] == [("0", 2)]
    assert found.rdd.getNumPartitions() > 101


@pytest.mark.parametrize("report, keys", [
    (lambda f: marts.account_mrr_by_use_case_country(f["invoices"], f["subscriptions"], f["schools"], f["customers"]),
     "subscription_id"),
    (lambda f: intervals.credit_note_matching(f["invoices"]), "subscription_id"),
])
def test_invoices_are_dealt_out_by_their_number(spark, small_tasks, capsys, report, keys):
    rows = [invoice(f"n{i}", "c1", "s1", "pm", "2024-01-01", "2024-01-01", "2024-01-31", "1.00") for i in range(1000)]
    report(frames(spark, invoices=rows)).explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "REPARTITION_BY_NUM" in line and keys in line]
    assert dealt and all(", 101)" in line for line in dealt)
