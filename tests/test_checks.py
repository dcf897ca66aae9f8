"""Every data check is seen to pass on clean rows and fail on broken ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from accrual.operators import checks
from accrual.operators.amortize import invoice_amortized
from accrual.operators.marts import amortized_totals, mart_mrr_by_use_case, raw_totals
from accrual.operators.profiling import subscription_anomalies
from accrual.operators.staging import stage_all
from accrual.sources.readers import load_sources
from tests.fixtures import GOLDEN, frames, invoice


def _tests(spark, **overrides):
    f = frames(spark, **overrides)
    staged = stage_all(f)
    slices = invoice_amortized(f["invoices"], f["subscriptions"], f["schools"], f["customers"])
    mart = mart_mrr_by_use_case(slices)
    raw = raw_totals(f["invoices"], f["subscriptions"], f["schools"], f["customers"])
    return {r.test_name: r for r in checks.data_tests(staged, mart, raw).collect()}


def test_all_32_pass_on_golden(spark):
    results = _tests(spark)
    assert len(results) == 32
    assert {r.status for r in results.values()} == {"pass"}


def test_each_kind_fails(spark):
    inv = GOLDEN["invoices"] + [GOLDEN["invoices"][0]]
    assert _tests(spark, invoices=inv)["unique__stg_invoices__invoice_id"].failures == 1
    bad = [invoice("x1", "c1", "missing", "pa", "2023-01-02", "2023-01-01", "2023-01-01", None)]
    res = _tests(spark, invoices=GOLDEN["invoices"] + bad)
    assert res["not_null__stg_invoices__amount_usd"].status == "fail"
    assert res["relationships__stg_invoices__subscription_id"].failures == 1
    assert res["assert_invoice_date_within_billing_period"].failures == 1
    assert res["not_null__mart_mrr_by_use_case__use_case"].status == "fail"
    subs = [(*GOLDEN["subscriptions"][0][:4], "paused", *GOLDEN["subscriptions"][0][5:])]
    res = _tests(spark, subscriptions=GOLDEN["subscriptions"][1:] + subs)
    assert res["accepted_values__stg_subscriptions__status"].failures == 1


def test_null_status_and_null_invoice_date_pass(spark):
    subs = [(*GOLDEN["subscriptions"][0][:4], None, *GOLDEN["subscriptions"][0][5:])]
    res = _tests(spark, subscriptions=GOLDEN["subscriptions"][1:] + subs)
    assert res["accepted_values__stg_subscriptions__status"].status == "pass"
    inv = [invoice("x1", "c1", "s1", "pa", None, "2023-01-01", "2023-01-31", "1.00")]
    assert _tests(spark, invoices=GOLDEN["invoices"] + inv)[
        "assert_invoice_date_within_billing_period"].status == "pass"


def test_reconciliation_tolerance_and_blind_spots(spark):
    f = frames(spark)
    slices = invoice_amortized(f["invoices"], f["subscriptions"], f["schools"], f["customers"])
    mart = mart_mrr_by_use_case(slices)
    raw = raw_totals(f["invoices"], f["subscriptions"], f["schools"], f["customers"])
    for bump, fails in (("0.09", 0), ("0.10", 1)):
        raised = mart.withColumn("mrr_usd", F.when(
            (F.col("country") == "Brazil") & (F.col("month") == F.lit("2023-12-01").cast("date")),
            F.col("mrr_usd") + F.lit(Decimal(bump))).otherwise(F.col("mrr_usd")))
        got = checks.check_amortization_reconciles(amortized_totals(raised), raw).count()
        assert got == fails
    no_brazil = mart.where("country != 'Brazil'")
    assert checks.check_amortization_reconciles(amortized_totals(no_brazil), raw).count() == 0
    assert checks.check_reconciles_strict(amortized_totals(no_brazil), raw).count() == 1


def test_many_orphans_of_one_key_and_unique_over_several_columns(spark):
    known = spark.createDataFrame([("a", 1), (None, 2)], "k string, id bigint")
    child = spark.range(100_000).selectExpr("'gone' AS k", "id").union(known)
    found = checks.check_relationship(child, "k", spark.createDataFrame([("a",)], "p string"), "p", "child")
    assert found.where("from_field = 'gone'").count() == found.count() == 100_000
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 1), (None, 1), (None, 1)], "x string, y int")
    assert [tuple(r) for r in checks.check_unique(rows, ["x", "y"], "m").collect()] == [("m", "x, y", "b, 1", 2)]


def test_anomaly_filter_as_written_and_intended(spark):
    subs = list(GOLDEN["subscriptions"])
    late_start = subs[0][:5] + (subs[0][5].replace(day=2),) + subs[0][6:]
    f = frames(spark, subscriptions=[late_start] + subs[1:])
    written = {r.subscription_id for r in subscription_anomalies(f["subscriptions"], f["invoices"]).collect()}
    assert "s1" not in written and "s2" in written
    early = subs[0][:5] + (subs[0][5].replace(year=2022, month=12, day=31),) + subs[0][6:]
    f = frames(spark, subscriptions=[early] + subs[1:])
    rows = {r.subscription_id: r for r in subscription_anomalies(f["subscriptions"], f["invoices"]).collect()}
    assert rows["s1"].start_check == "ok" and rows["s1"].end_check == "ok"
    intended = subscription_anomalies(f["subscriptions"], f["invoices"], early_start=True)
    assert "s1" not in {r.subscription_id for r in intended.collect()}


def test_staging_tests_read_the_invoices_twice(spark, data_dir, monkeypatch):
    stored, plans = checks.stored, []
    monkeypatch.setattr(checks, "stored", lambda df, purpose: (plans.append(df), stored(df, purpose))[1])
    plans.append(checks.staging_tests(stage_all(load_sources(spark, f"{data_dir}/sf0.001"))))
    scans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in plans)
    assert scans.count("/invoices.parquet]") == 2 and scans.count("/subscriptions.parquet]") > 2
