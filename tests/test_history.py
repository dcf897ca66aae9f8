"""Reports on changes over time, on small made-up invoices and against plain recomputation."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

from accrual.operators import checks, history, intervals, marts, profiling
from accrual.operators.marts import mrr_by_month
from accrual.operators.versions import current_versions, loaded_by
from accrual.plans import jobs
from accrual.sources.readers import load_sources
from tests.fixtures import D, frames, invoice

T = dt.datetime


def _month(sub, start, end, name, amount="10.00", product="pm", loaded=T(2024, 1, 1), issued=None):
    return invoice(name, "c1", sub, product, issued or start, start, end, amount, loaded)


def test_version_history_closes_replaced_versions(spark):
    rows = [_month("s1", "2024-01-01", "2024-01-31", "a", "10.00"),
            _month("s1", "2024-01-01", "2024-01-31", "a", "10.00"),
            _month("s2", "2024-01-01", "2024-01-31", "a", "7.50", loaded=T(2024, 2, 1)),
            _month("s2", "2024-01-01", "2024-01-31", "a", "7.50", loaded=T(2024, 3, 1))]
    got = sorted(tuple(r) for r in history.version_history(frames(spark, invoices=rows)["invoices"]).collect())
    assert got == [
        ("a", 1, T(2024, 1, 1), T(2024, 2, 1), Decimal("10.00"), None, []),
        ("a", 2, T(2024, 2, 1), T(2024, 3, 1), Decimal("7.50"), Decimal("-2.50"), ["subscription_id", "amount_usd"]),
        ("a", 3, T(2024, 3, 1), None, Decimal("7.50"), Decimal("0.00"), [])]


def test_ledger_equals_the_mart_at_each_close(spark, data_dir):
    """Postings up to a close add up to the monthly MRR over the rows that close took."""
    invoices = load_sources(spark, os.path.join(data_dir, "sf0.001"))["invoices"]
    ledger = history.close_ledger(invoices).collect()
    for close, cutoff in [("2024-02-01", "2024-03-06"), ("2025-06-01", "2025-07-06"), ("2030-01-01", "2030-02-06")]:
        posted = defaultdict(Decimal)
        for row in ledger:
            if row.close_month <= D(close):
                posted[row.service_month] += row.posted_usd
        last = min(D(close), max(r.close_month for r in ledger))
        taken = mrr_by_month(current_versions(loaded_by(invoices, f"{cutoff} 00:00:00", inclusive=False)))
        expected = {r.month: r.mrr_usd for r in taken.collect() if r.month <= last and r.mrr_usd}
        assert {m: v for m, v in posted.items() if v} == expected


def test_deferred_runoff_equals_a_loop(spark, data_dir):
    invoices = current_versions(load_sources(spark, os.path.join(data_dir, "sf0.001"))["invoices"])
    expected = defaultdict(int)
    for row in jobs.amortize.monthly_slices(invoices).where("invoice_date IS NOT NULL AND amount_usd IS NOT NULL").collect():
        at = row.invoice_date.replace(day=1)
        while at < row.month:
            expected[at, row.month] += 1
            at = (at + dt.timedelta(days=32)).replace(day=1)
    got = {(r.balance_month, r.month): r.invoices for r in history.deferred_runoff(invoices).collect()}
    assert got == expected


def test_renewals_equal_all_pairs(spark, data_dir):
    invoices = current_versions(load_sources(spark, os.path.join(data_dir, "sf0.001"))["invoices"])
    periods = intervals.positive_periods(invoices).collect()
    by_subscription = defaultdict(list)
    for p in periods:
        by_subscription[p.subscription_id].append((p.billing_start_date, p.billing_end_date))
    newest, expected, grace = max(p.billing_start_date for p in periods), defaultdict(lambda: [0, 0]), dt.timedelta(days=30)
    for p in periods:
        end = p.billing_end_date
        month_end = (end.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        if month_end + grace <= newest:
            group = expected[end.replace(day=1), p.product_id]
            group[0] += 1
            group[1] += any(e > end and s <= end + grace for s, e in by_subscription[p.subscription_id])
    got = {(r.month, r.product_id): [r.periods_ended, r.renewed]
           for r in intervals.renewal_rate_by_product(invoices).collect()}
    assert got == expected


def test_survival_of_three_subscriptions(spark):
    rows = [_month("s1", "2024-01-01", "2024-01-31", "a"), _month("s2", "2024-01-01", "2024-03-31", "b"),
            _month("s3", "2024-01-01", "2024-03-31", "c")]
    subs = [(s, "standard", "h1", "wire", status, None, None)
            for s, status in (("s1", "cancelled"), ("s2", "cancelled"), ("s3", None))]
    f = frames(spark, invoices=rows, subscriptions=subs)
    got = sorted(tuple(r) for r in intervals.subscription_survival(f["invoices"], f["subscriptions"], f["schools"]).collect())
    assert [r[1:4] for r in got] == [(0, 3, 1), (2, 2, 1)]
    assert [round(r[4], 6) for r in got] == [0.666667, 0.333333]


def test_breakdown_names_each_loss(spark):
    rows = [_month("s1", "2024-01-01", "2024-03-31", "a", "100.00"), _month("s1", "2024-01-31", "2024-01-01", "b", "5.00"),
            _month("s1", None, "2024-01-01", "c", "3.00", issued="2024-01-01"), _month("s1", "2024-01-01", "2024-01-31", "d", None)]
    f = frames(spark, invoices=rows)
    row, = marts.reconciliation_breakdown(f["invoices"], f["subscriptions"], f["schools"], f["customers"]).collect()
    assert [str(v) for v in row[2:]] == ["108.00", "100.01", "-7.99", "3.00", "5.00", "0.01"]


def test_breakdown_agrees_with_the_reconciliation(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_dir, folder)
        raw = {(r.use_case, r.country): r.raw_amount for r in jobs.reconciliation_breakdown(spark, path).collect()}
        amortized = {(r.use_case, r.country): r.amortized_amount for r in jobs.reconciliation_breakdown(spark, path).collect()}
        for r in jobs.amortized_totals(spark, path).collect():
            assert amortized[r.use_case, r.country] == (r[2] or 0)
        assert sum(raw.values()) == sum(r[2] or 0 for r in jobs.raw_totals(spark, path).collect())


def test_repeated_combinations_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 1), ("a", 2)], "k string, v int")
    assert [tuple(r) for r in checks.repeated_combinations(df, ["k", "v"]).collect()] == [(None, 1, 2)]


def test_column_profile(spark):
    rows = [_month("", "2024-01-01", "2024-01-31", "a", "9.00"), _month(None, "2024-02-01", "2024-01-31", "b", "-12.50"),
            _month("S", "2024-02-01", "2024-01-31", "c", "10.00")]
    got = {(r[0], r[1]): tuple(r[2:]) for r in profiling.source_column_profile(frames(spark, invoices=rows)).collect()}
    assert len(got) == 26
    assert got["invoices", "amount_usd"] == (3, 0, 3, "-12.50", "10.00")
    assert got["invoices", "subscription_id"] == (3, 1, 2, "", "S")
    assert got["invoices", "loaded_at"] == (3, 0, 1, "2024-01-01 00:00:00.000000", "2024-01-01 00:00:00.000000")
