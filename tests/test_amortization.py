"""Golden values, edge cases and laws of slicing and the MRR mart."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from accrual.operators.amortize import daily_recognition, invoice_amortized, month_spine
from accrual.operators.marts import mart_mrr_by_use_case, mrr_by_month, mrr_rollup
from tests.fixtures import GOLDEN, frames, invoice

D = dt.date.fromisoformat


def _mart(spark, **overrides):
    f = frames(spark, **overrides)
    slices = invoice_amortized(f["invoices"], f["subscriptions"], f["schools"], f["customers"])
    return slices, mart_mrr_by_use_case(slices)


def test_golden_mart_values(spark):
    slices, mart = _mart(spark)
    assert slices.count() == 23
    rows = mart.collect()
    assert len(rows) == 21
    by = {(r.month, r.use_case, r.country): r.mrr_usd for r in rows}
    canada = [(m, v) for (m, u, c), v in by.items() if c == "Canada"]
    assert len(canada) == 12
    assert by[(D("2023-01-01"), "b2c_course_sellers", "Canada")] == Decimal("101.92")
    assert by[(D("2023-02-01"), "b2c_course_sellers", "Canada")] == Decimal("92.05")
    assert by[(D("2023-04-01"), "b2c_course_sellers", "Canada")] == Decimal("98.63")
    assert sum(v for _, v in canada) == Decimal("1200.01")
    brazil = {m: v for (m, u, c), v in by.items() if c == "Brazil"}
    assert brazil == {D("2023-12-01"): Decimal("160.00"), D("2024-01-01"): Decimal("310.00"),
                      D("2024-02-01"): Decimal("130.00"), D("2024-03-01"): Decimal("0.00")}
    france = {m: v for (m, u, c), v in by.items() if c == "France"}
    assert france == {D("2024-01-01"): Decimal("170.00"), D("2024-02-01"): Decimal("120.00"),
                      D("2024-03-01"): Decimal("0.00"), D("2024-04-01"): Decimal("0.13"),
                      D("2024-05-01"): Decimal("0.13")}


def test_mart_is_ordered_with_nulls_last(spark):
    extra = GOLDEN["invoices"] + [invoice("i9", "zz", "s1", "pa", "2023-01-01", "2023-01-01",
                                          "2023-01-31", "10.00")]
    _, mart = _mart(spark, invoices=extra)
    rows = mart.collect()
    keys = [(r.month, r.use_case is None, r.use_case, r.country is None, r.country) for r in rows]
    assert keys == sorted(keys)
    jan = [r for r in rows if r.month == D("2023-01-01")]
    assert jan[-1].country is None


def test_spine_covers_gaps(spark):
    f = frames(spark)
    months = [r.month for r in month_spine(f["invoices"]).orderBy("month").collect()]
    assert months[0] == D("2023-01-01") and months[-1] == D("2024-05-01")
    assert len(months) == 17


def test_spine_empty_without_invoices(spark):
    f = frames(spark, invoices=[])
    assert month_spine(f["invoices"]).count() == 0
    assert _mart(spark, invoices=[])[1].count() == 0


@pytest.mark.parametrize("start,end,expected", [
    ("2024-03-10", "2024-03-10", 1),   # one day: one slice with the whole amount
    (None, "2024-03-10", 0),           # NULL start: no slices
    ("2024-03-10", "2024-01-05", 0),   # reversed across months: no slices
    ("2024-03-10", "2024-03-05", 0),   # reversed within a month: not a usable period
])
def test_edge_periods(spark, start, end, expected):
    rows = [invoice("e1", "c1", "s1", "pa", "2024-03-10", start, end, "50.00")]
    slices, _ = _mart(spark, invoices=rows)
    got = slices.collect()
    assert len(got) == expected
    if expected:
        assert got[0].mrr_usd == Decimal("50.00") and got[0].days_in_month == 1


def test_null_amount_gives_null_slices_and_null_mart(spark):
    rows = [invoice("e1", "c1", "s1", "pa", "2024-01-01", "2024-01-01", "2024-02-29", None)]
    slices, mart = _mart(spark, invoices=rows)
    assert slices.count() == 2 and slices.where("mrr_usd is not null").count() == 0
    assert [r.mrr_usd for r in mart.collect()] == [None, None]


def test_unknown_subscription_and_duplicate_customer(spark):
    rows = [invoice("i1", "c1", "nope", "pa", "2023-01-01", "2023-01-01", "2023-12-31", "1200.00")]
    _, mart = _mart(spark, invoices=rows)
    assert mart.where("use_case is null").count() == 12
    dup = GOLDEN["customers"] + [GOLDEN["customers"][0]]
    _, mart2 = _mart(spark, customers=dup)
    canada = mart2.where("country = 'Canada'").agg(F.sum("mrr_usd")).first()[0]
    # every Canadian slice counts twice; each month is rounded after doubling
    assert canada == Decimal("2400.03")


def test_invoice_and_negation_cancel(spark):
    rnd = random.Random(5)
    rows = []
    for k in range(40):
        s = D("2023-01-01") + dt.timedelta(days=rnd.randrange(700))
        e = s + dt.timedelta(days=rnd.randrange(400))
        amt = Decimal(rnd.randrange(1, 10**6)) / 100
        rows.append(invoice(f"p{k}", "c1", "s1", "pa", None, s.isoformat(), e.isoformat(), str(amt)))
        rows.append(invoice(f"n{k}", "c1", "s1", "pa", None, s.isoformat(), e.isoformat(), str(-amt)))
    _, mart = _mart(spark, invoices=rows)
    assert {r.mrr_usd for r in mart.collect()} == {Decimal("0.00")}


def test_days_sum_to_period_and_partitioning_does_not_matter(spark):
    rnd = random.Random(9)
    rows = []
    for k in range(300):
        s = D("2023-01-01") + dt.timedelta(days=rnd.randrange(1000))
        e = s + dt.timedelta(days=rnd.randrange(-3, 500))
        rows.append(invoice(f"r{k}", rnd.choice(["c1", "c2", "c3"]), rnd.choice(["s1", "s2", "s3"]),
                            "pa", None, s.isoformat(), e.isoformat(),
                            str(Decimal(rnd.randrange(-10**5, 10**6)) / 100)))
    f = frames(spark, invoices=rows)
    slices = invoice_amortized(f["invoices"], f["subscriptions"], f["schools"], f["customers"])
    per = slices.groupBy("invoice_id", "billing_days").agg(F.sum("days_in_month").alias("d"))
    assert per.where("d != billing_days").count() == 0
    base = sorted(mart_mrr_by_use_case(slices).collect())
    shuffled = frames(spark, invoices=rows)
    inv = shuffled["invoices"].repartition(7)
    again = sorted(mart_mrr_by_use_case(invoice_amortized(
        inv, shuffled["subscriptions"], shuffled["schools"], shuffled["customers"])).collect())
    assert base == again


def test_rollup_levels_round_exact_sums(spark):
    f = frames(spark)
    slices = invoice_amortized(f["invoices"], f["subscriptions"], f["schools"], f["customers"])
    rows = mrr_rollup(slices).collect()
    total = [r for r in rows if r.level == 0]
    assert len(total) == 1 and total[0].mrr_usd == Decimal("2090.25")
    assert {r.level for r in rows} == {0, 1, 2, 3}
    assert len([r for r in rows if r.level == 3]) == 21


def test_daily_recognition_sums_to_monthly(spark):
    f = frames(spark)
    daily = daily_recognition(f["invoices"]).collect()
    assert all(r.invoices >= 1 for r in daily)
    jan = sum(r.revenue_usd for r in daily if r.day.year == 2023 and r.day.month == 1)
    monthly = {r.month: r.mrr_usd for r in mrr_by_month(f["invoices"]).collect()}
    assert abs(jan - monthly[D("2023-01-01")]) <= Decimal("0.16")
    days_2023 = [r for r in daily if r.day.year == 2023]
    assert days_2023[0].day == D("2023-01-01")


def test_enrichment_equals_plain_left_joins(spark):
    from accrual.operators.enrich import attach_dimensions

    rnd = random.Random(13)
    rows = [invoice(f"q{k}", rnd.choice(["c1", "c2", "c3", "zz", None]),
                    rnd.choice(["s1", "s2", "s3", "s4", "nope", None]), "pa", None,
                    "2024-01-01", "2024-02-10", "12.34") for k in range(200)]
    customers = GOLDEN["customers"] + [GOLDEN["customers"][1]]
    f = frames(spark, invoices=rows, customers=customers)
    for distinct in (False, True):
        got = attach_dimensions(f["invoices"], f["subscriptions"], f["schools"], f["customers"],
                                distinct_customers=distinct)
        people = f["customers"].dropDuplicates() if distinct else f["customers"]
        plain = (f["invoices"].join(f["subscriptions"].select("subscription_id", "school_id"), "subscription_id", "left")
                 .join(f["schools"].select("school_id", "use_case"), "school_id", "left")
                 .join(people.select("customer_id", "country"), "customer_id", "left").select(got.columns))
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
        assert got.count() == 200 + sum(1 for r in rows if r[1] == "c2") * (0 if distinct else 1)
