"""Running totals over cut-up groups, credit notes of one large subscription, and whole cents."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from accrual.operators.cents import cent_mart, cent_slices, spread_invoices, unequal_totals
from accrual.operators.running import running
from accrual.operators.settlement import credit_note_allocation
from accrual.sources.schemas import INVOICES
from tests.fixtures import frames, invoice


def test_running_totals_go_on_across_chunks(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["big", "big", "big", None, "small"]), i, draw.randrange(-5, 9)) for i in range(3000)]
    table = spark.createDataFrame(rows, "g string, at int, v bigint").repartition(7)
    got = running(table, ["g"], [F.col("at")], total=("sum", F.col("v")),
                  low=("min", F.when(F.col("v") > 0, F.struct("v", "at"))), top=("max", F.col("v")))
    assert got.columns == ["g", "at", "v", "total", "low", "top"]
    seen: dict = {}
    expected = []
    for g, at, v in rows:
        so_far = seen.setdefault(g, [])
        so_far.append((v, at))
        expected.append((at, g, sum(v for v, _ in so_far), min((x for x in so_far if x[0] > 0), default=None),
                         max(so_far)[0]))
    assert sorted((r.at, r.g, r.total, r.low and tuple(r.low), r.top) for r in got.collect()) == expected


def test_credit_notes_of_one_large_subscription(spark):
    draw = random.Random(2)
    rows = []
    for i in range(2000):
        day = draw.choice([None, f"2024-0{draw.randrange(1, 10)}-01"])
        usd = Decimal(draw.randrange(1, 500)) / 100 * draw.choice([1, 1, -1])
        rows.append(invoice(f"i{i:05}", "c", draw.choice(["hot", "hot", "hot", f"s{i % 50}", None]), "p", None, day, None, usd))
    expected = []
    for sub in {r[2] for r in rows if r[2]}:
        own = sorted((r for r in rows if r[2] == sub), key=lambda r: (r[5] is None, r[5] or r[6], r[0]))
        open_usd = [[r[0], r[7]] for r in own if r[7] > 0]
        for note in (r for r in own if r[7] < 0):
            left = -note[7]
            while left and open_usd:
                taken = min(left, open_usd[0][1])
                expected.append((note[0], open_usd[0][0], sub, taken))
                left -= taken
                open_usd[0][1] -= taken
                if not open_usd[0][1]:
                    open_usd.pop(0)
            if left:
                expected.append((note[0], None, sub, left))
    got = [tuple(r) for r in credit_note_allocation(spark.createDataFrame(rows, INVOICES)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert credit_note_allocation(spark.createDataFrame([], INVOICES)).count() == 0


def test_cents_add_up_and_cancel(spark):
    draw = random.Random(3)
    rows = []
    for i in range(200):
        start, days = f"2024-0{draw.randrange(1, 10)}-{draw.randrange(10, 29)}", f"202{draw.choice('456')}-11-{draw.randrange(10, 31)}"
        usd = draw.choice(["0.00", "0.01", "100.00", "9999999999999999.99", str(draw.randrange(10_000) / 100)])
        rows += [invoice(f"i{i}", "c1", "s1", "p", None, start, days, usd),
                 invoice(f"n{i}", "c1", "s1", "p", None, start, days, f"-{usd}")]
    f = frames(spark, invoices=rows)
    spread = spread_invoices(f["invoices"], f["subscriptions"], f["schools"], f["customers"])
    slices = cent_slices(spread).collect()
    totals: dict = {}
    months: dict = {}
    for r in slices:
        totals[r.invoice_id] = totals.get(r.invoice_id, 0) + r.mrr_usd
        months[r.invoice_id[1:], r.month] = months.get((r.invoice_id[1:], r.month), 0) + r.mrr_usd
    assert totals == {r[0]: r[7] for r in rows} and set(months.values()) == {0}
    good = cent_mart(cent_slices(spread))
    assert unequal_totals(good, spread).count() == 0
    assert unequal_totals(good.where("month != '2024-11-01'"), spread.where("amount_usd > 0")).count() == 1


@pytest.mark.parametrize("columns", [("invoice_id", "month")])
def test_cent_slices_have_one_row_per_month(spark, columns):
    f = frames(spark)
    slices = cent_slices(spread_invoices(f["invoices"], f["subscriptions"], f["schools"], f["customers"]))
    assert slices.count() == slices.select(*columns).distinct().count() > 6


def test_cent_shares_are_worked_out_once_per_invoice(spark, capsys):
    f = frames(spark)
    spread = spread_invoices(f["invoices"], f["subscriptions"], f["schools"], f["customers"])
    cent_slices(spread).explain()
    plan = capsys.readouterr().out
    assert plan.count("transform(") and not [line for line in plan.splitlines() if "Filter" in line and "transform(" in line]
