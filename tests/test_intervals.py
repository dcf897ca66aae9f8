"""Interval reports against brute-force Python over random small periods."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from accrual.operators import intervals
from accrual.operators.graph import account_linkage_components
from tests.fixtures import GOLDEN, frames, invoice

D0 = dt.date(2024, 1, 1)


def _random_invoices(seed: int, n: int = 120):
    rnd = random.Random(seed)
    rows = []
    for k in range(n):
        s = D0 + dt.timedelta(days=rnd.randrange(200))
        e = s + dt.timedelta(days=rnd.randrange(-2, 60))
        amt = rnd.choice(["-40.00", "0.00", "10.00", "25.50", "99.99", None])
        sub = rnd.choice(["s1", "s2", "s3", None])
        rows.append(invoice(f"i{k:03d}", rnd.choice(["c1", "c2", "c3", "c4", None]), sub,
                            "pm", s.isoformat(), s.isoformat(), e.isoformat(), amt))
    return rows


def _positive(rows):
    return [r for r in rows if r[7] is not None and r[7] > 0 and r[2] is not None
            and r[5] is not None and r[6] is not None and r[6] >= r[5]]


def _spans(periods):
    out = []
    for s, e in sorted(periods):
        if out and s <= out[-1][1] + dt.timedelta(days=1):
            out[-1][1] = max(out[-1][1], e)
            out[-1][2] += 1
        else:
            out.append([s, e, 1])
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_spans_gaps_lifetime_match_brute_force(spark, seed):
    rows = _random_invoices(seed)
    f = frames(spark, invoices=rows)
    pos = _positive(rows)
    by_sub: dict[str, list] = {}
    for r in pos:
        by_sub.setdefault(r[2], []).append((r[5], r[6]))
    expected = {(sub, s, e, n) for sub, ps in by_sub.items() for s, e, n in _spans(ps)}
    got = {(r.subscription_id, r.span_start, r.span_end, r.invoices)
           for r in intervals.subscription_coverage_spans(f["invoices"]).collect()}
    assert got == expected
    gaps = set()
    for sub, ps in by_sub.items():
        sp = _spans(ps)
        for a, b in zip(sp, sp[1:]):
            gaps.add((sub, a[1] + dt.timedelta(days=1), b[0] - dt.timedelta(days=1)))
    got_gaps = {(r.subscription_id, r.gap_start, r.gap_end)
                for r in intervals.billing_gaps(f["invoices"]).collect()}
    assert got_gaps == gaps
    life = {r.subscription_id: r.covered_days
            for r in intervals.subscription_lifetime(f["invoices"], f["subscriptions"]).collect()}
    for sub, ps in by_sub.items():
        days = set()
        for s, e in ps:
            days.update(s + dt.timedelta(days=i) for i in range((e - s).days + 1))
        assert life[sub] == len(days)


@pytest.mark.parametrize("seed", [4, 5])
def test_overlaps_match_all_pairs(spark, seed):
    rows = _random_invoices(seed)
    f = frames(spark, invoices=rows)
    pos = _positive(rows)
    expected = set()
    for a in pos:
        for b in pos:
            if a[2] == b[2] and a[0] < b[0]:
                lo, hi = max(a[5], b[5]), min(a[6], b[6])
                if lo <= hi:
                    expected.add((a[2], a[0], b[0], (hi - lo).days + 1))
    got = {(r.subscription_id, r.invoice_id_a, r.invoice_id_b, r.overlap_days)
           for r in intervals.overlapping_billing_periods(f["invoices"]).collect()}
    assert got == expected


@pytest.mark.parametrize("seed", [6, 7])
def test_credit_matching_matches_brute_force(spark, seed):
    rows = _random_invoices(seed, 150)
    # made-up reversed credit note that only a period crossing both its dates contains
    rows.append(invoice("zrev", "c1", "sz", "pm", "2024-03-01", "2024-03-20", "2024-03-02", "-5.00"))
    rows.append(invoice("zbig", "c1", "sz", "pm", "2024-02-01", "2024-02-01", "2024-04-30", "500.00"))
    f = frames(spark, invoices=rows)
    credits = [r for r in rows if r[7] is not None and r[7] < 0]
    expected = {}
    for c in credits:
        cands = [o for o in rows if o[7] is not None and o[7] > 0 and c[2] is not None
                 and o[2] == c[2] and c[5] is not None and c[6] is not None
                 and o[5] is not None and o[6] is not None and o[5] <= c[5] and c[6] <= o[6]]
        best = max(cands, key=lambda o: (o[5], o[0])) if cands else None
        expected[c[0]] = best[0] if best else None
    got = {r.credit_invoice_id: r.original_invoice_id
           for r in intervals.credit_note_matching(f["invoices"]).collect()}
    assert got == expected
    assert expected["zrev"] == "zbig"


def test_linkage_components_match_union_find(spark):
    rnd = random.Random(3)
    rows = []
    for k in range(200):
        c = f"c{rnd.randrange(60):02d}"
        s = f"s{rnd.randrange(80):02d}"
        rows.append(invoice(f"i{k}", c, s, "pm", None, "2024-01-01", "2024-01-31", "1.00"))
    # a chain c90 - c91 - ... - c99 through shared subscriptions
    for k in range(90, 99):
        rows.append(invoice(f"a{k}", f"c{k}", f"t{k}", "pm", None, "2024-01-01", "2024-01-31", "1.00"))
        rows.append(invoice(f"b{k}", f"c{k + 1}", f"t{k}", "pm", None, "2024-01-01", "2024-01-31", "1.00"))
    f = frames(spark, invoices=rows)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    subs: dict[str, list] = {}
    for r in rows:
        subs.setdefault(r[2], []).append(r[1])
        find(r[1])
    for cs in subs.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[str, list] = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.customer_id: (r.component_id, r.component_size)
           for r in account_linkage_components(f["invoices"]).collect()}
    assert got == expected
    assert got["c99"] == ("c90", 10)


def test_linkage_of_a_long_chain_ending_in_the_smallest_accounts(spark):
    names = ["c000", *(f"c{k:03d}" for k in random.Random(5).sample(range(2, 300), 298)), "c001"]
    rows = [invoice(f"{side}{k}", names[k + step], f"s{k}", "pm", None, "2024-01-01", "2024-01-31", "1.00")
            for k in range(299) for side, step in (("a", 0), ("b", 1))]
    got = account_linkage_components(frames(spark, invoices=rows)["invoices"]).collect()
    assert len(got) == 300
    assert {(r["component_id"], r["component_size"]) for r in got} == {("c000", 300)}


def test_stale_and_churned_on_golden(spark):
    f = frames(spark)
    stale = {r.subscription_id for r in
             intervals.stale_active_subscriptions(f["invoices"], f["subscriptions"]).collect()}
    assert stale == {"s1", "s3"}
    churned = intervals.churned_subscriptions_by_month(f["invoices"], f["subscriptions"]).collect()
    assert [(r.churn_month, r.churned_subscriptions) for r in churned] == [(dt.date(2024, 3, 1), 1)]
    assert churned[0].lost_mrr == Decimal("0.00")
    assert GOLDEN["subscriptions"][1][4] == "cancelled"
