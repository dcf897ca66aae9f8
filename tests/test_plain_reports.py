"""Reports whose steps are joins and slices, computed again row by row in plain Python."""

from __future__ import annotations

import datetime as dt
from calendar import monthrange
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

import duckdb
import pytest

from accrual.plans import jobs

EXACT = Context(prec=60, rounding=ROUND_HALF_UP)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _table(folder, name, columns):
    return duckdb.sql(f"select {columns} from read_parquet('{folder}/{name}.parquet')").fetchall()


def _by_key(rows):
    found = defaultdict(list)
    for key, value in rows:
        if key is not None:
            found[key].append(value)
    return found


def _enriched(folder, invoices):
    """Each invoice once per matching customer and school, with country and use case."""
    countries = _by_key(_table(folder, "customers", "customer_id, country"))
    use_cases = _by_key(_table(folder, "schools", "school_id, use_case"))
    schools = _by_key(_table(folder, "subscriptions", "subscription_id, school_id"))
    for row in invoices:
        for school in schools.get(row[2]) or [None]:
            for use_case in use_cases.get(school) or [None]:
                for country in countries.get(row[1]) or [None]:
                    yield row, country, use_case


def _invoices(folder):
    return _table(folder, "invoices", "invoice_id, customer_id, subscription_id, product_id, billing_start_date, "
                                      "billing_end_date, amount_usd, loaded_at")


def _mart(folder, cutoff):
    latest = {}
    for row in _invoices(folder):
        if row[7] <= cutoff and (row[0] not in latest or latest[row[0]][7] < row[7]):
            latest[row[0]] = row
    sums: dict = {}
    for (_, _, _, _, start, end, usd, _), country, use_case in _enriched(folder, latest.values()):
        if not start or not end or end < start:
            continue
        month = start.replace(day=1)
        while month <= end:
            last = month.replace(day=monthrange(month.year, month.month)[1])
            days = (min(end, last) - max(start, month)).days + 1
            key = month, use_case, country
            sums.setdefault(key, None)
            if usd is not None:
                share = EXACT.quantize(EXACT.divide(usd * days, Decimal((end - start).days + 1)), Decimal("1e-11"))
                sums[key] = (sums[key] or 0) + share
            month = last + dt.timedelta(days=1)
    return {key: None if v is None else EXACT.quantize(v, Decimal("0.01")) for key, v in sums.items()}


def test_enriched_invoices_and_their_totals(spark, folder):
    rows, totals = Counter(), {}
    for (i, _, _, _, start, end, usd, _), country, use_case in _enriched(folder, _invoices(folder)):
        rows[i, usd, start, end, (end - start).days + 1 if start and end else None, country, use_case] += 1
        if usd is not None:
            totals[use_case, country] = (totals.get((use_case, country)) or 0) + usd
        totals.setdefault((use_case, country), None)
    assert Counter(tuple(r) for r in jobs.invoice_enriched(spark, folder).collect()) == rows
    assert {tuple(r)[:2]: r[2] for r in jobs.raw_totals(spark, folder).collect()} == totals


def test_marts_as_of_a_load_time(spark, folder):
    before, after = (_mart(folder, dt.datetime(year, 1, 1)) for year in (2025, 2026))
    got = jobs.mart_as_of_load_cutoff(spark, folder).collect()
    assert len(got) == len(before) and {tuple(r)[:3]: r.mrr_usd for r in got} == before
    changed = {(*k, before.get(k), after.get(k), (after.get(k) or 0) - (before.get(k) or 0))
               for k in before.keys() | after.keys() if (k in before) != (k in after) or before[k] != after[k]}
    assert {tuple(r) for r in jobs.mart_snapshot_diff(spark, folder).collect()} == changed


def test_period_lengths(spark, folder):
    frequencies = _by_key(_table(folder, "products", "product_id, billing_frequency"))
    statuses = _by_key(_table(folder, "subscriptions", "subscription_id, status"))
    full = {"annual": 365, "quarterly": 90, "monthly": 30}
    counts = Counter()
    for _, _, subscription, product, start, end, _, _ in _invoices(folder):
        days = (end - start).days if start and end else None
        for frequency in frequencies.get(product) or [None]:
            short = days is not None and days < full.get(frequency, -10**9)
            for status in statuses.get(subscription) or [None]:
                counts[days, frequency, status, "Billing ended before full billing period" if short else "Full billing period"] += 1
    got = jobs.billing_period_distribution(spark, folder).collect()
    assert len(got) == len(counts) and {tuple(r)[:4]: r[4] for r in got} == counts
