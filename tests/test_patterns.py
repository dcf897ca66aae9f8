"""Dependencies, price levels, paths and product sets against plain searches over all possibilities."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from accrual.operators.patterns import EVENTS, event_histories, paths_to_cancellation, products_held_together
from accrual.operators.prices import best_levels, price_change_points
from accrual.operators.sketches import account_sets, distinct_accounts_any_period
from accrual.operators.versions import current_versions
from accrual.plans import jobs
from accrual.sources.schemas import INVOICES, SUBSCRIPTIONS
from tests.fixtures import invoice


def _minimal(rows, columns, most):
    found = {}
    for size in range(len(columns)):
        for given in combinations(range(len(columns)), size):
            for dependent in set(range(len(columns))) - set(given):
                if any(d == dependent and set(g) <= set(given) for g, d in found):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[i] for i in given)][row[dependent]] += 1
                bad = len(rows) - sum(max(c.values()) for c in groups.values())
                if bad <= most * len(rows):
                    found[given, dependent] = bad
    return {(",".join(columns[i] for i in g), columns[d], n) for (g, d), n in found.items()}


def test_best_levels_equal_a_full_search():
    draw = random.Random(5)
    for _ in range(60):
        n = draw.randrange(1, 7)
        months = list(range(n))
        amounts = [[draw.choice([5, 5, 7, 9]) for _ in range(draw.randrange(1, 9))] for _ in months]
        total = sum(map(len, amounts))

        def mode(i, j, amounts=amounts):
            return max((c, usd) for usd, c in Counter(x for m in amounts[i:j + 1] for x in m).items())
        cuts = [[0, *c, n] for k in range(n) for c in combinations(range(1, n), k)]
        best = min(cuts, key=lambda c: (-round(sum(mode(a, b - 1)[0] for a, b in zip(c, c[1:])) - 0.1 * total * (len(c) - 1), 6),
                                        len(c), c))
        prices = {(i, j): mode(i, j) for i in months for j in months[i:]}
        got = list(best_levels(months, list(map(len, amounts)), prices, 0.1))
        assert got == [(a, b - 1, *mode(a, b - 1)[::-1], sum(map(len, amounts[a:b]))) for a, b in zip(best, best[1:])]


def test_planted_price_change(spark):
    rows = []
    for i in range(240):
        month = i % 12 + 1
        price = "49.00" if month >= 8 else "39.00"
        rows.append(invoice(f"i{i}", "c", "s", "p1", None, f"2024-{month:02}-03", None, price if i % 5 else f"{i}.17"))
        rows.append(invoice(f"j{i}", "c", "s", "p2", None, f"2024-{month:02}-03", None, "5.00"))
    got = [tuple(r) for r in price_change_points(spark.createDataFrame(rows, INVOICES)).orderBy("product_id", "from_month").collect()]
    assert [(r[0], r[1].month, r[2].month, str(r[3])) for r in got] == [
        ("p1", 1, 7, "39.00"), ("p1", 8, 12, "49.00"), ("p2", 1, 12, "5.00")]
    assert [r[5] for r in got] == [140, 100, 240]


def test_histories_and_paths_equal_a_full_search(spark):
    draw = random.Random(6)
    invoices, subscriptions = [], []
    for s in range(80):
        subscriptions.append((f"s{s}", "standard", None, None, draw.choice(["cancelled", "active", None]), None, None))
        day = dt.date(2024, 1, 1)
        for i in range(draw.randrange(7)):
            end = day + dt.timedelta(days=29)
            invoices.append(invoice(f"s{s}-{i}", "c", draw.choice([f"s{s}", f"s{s}", "unknown"]), "p", None, str(day), str(end),
                                    draw.choice(["5.00", "5.00", "7.00", "-1.00", "0.00"])))
            day = end + dt.timedelta(days=draw.choice([1, 1, 9]))
    frames = spark.createDataFrame(invoices, INVOICES), spark.createDataFrame(subscriptions, SUBSCRIPTIONS)
    status = {r[0]: r[4] == "cancelled" for r in subscriptions}
    history: dict = {}
    for sub in status:
        last, events = None, []
        own = sorted((r for r in invoices if r[2] == sub), key=lambda r: (r[5], r[0]))
        for r in own:
            if r[7] < 0:
                events.append("c")
            elif r[7] > 0:
                if last:
                    events += ["g"] * ((r[5] - last[6]).days > 1) + ["i"] * (r[7] > last[7]) + ["d"] * (r[7] < last[7])
                last = r
        if own:
            history[sub] = "".join(events)
    assert {r.subscription_id: r.history for r in event_histories(*frames).collect()} == history

    def follow(path, cancelled):
        def has(text):
            rest = iter(text)
            return all(letter in rest for letter in path)
        return sum(has(h) for s, h in history.items() if status[s] == cancelled)
    n = sum(status[s] for s in history)
    expected = {}
    for size in range(1, 7):
        for path in product(EVENTS, repeat=size):
            if (count := follow(path, True)) >= 0.1 * n:
                expected[" > ".join(EVENTS[e] for e in path)] = (count, count / n, follow(path, False) / (len(history) - n))
    got = {r[0]: (r[1], pytest.approx(r[2]), pytest.approx(r[3])) for r in paths_to_cancellation(*frames, least=0.1).collect()}
    assert len(got) > 5 and got == expected
    assert paths_to_cancellation(frames[0].limit(0), frames[1]).count() == 0


def test_product_sets_equal_a_full_search(spark):
    draw = random.Random(7)
    rows = []
    for i in range(300):
        month = draw.randrange(1, 6)
        rows.append(invoice(f"i{i}", draw.choice([None, *(f"c{n}" for n in range(30))]), "s", draw.choice("abcde"), None,
                            f"2024-{month:02}-10", f"2024-{month + draw.randrange(3):02}-12", draw.choice(["5.00", "5.00", "-5.00"])))
    held = defaultdict(set)
    for _, account, _, item, _, start, end, usd, _ in rows:
        if account and usd > 0:
            for month in range(start.month, end.month + 1):
                held[account, month].add(item)
    accounts = {a for a, _ in held}

    def holders(items):
        return len({a for (a, _), have in held.items() if set(items) <= have})
    expected = set()
    for size in range(2, 6):
        for items in combinations("abcde", size):
            if holders(items) >= 0.2 * len(accounts):
                for item in items:
                    rest = [x for x in items if x != item]
                    expected.add((",".join(rest), item, holders(items), round(holders(items) / len(accounts), 9),
                                  round(holders(items) / holders(rest), 9)))
    got = products_held_together(spark.createDataFrame(rows, INVOICES), 0.2).collect()
    assert len(got) == len(expected) > 5
    assert {(*r[:3], round(r[3], 9), round(r[4], 9)) for r in got} == expected
    assert products_held_together(spark.createDataFrame([], INVOICES)).count() == 0


def test_accounts_of_any_span_are_near_the_exact_number(spark, data_dir):
    current = current_versions(spark.read.parquet(f"{data_dir}/sf0.01/invoices.parquet"))
    usable = current.where("amount_usd IS NOT NULL AND customer_id IS NOT NULL AND billing_end_date >= billing_start_date")
    present = [(r[0], r[1].replace(day=1), r[2].replace(day=1)) for r in
               usable.select("customer_id", "billing_start_date", "billing_end_date").distinct().collect()]
    spans = distinct_accounts_any_period(account_sets(current)).collect()
    months = len({r.from_month for r in spans})
    assert len(spans) == months * (months + 1) // 2
    for r in random.Random(8).sample(spans, 60):
        exact = len({c for c, a, b in present if a <= r.to_month and b >= r.from_month})
        assert abs(r.customers_est - exact) <= 0.03 * exact
    gap = [invoice("a", "c1", "s", "p", None, "2024-01-05", "2024-01-09", "1.00"),
           invoice("b", "c2", "s", "p", None, "2024-03-05", "2024-03-09", "1.00")]
    got = distinct_accounts_any_period(account_sets(spark.createDataFrame(gap, INVOICES))).orderBy("from_month", "to_month")
    assert [r.customers_est for r in got.collect()] == pytest.approx([1, 1, 2, 0, 1, 1])


def test_jobs_answer_from_stored_summaries(spark, data_dir, scratch):
    spans = jobs.distinct_accounts_any_period(spark, f"{data_dir}/sf0.001", scratch)
    assert "invoices.parquet" not in str(spans._jdf.queryExecution().optimizedPlan()) and spans.count() > 100
