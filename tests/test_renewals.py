"""Missed renewals: any split into deliveries gives what a plain check of all rows gives."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from accrual.sources.schemas import INVOICES
from accrual.streaming.invoices import invoice_stream
from accrual.streaming.renewals import alert_table, missed_renewal_alerts
from tests.fixtures import invoice


def _expected(rows):
    ends = defaultdict(list)
    for row in rows:
        _, _, subscription, _, _, start, end, amount, loaded = row
        if subscription and start and end and amount and amount > 0 and end >= start:
            ends[subscription].append((end, loaded))
    clock = max(row[-1] for row in rows)
    alerts = set()
    for subscription, loads in ends.items():
        for end, _ in loads:
            due = end + dt.timedelta(days=15)
            check = dt.datetime.combine(due, dt.time())
            seen = [e for e, loaded in loads if loaded < check]
            if check <= clock and seen and max(seen) == end:
                alerts.add((subscription, end, due))
    return alerts


def test_alerts_do_not_depend_on_deliveries(spark, scratch):
    draw = random.Random(5)
    rows = []
    for i in range(400):
        start = dt.date(2024, 1, 1) + dt.timedelta(days=draw.randrange(200))
        end = start + dt.timedelta(days=draw.choice([-3, 10, 29, 29, 60]))
        loaded = dt.datetime.combine(start, dt.time()) + dt.timedelta(days=draw.choice([0, 1, 2, 25, 44, 80]))
        rows.append(invoice(f"i{i}", "c", draw.choice([None, *(f"s{n}" for n in range(40))]), "p", None,
                            str(start), str(end), draw.choice(["5.00", "5.00", "-5.00", None]), loaded))
    rows.append(invoice("last", "c", None, "p", None, None, None, None, dt.datetime(2024, 8, 1)))
    rows += rows[:20]
    rows.sort(key=lambda row: row[-1])
    wanted = _expected(rows)
    assert len(wanted) > 10
    for cuts in ([0, len(rows)], [0, 57, 57, 58, 211, len(rows), len(rows)]):  # some deliveries are empty
        feed, root = f"{scratch}/feed{len(cuts)}", f"{scratch}/out{len(cuts)}"
        for first, last in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[first:last], INVOICES).coalesce(1).write.parquet(f"{feed}/from{first}to{last}")
            missed_renewal_alerts(invoice_stream(spark, feed), root, f"{root}/checkpoint").awaitTermination()
        got = [tuple(r) for r in alert_table(spark, root).collect()]
        assert len(got) == len(set(got)) and set(got) == wanted
