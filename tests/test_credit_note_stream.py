"""Credit notes meet their invoices in either order of arrival, whatever the deliveries."""

from __future__ import annotations

import datetime as dt
import random

from accrual.sources.schemas import INVOICES
from accrual.streaming.credit_notes import _link, link_credit_notes, match_table
from accrual.streaming.invoices import invoice_stream
from tests.fixtures import invoice


def _expected(rows):
    found = {}
    for c in rows:
        for i in rows:
            if (c[7] is None or i[7] is None or not c[7] < 0 < i[7] or None in c[1:4] or c[1:4] != i[1:4]
                    or None in (*c[5:7], *i[5:7]) or c[5] > c[6] or i[5] > i[6] or not (i[5] <= c[5] and c[6] <= i[6])
                    or abs(c[8] - i[8]) > dt.timedelta(days=730)):
                continue
            found[c[0], i[0]] = min(found.get((c[0], i[0]), dt.datetime.max), max(c[8], i[8]))
    return {(*pair, at) for pair, at in found.items()}


def test_matches_do_not_depend_on_deliveries(spark, scratch):
    draw = random.Random(9)
    rows = []
    for n in range(500):
        start = dt.date(2021, 1, 1) + dt.timedelta(days=draw.randrange(60))
        rows.append(invoice(f"i{n % 450}", draw.choice(["c1", "c1", None]), draw.choice(["s1", "s2", "s3", None]), "p", None,
                            str(start), str(start + dt.timedelta(days=draw.choice([-1, 5, 30, 90]))),
                            draw.choice(["5.00", "-5.00", "-1.00", None]),
                            dt.datetime(2021, 1, 1) + dt.timedelta(hours=draw.randrange(30_000))))
    rows += rows[:20]
    rows.sort(key=lambda row: row[-1])
    wanted = _expected(rows)
    assert len(wanted) > 100
    for cuts in ([0, len(rows)], [0, 100, 100, 101, 300, len(rows)]):  # one delivery is empty
        feed, root = f"{scratch}/feed{len(cuts)}", f"{scratch}/out{len(cuts)}"
        for first, last in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[first:last], INVOICES).coalesce(1).write.parquet(f"{feed}/from{first}to{last}")
            link_credit_notes(invoice_stream(spark, feed), root, f"{root}/checkpoint").awaitTermination()
        got = [tuple(r) for r in match_table(spark, root).collect()]
        assert len(got) == len(set(got)) and set(got) == wanted


def test_documents_wait_in_files_and_a_repeated_delivery_counts_once(spark, scratch):
    def delivery(number, amount, loaded):
        row = invoice(f"i{number}", "c", "s", "p", None, "2021-01-01", "2021-01-31", amount, loaded)
        _link(spark.createDataFrame([row], INVOICES), number, scratch)

    delivery(0, "5.00", dt.datetime(2021, 1, 1))
    delivery(1, "-5.00", dt.datetime(2022, 1, 1))
    delivery(1, "-5.00", dt.datetime(2022, 1, 1))
    delivery(2, "-1.00", dt.datetime(2023, 6, 1))  # too late for the invoice
    assert [tuple(r) for r in match_table(spark, scratch).collect()] == [("i1", "i0", dt.datetime(2022, 1, 1))]

    feed, checkpoint = f"{scratch}/feed", f"{scratch}/checkpoint"
    spark.createDataFrame([invoice("i", "c", "s", "p", None, "2021-01-01", "2021-01-31", "5.00")], INVOICES).write.parquet(feed)
    query = link_credit_notes(invoice_stream(spark, feed), f"{scratch}/linked", checkpoint)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
