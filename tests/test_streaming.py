"""Streaming jobs: arrival in several files, a restart midway, equality with batch results."""

from __future__ import annotations

import datetime as dt
import os

from accrual.operators.marts import mrr_by_month
from accrual.operators.versions import current_versions
from accrual.sources.schemas import INVOICES
from accrual.streaming import invoices as stream
from tests.fixtures import invoice

T = dt.datetime


def _feed_rows():
    rows = [
        invoice("a", "c1", "s1", "pm", "2024-01-01", "2024-01-01", "2024-01-31", "100.00", T(2024, 1, 1, 9)),
        invoice("b", "c2", "s2", "pq", "2024-01-15", "2024-01-15", "2024-04-14", "300.00", T(2024, 1, 15, 9)),
        invoice("b", "c2", "s2", "pq", "2024-01-15", "2024-01-15", "2024-04-14", "300.00", T(2024, 1, 15, 9)),
        invoice("c", "c3", "s3", "pa", "2023-12-01", "2023-12-01", "2024-11-30", "1200.00", T(2024, 3, 20, 9)),
        # a later corrected version of "a", loaded months after issue
        invoice("a", "c1", "s1", "pm", "2024-01-01", "2024-01-01", "2024-01-31", "80.00", T(2024, 4, 2, 9)),
        invoice("d", "c1", "s1", "pm", "2024-02-01", "2024-02-01", "2024-02-29", None, T(2024, 2, 1, 9)),
        invoice("e", "c4", None, "pm", None, "2024-03-01", "2024-03-31", "-20.00", T(2024, 3, 2, 9)),
    ]
    return rows


def _write_feed(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, INVOICES).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _run(spark, feed, start_job, batches, root):
    os.makedirs(feed, exist_ok=True)
    rows = _feed_rows()
    first, second = rows[:3], rows[3:]
    _write_feed(spark, feed, [first])
    start_job().awaitTermination()
    _write_feed(spark, os.path.join(feed, "later"), [second])
    start_job().awaitTermination()
    # re-sent copies and an older version of "a" arriving after its correction
    stale = [rows[1], rows[4], invoice("a", "c1", "s1", "pm", "2024-01-01", "2024-01-01",
                                       "2024-01-31", "55.00", T(2024, 1, 1, 8))]
    _write_feed(spark, os.path.join(feed, "stale"), [stale])
    start_job().awaitTermination()
    start_job().awaitTermination()
    return rows + stale


def test_monthly_mrr_stream_equals_batch_after_restart(spark, scratch):
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    ck = os.path.join(scratch, "ck")

    def job():
        src = stream.invoice_stream(spark, feed, pattern="*.parquet")
        return stream.maintain_monthly_mrr(src, root, ck)
    spark.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    rows = _run(spark, os.path.join(feed), job, None, root)
    got = sorted(tuple(r) for r in stream.monthly_mrr_table(spark, root).collect())
    batch = current_versions(spark.createDataFrame(rows, INVOICES))
    expected = sorted(tuple(r) for r in mrr_by_month(batch).collect())
    assert got == expected


def test_ingest_and_daily_billings_after_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    landing, ck = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    root, ck2 = os.path.join(scratch, "daily"), os.path.join(scratch, "ck2")

    def ingest():
        return stream.ingest_invoices(stream.invoice_stream(spark, feed), landing, ck)

    def daily():
        return stream.maintain_daily_billings(stream.invoice_stream(spark, feed), root, ck2)
    rows = _run(spark, feed, ingest, None, landing)
    landed = spark.read.schema(INVOICES).parquet(landing)
    assert landed.count() == len({(r[0], r[8]) for r in rows})
    daily().awaitTermination()
    got = {r.invoice_date: (r.documents, r.billed_usd, r.credit_notes)
           for r in stream.daily_billings_table(spark, root).collect()}
    assert got[dt.date(2024, 1, 1)][0] == 1 and str(got[dt.date(2024, 1, 1)][1]) == "80.00"
    assert dt.date(2024, 2, 1) in got and str(got[dt.date(2024, 2, 1)][1]) == "0.00"


def test_late_rows(spark, scratch):
    feed = os.path.join(scratch, "feed")
    alerts, ck = os.path.join(scratch, "alerts"), os.path.join(scratch, "ck")

    def job():
        return stream.late_row_alerts(stream.invoice_stream(spark, feed), alerts, ck)
    _run(spark, feed, job, None, alerts)
    got = {(r.invoice_id, r.lateness_days) for r in spark.read.parquet(alerts).collect()}
    assert got == {("a", 92), ("c", 110)}
