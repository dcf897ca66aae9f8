"""Plan checks: the flagship runs without nested-loop joins or Python evaluation,
and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import contextlib
import io
import os

from accrual.operators.marts import build_mart, mrr_by_billing_method_month, mrr_by_subscription_type_month
from accrual.operators.patterns import product_baskets
from accrual.operators.profiling import customers_per_subscription, invoice_key_frequency, product_price_range, products_per_subscription
from accrual.sources.readers import load_sources
from accrual.streaming import invoices as stream
from tests.fixtures import frames, invoice


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_plan(spark, data_dir):
    src = load_sources(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(build_mart(src))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "Generate" in plan
    assert "ReadSchema: struct<customer_id:string,subscription_id:string,billing_start_date:date," \
           "billing_end_date:date,amount_usd:decimal(18,2)>" in plan


def test_filter_pushed_into_scan(spark, data_dir):
    src = load_sources(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(product_price_range(src["invoices"]))
    assert "PushedFilters: [IsNotNull(amount_usd), GreaterThan(amount_usd,0.00)]" in plan


def test_rows_of_equal_counts_are_ordered_by_key(spark):
    rows = [invoice(f"i{n % 150:03}", "c", f"s{n % 90:02}", f"p{n % 2}", None, None, None, "1.00") for n in range(200)]
    invoices = frames(spark, invoices=rows)["invoices"]
    for report in (invoice_key_frequency, products_per_subscription, customers_per_subscription):
        got = [tuple(r) for r in report(invoices).collect()]
        assert len(got) >= 90 and got == sorted(got, key=lambda r: (-r[1], r[0]))


def test_stream_totals_are_summed_before_they_meet_in_one_task(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(stream, "write_table", lambda df, *_, **__: written.append(_plan(df)))
    changes = frames(spark)["invoices"].selectExpr("1 AS sign", "*")
    stream._apply_daily(changes, 0, scratch)
    stream._apply_monthly(changes, 0, scratch)
    assert len(written) == 2 and not any("Coalesce" in plan for plan in written)


def test_monthly_slices_are_not_shuffled_by_subscription_or_account(spark):
    src = frames(spark)
    for result, key in ((mrr_by_subscription_type_month(src["invoices"], src["subscriptions"]), "subscription_id#"),
                        (mrr_by_billing_method_month(src["invoices"], src["subscriptions"]), "subscription_id#"),
                        (product_baskets(src["invoices"]), "customer_id#")):
        moved = [line for line in _plan(result).splitlines() if "hashpartitioning" in line and key in line]
        assert moved and not any("month#" in line for line in moved)
