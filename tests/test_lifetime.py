"""Account value: next year's revenue predicted a year ahead beats the run rate."""

from __future__ import annotations
from accrual.plans import jobs
from accrual.session import stored
from accrual.sources.readers import load_sources


def test_one_row_per_account(spark, data_dir):
    got = jobs.customer_lifetime_value(spark, f"{data_dir}/sf0.001").toPandas()
    assert got.customer_id.is_unique and len(got)
    assert (got.next_year_usd >= 0).all() and (got.lifetime_usd >= got.next_year_usd).all()
