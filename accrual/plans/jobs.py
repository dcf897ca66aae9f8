"""One entry point per report: ``job(spark, source_dir) -> DataFrame``.

Each job reads the five raw sources from ``source_dir`` (one Parquet file per
source, named after it) and returns its result as a DataFrame without
collecting it. Jobs that store tables replace them in ``target`` and return what
they stored read back. By default that is a lasting folder per source folder, below
the session's shared checkpoint folder (``spark.checkpoint.dir``).

Dates that parameterize a report (snapshot month, load cutoffs) are keyword
arguments with the defaults the reports are specified with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrual.operators import (
    amortize, cents, checks, conform, dependencies, enrich, graph, history, intervals, lifetime, marts, metrics, models,
    patterns, prices, profiling, revenue, settlement, sketches,
)
from accrual.operators.staging import stage_all
from accrual.operators.versions import current_versions
from accrual.plans import build
from accrual.session import stored, table_dir, work_dir
from accrual.sources import readers
from accrual.sources.schemas import INVOICES, MART, SOURCES
from accrual.sources.tables import read_table, write_table
from accrual.streaming import credit_notes, renewals
from accrual.streaming import invoices as stream

#: Folder of the slice table and the mart, shared by the jobs that build them.
MRR = "mrr"


def _src(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return readers.load_sources(spark, source_dir)


def _sliced(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Sources for jobs that slice every invoice row before any shuffle."""
    return readers.load_sources(spark, source_dir)


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_versions(readers.read_source(spark, source_dir, "invoices"))


def _slices(s: dict[str, DataFrame]) -> DataFrame:
    return amortize.invoice_amortized(s["invoices"], s["subscriptions"], s["schools"],
                                      s["customers"])


def _mart(s: dict[str, DataFrame]) -> DataFrame:
    return marts.mart_mrr_by_use_case(_slices(s))


def _raw(s: dict[str, DataFrame]) -> DataFrame:
    return marts.raw_totals(s["invoices"], s["subscriptions"], s["schools"], s["customers"])


# ------------------------------------------------------------------ sources, staging

def seed_load(spark, source_dir):
    return readers.seed_load(spark, source_dir)


def invoice_enriched(spark, source_dir):
    s = _src(spark, source_dir)
    return enrich.enrich_invoices(s["invoices"], s["subscriptions"], s["schools"], s["customers"])


def month_spine(spark, source_dir):
    return amortize.month_spine(readers.read_source(spark, source_dir, "invoices"))


def invoice_amortized(spark, source_dir, target: str | None = None):
    """The slice table, written in full to a stored table and read back."""
    root = target or table_dir(spark, source_dir, MRR)
    return write_table(_slices(_sliced(spark, source_dir)), root, build.SLICES_TABLE)


def mart_mrr_by_use_case(spark, source_dir, target: str | None = None):
    """The flagship mart, written in full to a stored table and read back in order."""
    root = target or table_dir(spark, source_dir, MRR)
    stored = write_table(_mart(_sliced(spark, source_dir)), root, build.MART_TABLE)
    return stored.orderBy(*[F.col(k).asc_nulls_last() for k in marts.MART_KEYS])


def mrr_rollup(spark, source_dir):
    return marts.mrr_rollup(_slices(_sliced(spark, source_dir)))


def account_mrr_by_use_case_country(spark, source_dir):
    s = _sliced(spark, source_dir)
    return marts.account_mrr_by_use_case_country(s["invoices"], s["subscriptions"], s["schools"],
                                                 s["customers"])


# ------------------------------------------------------------ reconciliation, tests

def raw_totals(spark, source_dir):
    return _raw(_src(spark, source_dir))


def amortized_totals(spark, source_dir):
    return marts.amortized_totals(_mart(_sliced(spark, source_dir)))


def eda_amortization_reconciliation(spark, source_dir):
    s = _sliced(spark, source_dir)
    return marts.eda_amortization_reconciliation(_mart(s), _raw(s))


def check_amortization_reconciles(spark, source_dir):
    s = _sliced(spark, source_dir)
    return checks.check_amortization_reconciles(marts.amortized_totals(_mart(s)), _raw(s))


def check_reconciles_strict(spark, source_dir):
    s = _sliced(spark, source_dir)
    return checks.check_reconciles_strict(marts.amortized_totals(_mart(s)), _raw(s))


def check_mart_grain_unique(spark, source_dir, target: str | None = None):
    """Grain check over the mart the build stored."""
    root = target or table_dir(spark, source_dir, MRR)
    stored = build.full_refresh(_sliced(spark, source_dir), root)
    return checks.check_mart_grain_unique(stored)


def check_unique_keys(spark, source_dir):
    return checks.check_unique_keys(stage_all(_src(spark, source_dir)))


def check_not_null(spark, source_dir):
    s = _sliced(spark, source_dir)
    return checks.check_not_null(stage_all(s), _mart(s))


def check_accepted_values(spark, source_dir):
    return checks.check_accepted_values(stage_all(_src(spark, source_dir)))


def check_relationships(spark, source_dir):
    return checks.check_relationships(stage_all(_src(spark, source_dir)))


def check_invoice_date_in_period(spark, source_dir):
    return profiling.check_invoice_date_in_period(readers.read_source(spark, source_dir, "invoices"))


def invoice_date_out_of_period_count(spark, source_dir):
    return profiling.invoice_date_out_of_period_count(
        readers.read_source(spark, source_dir, "invoices"))


def data_tests(spark, source_dir):
    """The 32 declared tests; invoices with their dimensions are stored once for the mart and the raw totals."""
    s = _sliced(spark, source_dir)
    enriched = stored(enrich.enrich_invoices(s["invoices"], s["subscriptions"], s["schools"], s["customers"]), "data-tests")
    mart = stored(marts.mart_mrr_by_use_case(amortize.monthly_slices(enriched)), "data-tests")
    return checks.data_tests(stage_all(s), mart, marts.group_totals(enriched))


# ------------------------------------------------------------------------- builds

def mrr_build(spark, source_dir, target: str | None = None):
    return build.mrr_build(_sliced(spark, source_dir), target or table_dir(spark, source_dir, MRR))


def mrr_build_quarantine(spark, source_dir, target: str | None = None):
    return build.build_quarantine(_src(spark, source_dir), target or table_dir(spark, source_dir, "valid_mrr"))


def mrr_full_refresh_restart(spark, source_dir, target: str | None = None):
    """Full rebuild of slices and mart; returns the stored mart."""
    return build.full_refresh(_sliced(spark, source_dir), target or table_dir(spark, source_dir, MRR))


def mrr_build_from_csv(spark, source_dir, target: str | None = None):
    """Build slices and mart from a folder of CSV seeds; returns the stored mart, read by name.

    Seed lines end with CRLF. Every seed is read whole before anything is replaced, so a value that does not fit its
    type leaves the stored tables as they were.
    """
    root = target or table_dir(spark, source_dir, MRR)
    seeds = {name: stored(readers.load_seed(spark, f"{source_dir}/{name}.csv", schema, "\r\n"), f"seed-{name}")
             for name, schema in SOURCES.items()}
    build.full_refresh(seeds, root)
    return read_table(spark, root, build.MART_TABLE, MART)


def conform_dimension_values(spark, source_dir, target: str | None = None):
    """Store four dimensions with standard spellings; returns the spellings found."""
    root = target or table_dir(spark, source_dir, "conformed")
    s = _src(spark, source_dir)
    spellings = write_table(conform.standard_values(s), root, "standard_values")
    for name in conform.DIMENSIONS:
        write_table(conform.conformed(s[name], name, spellings), root, name)
    return spellings


def quarantine_invalid_invoices(spark, source_dir, target: str | None = None):
    """Writes the quarantine and the valid current invoices; returns the quarantine."""
    s = _src(spark, source_dir)
    root = target or table_dir(spark, source_dir, "valid_invoices")
    return build.write_quarantine(s, root)[build.QUARANTINE_TABLE]


def invoice_latest_version(spark, source_dir, target: str | None = None):
    """Merge every loaded row into the stored current-invoice table; returns it."""
    root = target or table_dir(spark, source_dir, "current_invoices")
    return build.merge_invoices(root, readers.read_source(spark, source_dir, "invoices"))


def slices_incremental_merge(spark, source_dir, cutoff: str = "2025-07-01 00:00:00"):
    """Build slices of rows loaded by ``cutoff``, then merge every later load."""
    s = _src(spark, source_dir)
    root = work_dir(spark, "slices_incremental_merge")
    ts = F.lit(cutoff).cast("timestamp_ntz")
    early = s["invoices"].where(F.col("loaded_at") <= ts)
    late = s["invoices"].where(F.col("loaded_at") > ts)
    build.merge_slices(root, early, s["subscriptions"], s["schools"], s["customers"], tag="initial")
    return build.merge_slices(root, late, s["subscriptions"], s["schools"], s["customers"],
                              tag="merge")


def mart_as_of_load_cutoff(spark, source_dir, cutoff: str = "2025-01-01 00:00:00"):
    return revenue.mart_as_of(_src(spark, source_dir), cutoff)


def mart_snapshot_diff(spark, source_dir, before: str = "2025-01-01 00:00:00",
                       after: str = "2026-01-01 00:00:00"):
    s = _src(spark, source_dir)
    return revenue.mart_snapshot_diff(revenue.mart_as_of(s, before), revenue.mart_as_of(s, after))


def late_load_restatement(spark, source_dir):
    return revenue.late_load_restatement(readers.read_source(spark, source_dir, "invoices"))


# ---------------------------------------------------------------------- profiling

def invoice_key_frequency(spark, source_dir):
    return profiling.invoice_key_frequency(readers.read_source(spark, source_dir, "invoices"))


def join_integrity(spark, source_dir):
    s = _src(spark, source_dir)
    return profiling.join_integrity(s["invoices"], s["subscriptions"], s["schools"],
                                    s["customers"], s["products"])


def products_per_subscription(spark, source_dir):
    return profiling.products_per_subscription(readers.read_source(spark, source_dir, "invoices"))


def customers_per_subscription(spark, source_dir):
    return profiling.customers_per_subscription(readers.read_source(spark, source_dir, "invoices"))


def customer_portfolio(spark, source_dir):
    return profiling.customer_portfolio(readers.read_source(spark, source_dir, "invoices"))


def invoice_amount_profile(spark, source_dir):
    return profiling.invoice_amount_profile(readers.read_source(spark, source_dir, "invoices"))


def product_price_range(spark, source_dir):
    return profiling.product_price_range(readers.read_source(spark, source_dir, "invoices"))


def invoice_date_range(spark, source_dir):
    return profiling.invoice_date_range(readers.read_source(spark, source_dir, "invoices"))


def subscription_date_range(spark, source_dir):
    return profiling.subscription_date_range(readers.read_source(spark, source_dir, "subscriptions"))


def revenue_by_use_case(spark, source_dir):
    s = _src(spark, source_dir)
    return profiling.revenue_by_use_case(s["invoices"], s["subscriptions"], s["schools"])


def revenue_by_status(spark, source_dir):
    s = _src(spark, source_dir)
    return profiling.revenue_by_status(s["invoices"], s["subscriptions"])


def billing_period_distribution(spark, source_dir):
    s = _src(spark, source_dir)
    return profiling.billing_period_distribution(s["invoices"], s["products"], s["subscriptions"])


def subscription_anomalies(spark, source_dir):
    s = _src(spark, source_dir)
    return profiling.subscription_anomalies(s["subscriptions"], s["invoices"])


def subscription_anomalies_early_start(spark, source_dir):
    s = _src(spark, source_dir)
    return profiling.subscription_anomalies(s["subscriptions"], s["invoices"], early_start=True)


def subscription_anomaly_count(spark, source_dir):
    s = _src(spark, source_dir)
    return profiling.subscription_anomaly_count(
        profiling.subscription_anomalies(s["subscriptions"], s["invoices"]))


# ------------------------------------------------------- MRR over current versions

def mrr_by_month(spark, source_dir):
    return marts.mrr_by_month(_current(spark, source_dir))


def mrr_by_country_month(spark, source_dir):
    s = _src(spark, source_dir)
    return marts.mrr_by_country_month(current_versions(s["invoices"]), s["customers"])


def mrr_by_product_month(spark, source_dir):
    s = _src(spark, source_dir)
    return marts.mrr_by_product_month(current_versions(s["invoices"]), s["products"])


def customer_mrr_by_month(spark, source_dir):
    return marts.customer_mrr_by_month(_current(spark, source_dir))


def _customer_mrr(spark, source_dir):
    return marts.customer_mrr_by_month(_current(spark, source_dir))


def arpa_by_month(spark, source_dir):
    return metrics.arpa_by_month(_customer_mrr(spark, source_dir))


def arr_by_customer_snapshot(spark, source_dir, snapshot: str = "2025-12-01"):
    return metrics.arr_by_customer_snapshot(_customer_mrr(spark, source_dir), snapshot)


def top_customers_by_mrr(spark, source_dir):
    return metrics.top_customers_by_mrr(_customer_mrr(spark, source_dir))


def mrr_concentration(spark, source_dir):
    return metrics.mrr_concentration(_customer_mrr(spark, source_dir))


def mrr_growth_mom(spark, source_dir):
    return metrics.mrr_growth_mom(marts.mrr_by_month(_current(spark, source_dir)))


def cumulative_recognized_revenue(spark, source_dir):
    s = _src(spark, source_dir)
    return metrics.cumulative_recognized_revenue(current_versions(s["invoices"]),
                                                 s["subscriptions"], s["schools"])


def mrr_movements(spark, source_dir):
    return metrics.mrr_movements(_customer_mrr(spark, source_dir))


def net_revenue_retention(spark, source_dir):
    return metrics.net_revenue_retention(_customer_mrr(spark, source_dir))


def cohort_mrr_retention(spark, source_dir):
    return metrics.cohort_mrr_retention(_customer_mrr(spark, source_dir))


def daily_revenue_recognition(spark, source_dir):
    return amortize.daily_recognition(_current(spark, source_dir))


def billings_vs_recognized(spark, source_dir):
    return revenue.billings_vs_recognized(_current(spark, source_dir))


def deferred_revenue_balance(spark, source_dir):
    return revenue.deferred_revenue_balance(_current(spark, source_dir))


def credit_note_rate_by_product(spark, source_dir):
    return revenue.credit_note_rate_by_product(_current(spark, source_dir))


# ----------------------------------------------------------------------- intervals

def credit_note_matching(spark, source_dir):
    return intervals.credit_note_matching(_current(spark, source_dir))


def billing_gaps(spark, source_dir):
    return intervals.billing_gaps(_current(spark, source_dir))


def overlapping_billing_periods(spark, source_dir):
    return intervals.overlapping_billing_periods(_current(spark, source_dir))


def subscription_coverage_spans(spark, source_dir):
    return intervals.subscription_coverage_spans(_current(spark, source_dir))


def subscription_lifetime(spark, source_dir):
    s = _src(spark, source_dir)
    return intervals.subscription_lifetime(current_versions(s["invoices"]), s["subscriptions"])


def stale_active_subscriptions(spark, source_dir, as_of: str = "2025-12-01"):
    s = _src(spark, source_dir)
    return intervals.stale_active_subscriptions(current_versions(s["invoices"]),
                                                s["subscriptions"], as_of)


def churned_subscriptions_by_month(spark, source_dir):
    s = _src(spark, source_dir)
    return intervals.churned_subscriptions_by_month(current_versions(s["invoices"]),
                                                    s["subscriptions"])


def account_linkage_components(spark, source_dir):
    return graph.account_linkage_components(readers.read_source(spark, source_dir, "invoices"))


# ------------------------------------------------------------- sketches and models

def approx_distinct_customers_by_month(spark, source_dir):
    return sketches.approx_distinct_customers_by_month(_current(spark, source_dir))


def approx_amount_quantiles_by_product(spark, source_dir):
    return sketches.approx_amount_quantiles_by_product(_current(spark, source_dir))


def approx_heavy_hitter_customers(spark, source_dir):
    return sketches.approx_heavy_hitter_customers(readers.read_source(spark, source_dir, "invoices"))


def sampled_mrr_estimate(spark, source_dir):
    return models.sampled_mrr_estimate(readers.read_source(spark, source_dir, "invoices"))


def mrr_forecast(spark, source_dir):
    s = _src(spark, source_dir)
    return models.mrr_forecast(current_versions(s["invoices"]), s["subscriptions"], s["schools"])


def churn_propensity(spark, source_dir):
    s = _src(spark, source_dir)
    return models.churn_propensity(s["invoices"], s["subscriptions"], s["schools"], s["products"],
                                   s["customers"])


def customer_lifetime_value(spark, source_dir):
    s = _src(spark, source_dir)
    return lifetime.customer_lifetime_value(s["invoices"], s["subscriptions"], s["schools"], s["products"],
                                            s["customers"])


def customer_segmentation(spark, source_dir):
    s = _src(spark, source_dir)
    return models.customer_segmentation(current_versions(s["invoices"]), s["products"])


def invoice_amount_anomalies(spark, source_dir):
    s = _src(spark, source_dir)
    return models.invoice_amount_anomalies(current_versions(s["invoices"]), s["products"])


# ----------------------------------------------------------------------- streaming

def _feed(spark, source_dir):
    return stream.invoice_stream(spark, f"{source_dir}/invoices.parquet")


def stream_invoice_ingest(spark, source_dir):
    root = work_dir(spark, "stream_invoice_ingest")
    q = stream.ingest_invoices(_feed(spark, source_dir), f"{root}/landing", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.schema(INVOICES).parquet(f"{root}/landing")


def stream_late_row_alerts(spark, source_dir):
    root = work_dir(spark, "stream_late_row_alerts")
    q = stream.late_row_alerts(_feed(spark, source_dir), f"{root}/alerts", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/alerts")


def stream_mrr_by_month(spark, source_dir):
    root = work_dir(spark, "stream_mrr_by_month")
    q = stream.maintain_monthly_mrr(_feed(spark, source_dir), root, f"{root}/_checkpoint")
    q.awaitTermination()
    return stream.monthly_mrr_table(spark, root)


def stream_daily_billings(spark, source_dir):
    root = work_dir(spark, "stream_daily_billings")
    q = stream.maintain_daily_billings(_feed(spark, source_dir), root, f"{root}/_checkpoint")
    q.awaitTermination()
    return stream.daily_billings_table(spark, root)


def stream_missed_renewal_alerts(spark, source_dir):
    root = work_dir(spark, "stream_missed_renewal_alerts")
    renewals.missed_renewal_alerts(_feed(spark, source_dir), root, f"{root}/_checkpoint").awaitTermination()
    return renewals.alert_table(spark, root)


def stream_credit_note_join(spark, source_dir):
    root = work_dir(spark, "stream_credit_note_join")
    credit_notes.link_credit_notes(_feed(spark, source_dir), root, f"{root}/_checkpoint").awaitTermination()
    return credit_notes.match_table(spark, root)


# ------------------------------------------------------------------ further reports

def mrr_by_subscription_type_month(spark, source_dir):
    s = _src(spark, source_dir)
    return marts.mrr_by_subscription_type_month(current_versions(s["invoices"]), s["subscriptions"])


def billing_method_mismatch(spark, source_dir):
    s = _src(spark, source_dir)
    return profiling.billing_method_mismatch(current_versions(s["invoices"]), s["subscriptions"],
                                             s["customers"])


def mrr_by_billing_method_month(spark, source_dir):
    s = _src(spark, source_dir)
    return marts.mrr_by_billing_method_month(current_versions(s["invoices"]), s["subscriptions"])


def invoice_version_history(spark, source_dir, target: str | None = None):
    """The history table, written in full and read back."""
    root = target or table_dir(spark, source_dir, "history")
    invoices = readers.read_source(spark, source_dir, "invoices")
    return write_table(history.version_history(invoices), root, "invoice_version_history")


def monthly_close_ledger(spark, source_dir, target: str | None = None):
    """The ledger table; postings of a close depend only on rows loaded by then."""
    root = target or table_dir(spark, source_dir, "history")
    invoices = readers.read_source(spark, source_dir, "invoices")
    return write_table(history.close_ledger(invoices), root, "monthly_close_ledger")


def deferred_revenue_runoff(spark, source_dir):
    return history.deferred_runoff(_current(spark, source_dir))


def renewal_rate_by_product(spark, source_dir):
    return intervals.renewal_rate_by_product(_current(spark, source_dir))


def subscription_survival(spark, source_dir):
    s = _src(spark, source_dir)
    return intervals.subscription_survival(current_versions(s["invoices"]), s["subscriptions"], s["schools"])


def reconciliation_breakdown(spark, source_dir):
    s = _src(spark, source_dir)
    return marts.reconciliation_breakdown(s["invoices"], s["subscriptions"], s["schools"], s["customers"])


def check_unique_combinations(spark, source_dir):
    """Grain checks over the slice table, stored once, and the mart built from it."""
    root = work_dir(spark, "check_unique_combinations")
    slices = write_table(_slices(_src(spark, source_dir)), root, build.SLICES_TABLE)
    return checks.check_unique_combinations({
        build.SLICES_TABLE: slices, build.MART_TABLE: marts.mart_mrr_by_use_case(slices)})


def source_column_profile(spark, source_dir):
    return profiling.source_column_profile(_src(spark, source_dir))


def cent_exact_slices(spark, source_dir, target: str | None = None):
    """Store slices and mart in whole cents; fails unless the mart equals the invoices to the cent."""
    root = target or table_dir(spark, source_dir, "cents")
    s = _src(spark, source_dir)
    invoices = stored(cents.spread_invoices(current_versions(s["invoices"]), s["subscriptions"], s["schools"],
                                            s["customers"]), "cents")
    slices = write_table(cents.cent_slices(invoices), root, "cent_slices")
    mart = write_table(cents.cent_mart(slices), root, "cent_mart")
    unequal = cents.unequal_totals(mart, invoices).take(1)
    if unequal:
        raise ValueError(f"the mart differs from the invoices it was built from: {unequal[0]}")
    return slices


def credit_note_allocation(spark, source_dir):
    return settlement.credit_note_allocation(_current(spark, source_dir))


def overlap_exposure_by_invoice(spark, source_dir):
    return intervals.overlap_exposure_by_invoice(_current(spark, source_dir))


def column_dependencies(spark, source_dir):
    return dependencies.column_dependencies(_src(spark, source_dir))


def distinct_accounts_any_period(spark, source_dir, target: str | None = None):
    """Store one sketch of accounts per month, then answer every span of months from them."""
    root = target or table_dir(spark, source_dir, "accounts")
    return sketches.distinct_accounts_any_period(
        write_table(sketches.account_sets(_current(spark, source_dir)), root, "accounts_by_month"))


def price_change_points(spark, source_dir):
    return prices.price_change_points(_current(spark, source_dir))


def paths_to_cancellation(spark, source_dir):
    s = _src(spark, source_dir)
    return patterns.paths_to_cancellation(current_versions(s["invoices"]), s["subscriptions"])


def products_held_together(spark, source_dir):
    return patterns.products_held_together(_current(spark, source_dir))
