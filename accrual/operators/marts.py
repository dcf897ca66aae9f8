"""MRR marts, rollups and the control totals of reconciliation.

Every mart sums exact 11-decimal slices and rounds once, half away from zero,
to cents. Grouping keys are kept as stored (case and blanks matter) and NULL is
a group of its own. All aggregations are partial-then-final hash aggregates, so
a large account or month is combined inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.functions.dates import month_of, months_between_inclusive, overlap_days, period_days, usable_period
from accrual.functions.money import prorate, round_cents
from accrual.operators.amortize import invoice_amortized, monthly_slices
from accrual.operators.enrich import attach_dimensions, enrich_invoices
from accrual.operators.spreading import spread, task_count
from accrual.sources.schemas import SLICE_MONEY, TOTAL_MONEY

MART_KEYS = ["month", "use_case", "country"]


def mart_mrr_by_use_case(slices: DataFrame) -> DataFrame:
    """MRR per month, use case and country, ordered by the three keys, NULLs last."""
    return (slices.groupBy(*MART_KEYS)
            .agg(round_cents(F.sum("mrr_usd")).alias("mrr_usd"))
            .orderBy(*[F.col(k).asc_nulls_last() for k in MART_KEYS]))


def build_mart(sources: dict[str, DataFrame], invoices: DataFrame | None = None) -> DataFrame:
    """The flagship mart straight from the raw sources (every invoice row)."""
    inv = sources["invoices"] if invoices is None else invoices
    slices = invoice_amortized(inv, sources["subscriptions"], sources["schools"], sources["customers"])
    return mart_mrr_by_use_case(slices)


def mrr_rollup(slices: DataFrame) -> DataFrame:
    """Mart with subtotals: level 3 (month, use case, country), 2, 1 and 0 (grand total).

    ``rollup`` keeps one shuffle for all four levels; ``grouping_id`` tells a
    real NULL use case apart from a subtotal row. Every subtotal rounds the exact
    sum of its slices, never a sum of rounded rows.
    """
    groups = slices.groupBy(*MART_KEYS).agg(F.sum("mrr_usd").cast(SLICE_MONEY).alias("mrr_usd"))
    rolled = (groups.rollup(*MART_KEYS)
              .agg(F.sum("mrr_usd").alias("_exact"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), *MART_KEYS,
                         round_cents("_exact").alias("mrr_usd"))


def raw_totals(invoices: DataFrame, subscriptions: DataFrame, schools: DataFrame,
               customers: DataFrame) -> DataFrame:
    """Invoice totals before amortization per use case and country (every row)."""
    return group_totals(enrich_invoices(invoices, subscriptions, schools, customers))


def group_totals(enriched: DataFrame) -> DataFrame:
    """``use_case, country, raw_amount`` of invoices that already have their dimensions."""
    return (enriched.groupBy("use_case", "country")
            .agg(F.sum("amount_usd").cast("decimal(38,2)").alias("raw_amount")))


def amortized_totals(mart: DataFrame) -> DataFrame:
    """Sum of the cent-rounded mart over all months per use case and country."""
    return (mart.groupBy("use_case", "country")
            .agg(F.sum("mrr_usd").cast("decimal(38,2)").alias("amortized_amount")))


def eda_amortization_reconciliation(mart: DataFrame, raw: DataFrame,
                                    tolerance: str = "0.10") -> DataFrame:
    """Mart totals against raw totals for every mart group, with a pass flag.

    Plain equality on both keys: a NULL group or one only in the raw totals
    finds no partner and gets a NULL ``check_sum``, hence ``check = false``.
    """
    a = amortized_totals(mart).alias("a")
    r = raw.alias("r")
    cond = (F.col("a.use_case") == F.col("r.use_case")) & (F.col("a.country") == F.col("r.country"))
    diff = F.abs(F.col("a.amortized_amount") - F.col("r.raw_amount")).cast("decimal(38,2)")
    tol = F.lit(tolerance).cast("decimal(38,2)")
    return (a.join(r, cond, "left")
            .select(F.col("a.use_case").alias("use_case"), F.col("a.country").alias("country"),
                    F.col("a.amortized_amount").alias("mrr_sum"),
                    F.col("r.raw_amount").alias("check_sum"), diff.alias("diff"))
            .withColumn("check", F.when(F.col("diff") < tol, True).otherwise(False))
            .select("use_case", "country", "mrr_sum", "check_sum", "check", "diff"))


def account_mrr_by_use_case_country(invoices: DataFrame, subscriptions: DataFrame,
                                    schools: DataFrame, customers: DataFrame) -> DataFrame:
    """Drill-down of the flagship: MRR per month, use case, country and account.

    There are nearly as many groups as slices. Invoices are dealt out anew after the join,
    so that the sums of one task stay small.
    """
    inv = invoices.select("invoice_id", "customer_id", "subscription_id",
                          "billing_start_date", "billing_end_date", "amount_usd")
    enriched = attach_dimensions(inv, subscriptions, schools, customers)
    slices = monthly_slices(spread(enriched, "subscription_id", "customer_id", tasks=task_count(invoices)))
    return (slices.groupBy("month", "use_case", "country", "customer_id")
            .agg(round_cents(F.sum("mrr_usd")).alias("mrr_usd")))


def mrr_by_month(current: DataFrame) -> DataFrame:
    """Total MRR per month over the given (current) invoice rows; no dimensions."""
    return (monthly_slices(current.select("billing_start_date", "billing_end_date", "amount_usd"))
            .where(F.col("mrr_usd").isNotNull())
            .groupBy("month").agg(round_cents(F.sum("mrr_usd")).alias("mrr_usd")))


def mrr_by_country_month(current: DataFrame, customers: DataFrame) -> DataFrame:
    """MRR per month and customer country; identical repeated customer rows count once.

    Slices are summed per (account, month) first, so the join to customers
    meets one row per account and month instead of one per slice.
    """
    cust = customers.dropDuplicates().select("customer_id", "country")
    per_account = (monthly_slices(current.select("customer_id", "billing_start_date",
                                                 "billing_end_date", "amount_usd"))
                   .where(F.col("mrr_usd").isNotNull())
                   .groupBy("customer_id", "month").agg(F.sum("mrr_usd").alias("_exact")))
    joined = per_account.join(cust, "customer_id", "left")
    return (joined.groupBy("month", "country")
            .agg(round_cents(F.sum("_exact")).alias("mrr_usd")))


def mrr_by_product_month(current: DataFrame, products: DataFrame) -> DataFrame:
    """MRR per month and product with the product's billing frequency as stored.

    Slices are first summed per (month, product) and only that small result is
    joined to products, so the dimension never meets invoice-sized data.
    """
    per_product = (monthly_slices(current.select("product_id", "billing_start_date",
                                                 "billing_end_date", "amount_usd"))
                   .where(F.col("mrr_usd").isNotNull())
                   .groupBy("month", "product_id").agg(F.sum("mrr_usd").alias("_exact")))
    freq = products.select("product_id", "billing_frequency")
    return (per_product.join(freq, "product_id", "left")
            .select("month", "product_id", "billing_frequency",
                    round_cents("_exact").alias("mrr_usd")))


def customer_mrr_exact(current: DataFrame) -> DataFrame:
    """Exact (unrounded) MRR per account and month; NULL accounts left out."""
    return (monthly_slices(current.where(F.col("customer_id").isNotNull())
                           .select("customer_id", "billing_start_date", "billing_end_date",
                                   "amount_usd"))
            .where(F.col("mrr_usd").isNotNull())
            .groupBy("customer_id", "month").agg(F.sum("mrr_usd").alias("mrr_exact")))


def customer_mrr_by_month(current: DataFrame) -> DataFrame:
    """Cent-rounded MRR per billing account and month, the base of retention work."""
    return customer_mrr_exact(current).select(
        "customer_id", "month", round_cents("mrr_exact").alias("mrr_usd"))


def _mrr_by_subscription_column(current: DataFrame, subscriptions: DataFrame, column: str) -> DataFrame:
    """MRR per month and ``column`` of the subscription.

    Invoices get the column before they are spread over months, so a shuffle moves invoices
    and then one row per task, month and value, never slices.
    """
    invoices = (current.where(usable_period() & F.col("amount_usd").isNotNull())
                .select("subscription_id", "billing_start_date", "billing_end_date", "amount_usd")
                .join(subscriptions.select("subscription_id", column), "subscription_id", "left"))
    return monthly_slices(invoices).groupBy("month", column).agg(round_cents(F.sum("mrr_usd")).alias("mrr_usd"))


def mrr_by_subscription_type_month(current: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """MRR per month and subscription type (standard, enterprise, ...) as stored."""
    return _mrr_by_subscription_column(current, subscriptions, "subscription_type")


def mrr_by_billing_method_month(current: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """MRR per month and the subscription's billing method as stored (payment-channel mix)."""
    return _mrr_by_subscription_column(current, subscriptions, "billing_method")


def reconciliation_breakdown(invoices: DataFrame, subscriptions: DataFrame, schools: DataFrame,
                             customers: DataFrame) -> DataFrame:
    """Why amortized revenue differs from invoiced revenue, per use case and country.

    Splits the difference into amounts without a full period, amounts with reversed dates
    and cent rounding. Each invoice is exploded into its months (one row without a month
    if it has none) and brings its own amount along in the first, so one pass gives both sides.
    """
    start, end, month = F.col("billing_start_date"), F.col("billing_end_date"), F.col("month")
    rows = (attach_dimensions(invoices, subscriptions, schools, customers)
            .withColumn("month", F.explode_outer(F.when(usable_period(), months_between_inclusive(start, end)))))
    slice_usd = F.when(month.isNotNull(), prorate("amount_usd", overlap_days(start, end, "month"),
                                                  period_days(start, end)))

    def amounts(which: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount_usd"))), F.lit(0)).cast(TOTAL_MONEY)

    undated = start.isNull() | end.isNull()
    months = rows.groupBy("use_case", "country", "month").agg(
        amounts(month.isNull() | (month == month_of(start))).alias("raw_amount"),
        amounts(undated).alias("missing_period_usd"),
        amounts(month.isNull() & ~undated).alias("reversed_period_usd"),
        F.coalesce(round_cents(F.sum(slice_usd)), F.lit(0)).alias("amortized_amount"))
    parts = ["raw_amount", "amortized_amount", "missing_period_usd", "reversed_period_usd"]
    totals = months.groupBy("use_case", "country").agg(*(F.sum(p).cast(TOTAL_MONEY).alias(p) for p in parts))
    diff = F.col("amortized_amount") - F.col("raw_amount")
    return totals.select(
        "use_case", "country", "raw_amount", "amortized_amount", diff.cast(TOTAL_MONEY).alias("diff"),
        "missing_period_usd", "reversed_period_usd",
        (diff + F.col("missing_period_usd") + F.col("reversed_period_usd")).cast(TOTAL_MONEY).alias("rounding_usd"))
