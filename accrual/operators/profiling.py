"""Profiling and anomaly reports over the staged billing tables.

These answer the questions an analyst asks before trusting the sources: is
``invoice_id`` a key, do the foreign keys resolve, does a subscription carry one
product and one payer, how are amounts and period lengths distributed, and do
invoices stay inside their subscription's dates.

Scale notes: wherever a report multiplies or filters invoice rows by a
dimension, the invoice rows are first reduced by a partial aggregate on the
join keys (which combines a large account's rows inside each map task), and
only the reduced rows are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.functions.money import round_cents
from accrual.operators.enrich import subscription_use_case


def key_frequency(df: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key`` (NULL a group), most frequent first.

    A key column is a primary key exactly when every count is 1. Equal counts are ordered by
    key: most keys have the same count, and rows that sort alike would all go to one task.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), key))


def invoice_key_frequency(invoices: DataFrame) -> DataFrame:
    """Rows per ``invoice_id``, most frequent first."""
    return key_frequency(invoices, "invoice_id")


def join_integrity(invoices: DataFrame, subscriptions: DataFrame, schools: DataFrame,
                   customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row counting the rows of the four chained left joins and their matches.

    The joined rows are never materialized. Invoice rows are counted per key
    triple, each dimension is reduced to a match multiplicity per key, and the
    counts are multiplied: a left join keeps an unmatched row once, so a key
    with ``m`` matches contributes ``max(m, 1)`` rows, ``m`` of them matched.
    """
    inv = (invoices.groupBy("subscription_id", "customer_id", "product_id")
           .agg(F.count(F.lit(1)).alias("n")))
    sch = schools.groupBy("school_id").agg(F.count(F.lit(1)).alias("k"))
    subs = (subscriptions.select("subscription_id", "school_id")
            .join(sch, "school_id", "left")
            .groupBy("subscription_id")
            .agg(F.sum(F.greatest(F.coalesce("k", F.lit(0)), F.lit(1))).alias("sub_rows"),
                 F.sum(F.coalesce("k", F.lit(0))).alias("school_rows")))
    cust = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c"))
    prod = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("p"))
    j = (inv.join(subs, "subscription_id", "left")
         .join(cust, "customer_id", "left")
         .join(prod, "product_id", "left"))
    sub_rows = F.coalesce("sub_rows", F.lit(1))
    c = F.coalesce("c", F.lit(0))
    p = F.coalesce("p", F.lit(0))
    c1, p1 = F.greatest(c, F.lit(1)), F.greatest(p, F.lit(1))
    n = F.col("n")
    return j.agg(
        F.coalesce(F.sum(n * sub_rows * c1 * p1), F.lit(0)).cast("long").alias("total_invoices"),
        F.coalesce(F.sum(n * F.coalesce("sub_rows", F.lit(0)) * c1 * p1), F.lit(0))
        .cast("long").alias("matched_subscriptions"),
        F.coalesce(F.sum(n * sub_rows * c1 * p), F.lit(0)).cast("long").alias("matched_products"),
        F.coalesce(F.sum(n * F.coalesce("school_rows", F.lit(0)) * c1 * p1), F.lit(0))
        .cast("long").alias("matched_schools"),
        F.coalesce(F.sum(n * sub_rows * c * p1), F.lit(0)).cast("long").alias("matched_customers"),
    )


def products_per_subscription(invoices: DataFrame) -> DataFrame:
    """Distinct non-NULL products per subscription, highest first."""
    return (invoices.groupBy("subscription_id")
            .agg(F.count_distinct("product_id").alias("products"))
            .orderBy(F.col("products").desc(), "subscription_id"))


def customers_per_subscription(invoices: DataFrame) -> DataFrame:
    """Distinct non-NULL paying accounts per subscription, highest first."""
    return (invoices.groupBy("subscription_id")
            .agg(F.count_distinct("customer_id").alias("custs"))
            .orderBy(F.col("custs").desc(), "subscription_id"))


def customer_portfolio(invoices: DataFrame) -> DataFrame:
    """Distinct subscriptions and products per billing account (NULL a group)."""
    return (invoices.groupBy("customer_id")
            .agg(F.count_distinct("subscription_id").alias("subscriptions"),
                 F.count_distinct("product_id").alias("products")))


def invoice_amount_profile(invoices: DataFrame) -> DataFrame:
    """All rows, credit notes, zero amounts and the extreme amounts, in one row."""
    amt = F.col("amount_usd")
    return invoices.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.sum(F.when(amt < 0, 1).otherwise(0)).cast("long").alias("credit_notes"),
        F.sum(F.when(amt == 0, 1).otherwise(0)).cast("long").alias("zero_amount"),
        F.min(amt).alias("min_amount"),
        F.max(amt).alias("max_amount"),
    )


def product_price_range(invoices: DataFrame) -> DataFrame:
    """Highest and lowest positive amount per product."""
    return (invoices.where(F.col("amount_usd") > 0).groupBy("product_id")
            .agg(F.max("amount_usd").alias("max_amount"), F.min("amount_usd").alias("min_amount")))


def date_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Earliest ``start`` and latest ``end``, each over its own column."""
    return df.agg(F.min(start).alias("earliest_start"), F.max(end).alias("latest_end"))


def invoice_date_range(invoices: DataFrame) -> DataFrame:
    return date_range(invoices, "billing_start_date", "billing_end_date")


def subscription_date_range(subscriptions: DataFrame) -> DataFrame:
    return date_range(subscriptions, "start_date", "billed_until_date")


def revenue_by_use_case(invoices: DataFrame, subscriptions: DataFrame,
                        schools: DataFrame) -> DataFrame:
    """Distinct invoices and net revenue per use case, highest revenue first, NULL first."""
    uc = subscription_use_case(subscriptions, schools)
    joined = invoices.select("invoice_id", "subscription_id", "amount_usd").join(
        uc, "subscription_id", "left")
    return (joined.groupBy("use_case")
            .agg(F.count_distinct("invoice_id").alias("invoice_count"),
                 round_cents(F.sum("amount_usd")).alias("total_revenue_usd"))
            .orderBy(F.col("total_revenue_usd").desc_nulls_first()))


def revenue_by_status(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct invoices and net revenue per subscription status as stored."""
    joined = invoices.select("invoice_id", "subscription_id", "amount_usd").join(
        subscriptions.select("subscription_id", "status"), "subscription_id", "left")
    return (joined.groupBy("status")
            .agg(F.count_distinct("invoice_id").alias("invoice_count"),
                 round_cents(F.sum("amount_usd")).alias("total_revenue")))


#: Full period length in days (end minus start, without the + 1) per frequency.
FULL_PERIOD_DAYS = {"annual": 365, "quarterly": 90, "monthly": 30}
CUT_SHORT = "Billing ended before full billing period"
FULL = "Full billing period"


def billing_period_distribution(invoices: DataFrame, products: DataFrame,
                                subscriptions: DataFrame) -> DataFrame:
    """Histogram of ``end - start`` by frequency and status, full or cut short.

    Invoice rows are first counted per (period length, product, subscription);
    only those counts meet the two dimensions.
    """
    days = F.datediff("billing_end_date", "billing_start_date").cast("int")
    counted = (invoices.select(days.alias("billing_period_days"), "product_id", "subscription_id")
               .groupBy("billing_period_days", "product_id", "subscription_id")
               .agg(F.count(F.lit(1)).alias("n")))
    joined = (counted
              .join(products.select("product_id", "billing_frequency"), "product_id", "left")
              .join(subscriptions.select("subscription_id", "status"), "subscription_id", "left"))
    short = F.lit(False)
    for freq, full in FULL_PERIOD_DAYS.items():
        short = short | ((F.col("billing_frequency") == freq) & (F.col("billing_period_days") < full))
    cls = F.when(F.coalesce(short, F.lit(False)), CUT_SHORT).otherwise(FULL)
    return (joined.withColumn("billing_period_classification", cls)
            .groupBy("billing_period_days", "billing_frequency", "status",
                     "billing_period_classification")
            .agg(F.sum("n").cast("long").alias("count"))
            .orderBy(F.col("billing_period_days").desc_nulls_first()))


START_FLAG = "invoice starts before subscription"
END_FLAG = "invoice ends after subscription"


def subscription_anomalies(subscriptions: DataFrame, invoices: DataFrame,
                           early_start: bool = False) -> DataFrame:
    """Subscriptions whose invoices' date envelope leaves the subscription's dates.

    By default the filter keeps a *later* first invoice start (the report's
    long-standing filter) or a later last end; ``early_start=True`` tests an
    earlier start, as the flag intends. Subscriptions without invoices never
    appear. Ordered by ``subscription_id``.
    """
    env = (invoices.groupBy("subscription_id")
           .agg(F.min("billing_start_date").alias("first_invoice_start"),
                F.max("billing_end_date").alias("last_invoice_end")))
    j = subscriptions.select("subscription_id", "start_date", "billed_until_date").join(
        env, "subscription_id", "inner")
    fis, lie = F.col("first_invoice_start"), F.col("last_invoice_end")
    sd, bu = F.col("start_date"), F.col("billed_until_date")
    start_test = (fis < sd) if early_start else (fis > sd)
    keep = F.coalesce(start_test, F.lit(False)) | F.coalesce(lie > bu, F.lit(False))
    return (j.where(keep)
            .select("subscription_id", sd.alias("sub_start"), bu.alias("sub_end"),
                    "first_invoice_start", "last_invoice_end",
                    F.when(fis < sd, START_FLAG).otherwise("ok").alias("start_check"),
                    F.when(lie > bu, END_FLAG).otherwise("ok").alias("end_check"))
            .orderBy("subscription_id"))


def subscription_anomaly_count(anomalies: DataFrame) -> DataFrame:
    """Distinct subscriptions among anomaly rows, as column ``s``."""
    return anomalies.agg(F.count_distinct("subscription_id").alias("s"))


def out_of_period(invoices: DataFrame) -> DataFrame:
    """Invoice rows issued before their period starts or after it ends."""
    d = F.col("invoice_date")
    cond = (d < F.col("billing_start_date")) | (d > F.col("billing_end_date"))
    return invoices.where(F.coalesce(cond, F.lit(False)))


def check_invoice_date_in_period(invoices: DataFrame) -> DataFrame:
    return out_of_period(invoices).select(
        "invoice_id", "invoice_date", "billing_start_date", "billing_end_date")


def invoice_date_out_of_period_count(invoices: DataFrame) -> DataFrame:
    return out_of_period(invoices).agg(F.count(F.lit(1)).alias("count"))


def billing_method_mismatch(current: DataFrame, subscriptions: DataFrame,
                            customers: DataFrame) -> DataFrame:
    """Subscription and paying-account pairs whose billing methods disagree.

    For every (subscription, account) pair on current invoices, the
    subscription's ``billing_method`` is compared with the account's
    ``default_billing_method`` (identical repeated account rows once); pairs
    where both are set and differ as stored are returned with their invoice
    count and net amount. Invoices are reduced to pairs before any join.
    """
    pairs = (current.where(F.col("subscription_id").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("subscription_id", "customer_id")
             .agg(F.count(F.lit(1)).alias("invoices"),
                  F.sum("amount_usd").cast("decimal(38,2)").alias("net_amount_usd")))
    subs = subscriptions.select("subscription_id", "billing_method")
    cust = customers.dropDuplicates().select("customer_id", "default_billing_method")
    return (pairs.join(subs, "subscription_id").join(cust, "customer_id")
            .where(F.col("billing_method") != F.col("default_billing_method"))
            .select("subscription_id", "customer_id", "billing_method", "default_billing_method",
                    "invoices", "net_amount_usd"))


def source_column_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct values and extremes of every column of every source.

    Each value is counted once per column before the columns are summed up, so repeated
    values leave the tasks that read them as one row.
    """
    def shown(df: DataFrame, name: str) -> F.Column:
        if df.schema[name].dataType.typeName() == "timestamp_ntz":
            return F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.col(name).cast("string")

    def values(table: str, df: DataFrame) -> DataFrame:
        amounts = {f.name for f in df.schema if f.dataType.typeName() == "decimal"}
        return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*(
            F.struct(F.lit(c).alias("column_name"), shown(df, c).alias("value"),
                     (F.col(c) if c in amounts else F.lit(None)).cast("decimal(18,2)").alias("amount"))
            for c in df.columns))).alias("v")).select("table_name", "v.*")

    tables = [values(table, df) for table, df in sources.items()]
    counted = (reduce(DataFrame.unionByName, tables).groupBy("table_name", "column_name", "value", "amount")
               .agg(F.count(F.lit(1)).alias("rows")))

    def extreme(pick) -> F.Column:
        return F.coalesce(pick("amount").cast("string"), pick("value"))

    return counted.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("null_rows"),
        F.count("value").alias("distinct_values"),
        extreme(F.min).alias("min_value"), extreme(F.max).alias("max_value"))
