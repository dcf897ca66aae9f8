"""Revenue that each billing account will still bring, learned from all accounts' history."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.functions.dates import period_days, usable_period
from accrual.functions.money import round_cents
from accrual.operators.enrich import subscription_use_case
from accrual.operators.models import END, START, newest_start
from accrual.operators.versions import current_versions
from accrual.session import stored

FORMULA = "next_year ~ log_running + log_tenure + credit_ratio + annual_share + use_case + country"


def _known(invoices: DataFrame, as_of: F.Column) -> DataFrame:
    return current_versions(invoices.where((F.col("loaded_at").cast("date") <= as_of) & (F.col(START) <= as_of)))


def account_features(invoices: DataFrame, subscriptions: DataFrame, schools: DataFrame, products: DataFrame,
                     customers: DataFrame, as_of: F.Column) -> DataFrame:
    """One row per account with its billing history as it was known on ``as_of``.

    ``run_rate`` is what the periods running on that day would bring over a whole year.
    """
    amount = F.col("amount_usd").cast("double")
    running = (amount > 0) & usable_period(START, END) & (F.col(END) >= as_of)
    billed, credited = (F.coalesce(F.sum(F.when(side, F.abs(amount))), F.lit(0.0)) for side in (amount > 0, amount < 0))
    history = (_known(invoices, as_of).where(F.col("customer_id").isNotNull())
               .join(subscription_use_case(subscriptions, schools), "subscription_id", "left")
               .join(products.select("product_id", "billing_frequency"), "product_id", "left")
               .groupBy("customer_id").agg(
                   F.coalesce(F.sum(F.when(running, 365 * amount / period_days(START, END))), F.lit(0.0))
                   .alias("run_rate"),
                   F.log1p(F.count_if(running)).alias("log_running"),
                   F.coalesce(F.log1p(F.datediff(as_of, F.min(START))), F.lit(0.0)).alias("log_tenure"),
                   F.coalesce(F.try_divide(credited, billed + credited), F.lit(0.0)).alias("credit_ratio"),
                   (F.count_if(F.lower("billing_frequency") == "annual") / F.count(F.lit(1))).alias("annual_share"),
                   F.coalesce(F.mode("use_case"), F.lit("unknown")).alias("use_case")))
    country = customers.groupBy("customer_id").agg(F.lower(F.trim(F.max("country"))).alias("country"))
    return (history.join(country, "customer_id", "left")
            .withColumn("country", F.coalesce(F.nullif("country", F.lit("")), F.lit("unknown"))))


def with_next_year(features: DataFrame, invoices: DataFrame, as_of: F.Column) -> DataFrame:
    """``features`` with the net amount billed in the twelve months after ``as_of``.

    Only subscriptions billed by then count: an account's later purchases are new business.
    """
    held = _known(invoices, as_of).select("subscription_id").distinct()
    after = current_versions(invoices).where((F.col(START) > as_of) & (F.col(START) <= F.add_months(as_of, 12)))
    later = (after.join(held, "subscription_id", "left_semi").groupBy("customer_id")
             .agg(F.sum("amount_usd").cast("double").alias("next_year")))
    return (features.join(later, "customer_id", "left")
            .withColumn("next_year", F.greatest(F.coalesce("next_year", F.lit(0.0)), F.lit(0.0))))


def predicted(examples: DataFrame, features: DataFrame) -> DataFrame:
    """``features`` with ``expected`` revenue of the next year, learned from ``examples``.

    Revenue is the run rate times learned factors; accounts with nothing running bring none.
    """
    def rated(rows: DataFrame) -> DataFrame:
        return rows.where("run_rate > 0").withColumn("log_rate", F.log("run_rate"))

    model = Pipeline(stages=[
        RFormula(formula=FORMULA, handleInvalid="keep"),
        GeneralizedLinearRegression(family="poisson", link="log", offsetCol="log_rate", regParam=0.01,
                                    predictionCol="expected")]).fit(rated(examples))
    ended = features.where("run_rate <= 0").withColumn("expected", F.lit(0.0))
    return model.transform(rated(features)).select(*features.columns, "expected").unionByName(ended)


def customer_lifetime_value(invoices: DataFrame, subscriptions: DataFrame, schools: DataFrame,
                            products: DataFrame, customers: DataFrame, years: int = 5,
                            discount: float = 0.1) -> DataFrame:
    """Revenue expected from the subscriptions of every account, next year and over ``years``.

    The model learns from what was known a year before the newest billing period what each
    account was billed since, and is applied to what is known now. Later years shrink by the
    share of the run rate that all accounts together kept in that year, and by ``discount``.
    Returns ``customer_id, run_rate_usd, next_year_usd, lifetime_usd``.
    """
    now = newest_start(invoices)
    year_ago = F.add_months(now, -12)
    past, present = (account_features(invoices, subscriptions, schools, products, customers, day)
                     for day in (year_ago, now))
    examples = stored(with_next_year(past, invoices, year_ago), "lifetime-examples")
    kept = examples.agg(F.coalesce(F.try_divide(F.sum("next_year"), F.sum("run_rate")), F.lit(0.0))).scalar()
    total = sum((F.pow(kept / (1 + discount), F.lit(year)) for year in range(1, years)), F.lit(1.0))

    def usd(value: F.Column) -> F.Column:
        return round_cents(value.cast("decimal(38,6)"))

    return predicted(examples, stored(present, "lifetime-features")).select(
        "customer_id", usd(F.col("run_rate")).alias("run_rate_usd"), usd(F.col("expected")).alias("next_year_usd"),
        usd(F.col("expected") * total).alias("lifetime_usd"))
