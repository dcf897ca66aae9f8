"""Interval analytics over billing periods: coverage, gaps, overlaps, matching.

Two patterns keep these exact and skew-proof without comparing all pairs of a
subscription's invoices:

* **Sweep by day.** A period adds one at its start and removes one the day
  after its end. Changes are summed per (subscription, day) with a map-side
  combined aggregate, so a subscription reaches its window with at most one row
  per distinct boundary day, a number bounded by the calendar, not by how many
  invoices it has. A running sum then yields the covered spans.
* **Month buckets.** Two periods that share a day both cover the month of the
  later start, and a containing period covers the month of the contained
  one's start. Probing each invoice once, at its start month, against the
  periods of its subscription active in that month finds every overlapping or
  containing pair exactly once, and never compares invoices that are not
  active in the same month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.dates import (
    month_of, months_between_inclusive, overlap_days, period_days, usable_period,
)
from accrual.functions.money import prorate, round_cents
from accrual.operators.enrich import subscription_use_case
from accrual.operators.spreading import spread, task_count
from accrual.session import stored

START, END = "billing_start_date", "billing_end_date"


def positive_periods(current: DataFrame) -> DataFrame:
    """Usable positive billing periods with a subscription."""
    return current.where((F.col("amount_usd") > 0) & F.col("subscription_id").isNotNull()
                         & usable_period(START, END))


def coverage_spans(periods: DataFrame, key: str = "subscription_id") -> DataFrame:
    """Maximal covered spans per key, merging overlapping and back-to-back periods.

    Returns ``key, span_start, span_end, invoices`` (periods merged into it).
    """
    events = periods.select(key, F.explode(F.array(
        F.struct(F.col(START).alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("starts")),
        F.struct(F.date_add(F.col(END), 1).alias("day"), F.lit(-1).alias("delta"),
                 F.lit(0).alias("starts")),
    )).alias("e")).select(key, "e.*")
    per_day = (events.groupBy(key, "day")
               .agg(F.sum("delta").alias("delta"), F.sum("starts").alias("starts")))
    w = Window.partitionBy(key).orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (per_day
              .withColumn("cover", F.sum("delta").over(running))
              .withColumn("prev_cover", F.coalesce(F.lag("cover").over(w), F.lit(0))))
    opened = (F.col("prev_cover") == 0) & (F.col("cover") > 0)
    spans = marked.withColumn("span", F.sum(F.when(opened, 1).otherwise(0)).over(running))
    return (spans.groupBy(key, "span")
            .agg(F.min(F.when(F.col("cover") > 0, F.col("day"))).alias("span_start"),
                 F.date_sub(F.max(F.when(F.col("cover") == 0, F.col("day"))), 1).alias("span_end"),
                 F.sum("starts").cast("long").alias("invoices"))
            .select(key, "span_start", "span_end", "invoices"))


def subscription_coverage_spans(current: DataFrame) -> DataFrame:
    return coverage_spans(positive_periods(current))


def billing_gaps(current: DataFrame) -> DataFrame:
    """Uncovered day ranges strictly between a subscription's first and last billed day."""
    spans = coverage_spans(positive_periods(current))
    w = Window.partitionBy("subscription_id").orderBy("span_start")
    return (spans.withColumn("_next", F.lead("span_start").over(w))
            .where(F.col("_next").isNotNull())
            .select("subscription_id",
                    F.date_add("span_end", 1).alias("gap_start"),
                    F.date_sub("_next", 1).alias("gap_end"))
            .withColumn("gap_days", (F.datediff("gap_end", "gap_start") + 1).cast("int")))


def subscription_lifetime(current: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """First and last billed day, distinct days covered and net value per subscription."""
    spans = coverage_spans(positive_periods(current))
    cover = (spans.groupBy("subscription_id")
             .agg(F.min("span_start").alias("first_billed"), F.max("span_end").alias("last_billed"),
                  F.sum(F.datediff("span_end", "span_start") + 1).cast("int").alias("covered_days")))
    value = (current.where(F.col("subscription_id").isNotNull()).groupBy("subscription_id")
             .agg(F.sum("amount_usd").cast("decimal(38,2)").alias("net_value_usd")))
    status = subscriptions.select("subscription_id", "status")
    return (cover.join(value, "subscription_id", "left")
            .join(status, "subscription_id", "left")
            .select("subscription_id", "status", "first_billed", "last_billed", "covered_days",
                    "net_value_usd"))


def _month_buckets(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.explode(months_between_inclusive(START, END)))


def overlapping_billing_periods(current: DataFrame) -> DataFrame:
    """Unordered pairs of positive invoices of one subscription sharing billing days.

    Two periods share a day exactly when the later-starting one begins inside
    the other. So each invoice probes once, at its start day, against the
    periods of its subscription active in that month (each period listed once
    per month it covers). Work per (subscription, month) is the invoices
    starting in the month times those active in it, and each overlapping pair
    is found exactly once (same-day starts are kept in one order only).
    """
    p = positive_periods(current).select("subscription_id", "invoice_id", START, END)
    probes = p.select("subscription_id", month_of(START).alias("bucket"),
                      F.col("invoice_id").alias("id_b"), F.col(START).alias("s_b"),
                      F.col(END).alias("e_b"))
    active = _month_buckets(p).select(
        "subscription_id", "bucket", F.col("invoice_id").alias("id_a"),
        F.col(START).alias("s_a"), F.col(END).alias("e_a"))
    hits = (probes.join(active, ["subscription_id", "bucket"])
            .where((F.col("s_a") <= F.col("s_b")) & (F.col("s_b") <= F.col("e_a"))
                   & ((F.col("s_a") < F.col("s_b")) | (F.col("id_a") < F.col("id_b")))))
    return hits.select(
        "subscription_id",
        F.least("id_a", "id_b").alias("invoice_id_a"),
        F.greatest("id_a", "id_b").alias("invoice_id_b"),
        (F.datediff(F.least("e_a", "e_b"), F.col("s_b")) + 1).cast("int").alias("overlap_days"))


def overlap_exposure_by_invoice(current: DataFrame) -> DataFrame:
    """Per positive invoice, how many others of its subscription bill the same days, and how many days.

    No pairs are formed. The others that overlap a period are all that start by its end, less
    those that end before its start. Days are counted the same way: running sums of the starts
    and ends give the days billed up to any day. They are kept per subscription and day, so
    their number is bounded by the calendar, however many invoices a subscription has.
    """
    periods = positive_periods(current).select("subscription_id", "invoice_id", START, END)
    days = (periods.select("subscription_id", F.explode(F.array(
                F.struct(F.col(START).alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
                F.struct(F.col(END).alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended")))).alias("e"))
            .groupBy("subscription_id", "e.day").agg(F.sum("e.started").alias("started"), F.sum("e.ended").alias("ended"))
            .withColumn("number", F.unix_date("day").cast("long")))
    by_day = Window.partitionBy("subscription_id").orderBy("day")
    up_to, before = (by_day.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))

    def known(window, day: F.Column) -> F.Column:
        started, ended, first_days, last_days = (
            F.coalesce(F.sum(value).over(window), F.lit(0)) for value in (
                F.col("started"), F.col("ended"), F.col("started") * F.col("number"), F.col("ended") * F.col("number")))
        billed = started * (day + 1) - first_days - ended * day + last_days
        return F.struct(started.alias("started"), ended.alias("ended"), billed.alias("billed_days"))

    sums = days.select("subscription_id", "day", known(before, F.col("number") - 1).alias("before"),
                       known(up_to, F.col("number")).alias("up_to"))
    starts = sums.select("subscription_id", F.col("day").alias(START), "before")
    ends = sums.select("subscription_id", F.col("day").alias(END), "up_to")
    return (periods.join(starts, ["subscription_id", START]).join(ends, ["subscription_id", END])
            .select("invoice_id", "subscription_id",
                    (F.col("up_to.started") - F.col("before.ended") - 1).alias("overlapping_invoices"),
                    (F.col("up_to.billed_days") - F.col("before.billed_days") - period_days(START, END))
                    .alias("overlap_days")))


def credit_note_matching(current: DataFrame) -> DataFrame:
    """Each credit note with the positive invoice whose period contains its own.

    The invoice must share the subscription, start on or before the credit note and end
    on or after it; the latest start wins, ties to the greatest invoice id. Both sides are
    reduced to one row per subscription and period first, so the pairs compared are bounded
    by the calendar and not by the invoices a subscription has. Credit notes without such
    an invoice keep NULL originals. The current versions are stored, as three steps read them.
    """
    period = ["subscription_id", START, END]
    current = stored(current.select("invoice_id", "amount_usd", *period).where("amount_usd != 0"), "credit-notes")
    tasks = task_count(current)
    dated = current.dropna(subset=period)
    credits = current.where(F.col("amount_usd") < 0).select(
        F.col("invoice_id").alias("credit_invoice_id"), F.col("amount_usd").alias("credit_amount"), *period)
    originals = spread(spread(dated.where(F.col("amount_usd") > 0), *period, tasks=tasks).groupBy(*period)
                       .agg(F.max(F.struct("invoice_id", "amount_usd")).alias("invoice")),
                       "subscription_id", tasks=tasks).alias("o")
    wanted = spread(dated.where(F.col("amount_usd") < 0).select(*period).distinct(),
                    "subscription_id", tasks=tasks).alias("c")
    inside = ((F.col("o.subscription_id") == F.col("c.subscription_id"))
              & (F.col(f"o.{START}") <= F.col(f"c.{START}")) & (F.col(f"c.{END}") <= F.col(f"o.{END}")))
    best = (wanted.join(originals, inside).groupBy(*(F.col(f"c.{name}") for name in period))
            .agg(F.max(F.struct(f"o.{START}", "o.invoice")).alias("best")))
    original = F.col("best.invoice.amount_usd")
    return (credits.join(best, period, "left")
            .select("credit_invoice_id", "subscription_id", "credit_amount",
                    F.col("best.invoice.invoice_id").alias("original_invoice_id"),
                    original.alias("original_amount"),
                    F.when(original != 0, -F.col("credit_amount").cast("double") / original.cast("double"))
                    .alias("credited_share")))


def renewal_rate_by_product(current: DataFrame, grace_days: int = 30) -> DataFrame:
    """Per month and product, the share of billed periods running out that were renewed.

    A period is renewed when its subscription has another that ends later and starts at most
    ``grace_days`` after this one's end. One running maximum per subscription over the days
    periods start answers that without pairing them. Months whose renewals may still come
    are left out.
    """
    periods = positive_periods(current)
    starts = (periods.groupBy("subscription_id", F.col(START).alias("day")).agg(F.max(END).alias("reach")))
    ends = (periods.groupBy("subscription_id", "product_id", END).agg(F.count(F.lit(1)).alias("periods"))
            .withColumn("day", F.date_add(END, grace_days)))
    up_to_day = Window.partitionBy("subscription_id").orderBy("day")  # rows of the same day included
    known = (ends.unionByName(starts, allowMissingColumns=True)
             .withColumn("reach", F.max("reach").over(up_to_day)).where(F.col("periods").isNotNull()))
    last_start = periods.agg(F.max(START)).scalar()
    renewed = F.sum(F.when(F.col("reach") > F.col(END), F.col("periods")).otherwise(0))
    return (known.where(F.date_add(F.last_day(END), grace_days) <= last_start)
            .groupBy(month_of(END).alias("month"), "product_id")
            .agg(F.sum("periods").alias("periods_ended"), renewed.alias("renewed"))
            .withColumn("renewal_rate", F.col("renewed") / F.col("periods_ended")))


def subscription_survival(current: DataFrame, subscriptions: DataFrame, schools: DataFrame) -> DataFrame:
    """Kaplan-Meier survival of subscriptions per use case and tenure in calendar months.

    Cancelled subscriptions ended with their last billed month; all others were still
    running when last seen.
    """
    tenure = F.months_between(month_of("last_billed"), month_of("first_billed")).cast("int")
    known = (subscription_lifetime(current, subscriptions)
             .join(subscription_use_case(subscriptions, schools), "subscription_id"))
    counts = (known.groupBy("use_case", tenure.alias("tenure_months"))
              .agg(F.count(F.lit(1)).alias("subscriptions"), F.count_if(F.col("status") == "cancelled").alias("ended")))
    by_use_case = Window.partitionBy("use_case")
    at_risk = F.sum("subscriptions").over(by_use_case.orderBy(F.col("tenure_months").desc()))
    return (counts.where("tenure_months IS NOT NULL").withColumn("at_risk", at_risk)
            .withColumn("stay", 1 - F.col("ended") / F.col("at_risk"))
            .select("use_case", "tenure_months", "at_risk", "ended",
                    F.product("stay").over(by_use_case.orderBy("tenure_months")).alias("survival")))


def stale_active_subscriptions(current: DataFrame, subscriptions: DataFrame,
                               as_of: str = "2025-12-01") -> DataFrame:
    """Active subscriptions with no usable positive invoice reaching ``as_of``."""
    usable = current.where((F.col("amount_usd") > 0) & usable_period(START, END))
    last = usable.groupBy("subscription_id").agg(F.max(END).alias("last_billed"))
    active = subscriptions.where(F.col("status") == "active").select(
        "subscription_id", "start_date", "billed_until_date")
    return (active.join(last, "subscription_id", "left")
            .where(F.col("last_billed").isNull()
                   | (F.col("last_billed") < F.lit(as_of).cast("date"))))


def churned_subscriptions_by_month(current: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Cancelled subscriptions by the month their last billed period ends, with lost MRR."""
    positive = current.where((F.col("amount_usd") > 0) & usable_period(START, END)
                             & F.col("subscription_id").isNotNull())
    last = positive.groupBy("subscription_id").agg(month_of(F.max(END)).alias("churn_month"))
    cancelled = subscriptions.where(F.col("status") == "cancelled").select("subscription_id")
    churned = last.join(cancelled, "subscription_id", "left_semi")
    # only the one month that counts is sliced, for the invoices that cover it
    covering = (current.where(usable_period(START, END)).join(churned, "subscription_id")
                .where((F.col(START) <= F.last_day("churn_month")) & (F.col(END) >= F.col("churn_month"))))
    slice_usd = prorate("amount_usd", overlap_days(START, END, "churn_month"), period_days(START, END))
    lost = covering.groupBy("subscription_id", "churn_month").agg(F.sum(slice_usd).alias("mrr"))
    return (lost.groupBy("churn_month")
            .agg(F.count(F.lit(1)).alias("churned_subscriptions"),
                 round_cents(F.coalesce(F.sum("mrr"), F.lit(0))).alias("lost_mrr")))
