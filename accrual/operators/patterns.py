"""Frequent patterns: orders of billing events before a cancellation, and products held together.

Both searches grow patterns by one item at a time and keep only those frequent enough, since
no pattern is more frequent than its parts. Subscriptions or accounts with the same history
are counted once, with a weight, so the work follows the variety of histories.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrual.functions.dates import months_between_inclusive, usable_period
from accrual.session import stored

START, END = "billing_start_date", "billing_end_date"
#: One letter for each billing event, so that a history is a short text.
EVENTS = {"c": "credit_note", "g": "gap", "i": "increase", "d": "decrease"}


def event_histories(current: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """``subscription_id, cancelled, history`` for known subscriptions with usable invoices.

    A positive invoice is compared with the positive one before it: a gap when it starts more
    than a day after that one's end, then an increase or decrease. A credit note is an event too.
    """
    known = subscriptions.select("subscription_id", F.coalesce(F.col("status") == "cancelled", F.lit(False)).alias("cancelled"))
    invoices = (current.where(F.col("amount_usd").isNotNull() & usable_period(START, END))
                .select("subscription_id", "invoice_id", START, END, "amount_usd").join(known, "subscription_id"))
    amount, in_order = F.col("amount_usd"), Window.partitionBy("subscription_id").orderBy(START, "invoice_id")
    last = F.last(F.when(amount > 0, F.struct("amount_usd", END)), ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1))
    usd = F.col("last.amount_usd")
    changed = F.concat(F.when(F.datediff(START, F.col(f"last.{END}")) > 1, "g").otherwise(""),
                       F.when(amount > usd, "i").when(amount < usd, "d").otherwise(""))
    event = F.when(amount < 0, "c").when((amount > 0) & F.col("last").isNotNull(), changed).otherwise("")
    steps = F.array_sort(F.collect_list(F.struct(START, "invoice_id", "event")))
    return (invoices.withColumn("last", last).withColumn("event", event)
            .groupBy("subscription_id", "cancelled")
            .agg(F.array_join(F.transform(steps, lambda step: step["event"]), "").alias("history")))


def paths_to_cancellation(current: DataFrame, subscriptions: DataFrame, least: float = 0.02) -> DataFrame:
    """Orders of events that at least a share ``least`` of the cancelled subscriptions went through.

    Other events may lie between those of a path. Each history keeps the place where it first
    completes a path, and a longer path goes on from there.
    """
    weights = (F.count_if("cancelled").alias("cancelled"), F.count_if(~F.col("cancelled")).alias("others"))
    histories = stored(event_histories(current, subscriptions).groupBy("history").agg(*weights), "paths")
    cancelled, others = histories.agg(F.sum("cancelled"), F.sum("others")).first()
    reached = histories.select("*", F.lit("").alias("path"), F.lit(0).alias("place"))
    found = []
    while cancelled:
        event = F.explode(F.array(*map(F.lit, EVENTS)))
        longer = (reached.withColumn("event", event)
                  .withColumn("place", F.expr("locate(event, history, place + 1)")).where("place > 0")
                  .withColumn("path", F.concat("path", "event")).drop("event"))
        counts = stored(longer.groupBy("path").agg(F.sum("cancelled").alias("cancelled_subscriptions"),
                                                   F.sum("others").alias("others"))
                        .where(F.col("cancelled_subscriptions") >= least * cancelled), "paths")
        if counts.isEmpty():
            break
        found.append(counts)
        reached = stored(longer.join(counts.select("path"), "path", "left_semi").select(reached.columns), "paths")
    if not found:
        empty = "path string, cancelled_subscriptions bigint, cancelled_share double, other_share double"
        return current.sparkSession.createDataFrame([], empty)
    names = F.create_map(*(F.lit(word) for pair in EVENTS.items() for word in pair))
    named = F.array_join(F.transform(F.split("path", ""), lambda letter: names[letter]), " > ")
    return reduce(DataFrame.union, found).select(
        named.alias("path"), "cancelled_subscriptions", (F.col("cancelled_subscriptions") / cancelled).alias("cancelled_share"),
        (F.col("others") / F.lit(others or None)).cast("double").alias("other_share"))


def product_baskets(current: DataFrame) -> DataFrame:
    """``baskets, accounts``: how many accounts have the same set of monthly product sets."""
    held = current.where((F.col("amount_usd") > 0) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                         & usable_period(START, END))
    # an account's invoices meet in one task before they are spread over months: fewer rows move
    months = (held.select("customer_id", "product_id", START, END).repartition("customer_id")
              .select("customer_id", "product_id", F.explode(months_between_inclusive(START, END)).alias("month")))
    return (months.groupBy("customer_id", "month").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
            .groupBy("customer_id").agg(F.array_sort(F.collect_set("products")).alias("baskets"))
            .groupBy("baskets").agg(F.count("*").alias("accounts")))


def products_held_together(current: DataFrame, least: float = 0.05) -> DataFrame:
    """Sets of products that a share ``least`` of the accounts hold in one month, per product in them.

    ``confidence`` is the share of the holders of the other products that also hold this one.
    """
    histories = stored(product_baskets(current).withColumn("history", F.monotonically_increasing_id()), "baskets")
    total = histories.agg(F.sum("accounts")).first()[0]
    grown = histories.select("history", "accounts", F.explode("baskets").alias("left_over"),
                             F.array().cast("array<string>").alias("products"))
    found = []
    while total:
        # products are added in order, so that each set is reached in one way only
        longer = (grown.select("history", "accounts", "products", "left_over", F.posexplode("left_over").alias("at", "product"))
                  .select("history", "accounts", F.expr("slice(left_over, at + 2, size(left_over))").alias("left_over"),
                          F.concat("products", F.array("product")).alias("products")))
        counts = stored(longer.select("products", "history", "accounts").distinct().groupBy("products")
                        .agg(F.sum("accounts").alias("holders")).where(F.col("holders") >= least * total), "baskets")
        if counts.isEmpty():
            break
        found.append(counts)
        grown = stored(longer.join(counts.select("products"), "products", "left_semi").select(grown.columns).distinct(),
                       "baskets")
    if len(found) < 2:
        return current.sparkSession.createDataFrame(
            [], "other_products string, product_id string, accounts bigint, support double, confidence double")
    sets = reduce(DataFrame.union, found)
    others = sets.select(F.col("products").alias("others"), F.col("holders").alias("other_holders"))
    split = (sets.where(F.size("products") > 1).withColumn("product_id", F.explode("products"))
             .withColumn("others", F.array_remove("products", F.col("product_id"))))
    return split.join(others, "others").select(
        F.array_join("others", ",").alias("other_products"), "product_id", F.col("holders").alias("accounts"),
        (F.col("holders") / total).alias("support"), (F.col("holders") / F.col("other_holders")).alias("confidence"))
