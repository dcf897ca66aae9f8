"""Linking credit notes to the invoices they correct, while both stream in.

Each delivery is stored and joined with what arrived before it, as far back as its rows can still
match. Documents wait in files, not in memory, so the feed may be long and deliveries large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accrual.functions.dates import usable_period
from accrual.sources.tables import latest_commit, read_tagged, write_table

START, END = "billing_start_date", "billing_end_date"
KEYS = ["subscription_id", "customer_id", "product_id"]
#: Days between the loads of a credit note and an invoice that still match.
REACH_DAYS = 730
DOCUMENTS, MATCHES = "documents", "matches"
MATCH = "credit_invoice_id string, invoice_id string, matched_at timestamp_ntz"


def documents(rows: DataFrame) -> DataFrame:
    """The invoices and credit notes that can match at all."""
    return (rows.where((F.col("amount_usd") != 0) & usable_period(START, END)).dropna(subset=KEYS)
            .select("invoice_id", *KEYS, START, END, "loaded_at", (F.col("amount_usd") < 0).alias("is_credit")))


def credit_note_matches(credits: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per matching pair of versions.

    The keys are equal, the invoice's period contains the credit note's, and the two were loaded
    at most :data:`REACH_DAYS` apart.
    """
    c, i = credits.where("is_credit").alias("c"), invoices.where("NOT is_credit").alias("i")
    reach = F.expr(f"INTERVAL {REACH_DAYS} DAYS")
    same = [F.col(f"c.{key}") == F.col(f"i.{key}") for key in KEYS]
    inside = [F.col(f"i.{START}") <= F.col(f"c.{START}"), F.col(f"c.{END}") <= F.col(f"i.{END}"),
              F.col("i.loaded_at") >= F.col("c.loaded_at") - reach, F.col("i.loaded_at") <= F.col("c.loaded_at") + reach]
    return c.join(i, [*same, *inside]).select(
        F.col("c.invoice_id").alias("credit_invoice_id"), F.col("i.invoice_id").alias("invoice_id"),
        F.greatest("c.loaded_at", "i.loaded_at").alias("matched_at"))


def _link(delivery: DataFrame, batch_id: int, root: str) -> None:
    """Store a delivery's documents, then its matches. A delivery that is repeated replaces what it stored."""
    spark = delivery.sparkSession
    done = latest_commit(spark, root, MATCHES)
    if done and int(done["tag"]) >= batch_id:
        return
    new = write_table(documents(delivery), root, DOCUMENTS, tag=str(batch_id))
    pairs = [credit_note_matches(new, new)]
    first = new.agg(F.min("loaded_at")).first()[0]
    earlier = read_tagged(spark, root, DOCUMENTS, new.schema, before=batch_id)
    if first and earlier:
        # older documents can no longer match; their files are skipped
        known = earlier.where(F.col("loaded_at") >= F.lit(first) - F.expr(f"INTERVAL {REACH_DAYS} DAYS"))
        pairs += [credit_note_matches(new, known), credit_note_matches(known, new)]
    write_table(reduce(DataFrame.union, pairs), root, MATCHES, tag=str(batch_id))


def link_credit_notes(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Add the matches of all rows available; a later start resumes where this one ended."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda delivery, batch_id: _link(delivery, batch_id, root))
            .trigger(availableNow=True).start())


def match_table(spark: SparkSession, root: str) -> DataFrame:
    """``credit_invoice_id, invoice_id, matched_at`` with the earliest match of any two versions."""
    matches = read_tagged(spark, root, MATCHES, MATCH) or spark.createDataFrame([], MATCH)
    return matches.groupBy("credit_invoice_id", "invoice_id").agg(F.min("matched_at").alias("matched_at"))
