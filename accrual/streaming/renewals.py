"""Alerts for billed periods that ran out without a renewal, raised while invoices stream in.

A period end is checked ``GRACE_DAYS`` later, against the rows loaded before that moment. The
newest load time seen is the clock, so a check falls due without another row of its own
subscription. Between batches only the ends still to be checked are kept, one row per
subscription and day however many invoices share it, and the clock, as a row without subscription.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accrual.operators.intervals import END, positive_periods
from accrual.session import stored
from accrual.sources.tables import latest_commit, read_table, write_table

GRACE_DAYS = 15
PENDING_TABLE = "renewal_checks"
ALERTS = "subscription_id string, period_end date, due_date date"


def judged(ends: DataFrame, clock: F.Column) -> DataFrame:
    """``ends`` (subscription, period end, first load) with ``is_due`` and ``missed``.

    A renewal is missed when no later end was loaded before the check.
    """
    later = Window.partitionBy("subscription_id").orderBy(F.col("period_end").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    check = F.col("due_date").cast("timestamp_ntz")
    return (ends.withColumn("due_date", F.date_add("period_end", GRACE_DAYS))
            .withColumn("renewed_at", F.min("first_loaded").over(later))
            .withColumn("is_due", check <= clock)
            .withColumn("missed", F.col("is_due") & (F.col("renewed_at").isNull() | (F.col("renewed_at") >= check))))


def _apply(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    done = latest_commit(spark, root, PENDING_TABLE)
    if done and int(done["tag"]) >= batch_id:
        return
    # a row loaded after the check of its own end can no longer change any check
    in_time = F.col("loaded_at") < F.date_add(END, GRACE_DAYS).cast("timestamp_ntz")
    ends = positive_periods(batch).where(in_time).select(
        "subscription_id", F.col(END).alias("period_end"), F.col("loaded_at").alias("first_loaded"))
    clock = batch.select(F.max("loaded_at").alias("first_loaded"))
    if done:
        pending = read_table(spark, root, PENDING_TABLE)
        ends = ends.unionByName(pending.where("subscription_id IS NOT NULL"))
        clock = (clock.union(pending.where("subscription_id IS NULL").select("first_loaded"))
                 .agg(F.max("first_loaded").alias("first_loaded")))
    ends = ends.groupBy("subscription_id", "period_end").agg(F.min("first_loaded").alias("first_loaded"))
    checks = stored(judged(ends, clock.scalar()), PENDING_TABLE)
    checks.where("missed").select("subscription_id", "period_end", "due_date").write.mode("append").parquet(
        f"{root}/alerts")
    write_table(checks.where("NOT is_due").select("subscription_id", "period_end", "first_loaded")
                .unionByName(clock, allowMissingColumns=True), root, PENDING_TABLE, tag=str(batch_id))


def missed_renewal_alerts(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Check the period ends of all invoices available; a later start resumes where this one ended.

    The feed must deliver rows in the order they were loaded.
    """
    return (stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .foreachBatch(lambda batch, batch_id: _apply(batch, batch_id, root)).start())


def alert_table(spark: SparkSession, root: str) -> DataFrame:
    """All alerts raised so far; a batch repeated after a stop adds none."""
    try:
        return spark.read.schema(ALERTS).parquet(f"{root}/alerts").distinct()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ALERTS)
