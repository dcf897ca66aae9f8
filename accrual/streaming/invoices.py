"""Structured Streaming jobs over the invoice feed.

The feed is a folder that receives Parquet files of invoice rows in load order.
Every job reads it with the declared schema (a file that does not fit fails the
query), keeps its progress in a checkpoint folder, and can be stopped and
restarted at any point:

* :func:`ingest_invoices` lands rows in a raw table, dropping re-sent copies.
  The file sink's own commit log makes the output exactly-once.
* :func:`late_row_alerts` emits rows that arrive more than 30 days after issue.
* :func:`maintain_monthly_mrr` and :func:`maintain_daily_billings` keep stored
  totals current while corrected versions replace earlier ones.

Latest-version tracking is a streaming aggregate that keeps, per
``invoice_id``, the small set of versions seen so far in the state store
(RocksDB with :func:`accrual.session.build_session`), all in the JVM. Each
batch turns the updated sets into signed changes: when a newer version
arrives, the old version is retracted (sign -1) and the new one added (+1). Totals are linear in the rows, so a batch
updates a stored table by adding its signed contributions; exact decimal sums
make the update exact. Each update is committed with its batch id, and a
replayed batch whose id is already committed is skipped, so restarts neither
lose nor double-count a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accrual.functions.dates import months_between_inclusive, overlap_days, period_days, usable_period
from accrual.functions.money import prorate, round_cents
from accrual.sources.schemas import INVOICES
from accrual.sources.tables import latest_commit, read_table, table_exists, write_table

LATE_AFTER_DAYS = 30
KEY = ["invoice_id", "loaded_at"]



def invoice_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The invoice feed in ``folder`` (files matching ``pattern``, subfolders included)."""
    reader = (spark.readStream.schema(INVOICES).option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _distinct_rows(stream: DataFrame, dedup_horizon: str | None) -> DataFrame:
    """Drop rows equal in (invoice_id, loaded_at) to one seen before.

    Without ``dedup_horizon`` every key seen is remembered (exact for any
    arrival order). With it, e.g. ``"7 days"``, keys older than the horizon
    behind the newest load time are forgotten and rows that old are dropped as
    late, which bounds the state when the feed arrives in load order.
    """
    if dedup_horizon:
        return stream.withWatermark("loaded_at", dedup_horizon).dropDuplicates(KEY)
    return stream.dropDuplicates(KEY)


def _start(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_invoices(stream: DataFrame, landing: str, checkpoint: str,
                    dedup_horizon: str | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Append distinct invoice rows, all nine columns unchanged, to ``landing``."""
    out = _distinct_rows(stream, dedup_horizon).select(*INVOICES.fieldNames())
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", landing).option("checkpointLocation", checkpoint))
    return _start(writer, trigger_once)


def late_rows(stream: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows loaded more than ``late_after_days`` after their issue date at 00:00."""
    issued = F.col("invoice_date").cast("timestamp_ntz")
    late = F.col("invoice_date").isNotNull() & (
        F.col("loaded_at") > F.date_add("invoice_date", late_after_days).cast("timestamp_ntz"))
    return stream.where(late).select(
        "invoice_id", "invoice_date", "loaded_at",
        F.timestamp_diff("DAY", issued, F.col("loaded_at")).cast("int").alias("lateness_days"))


def late_row_alerts(stream: DataFrame, alerts: str, checkpoint: str,
                    dedup_horizon: str | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Append one alert per distinct late (invoice_id, loaded_at) to ``alerts``."""
    out = _distinct_rows(late_rows(stream), dedup_horizon)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", alerts).option("checkpointLocation", checkpoint))
    return _start(writer, trigger_once)


def version_sets(stream: DataFrame) -> DataFrame:
    """Per ``invoice_id``, the set of versions seen so far, each with its arrival batch.

    A streaming aggregate in update mode: the state store keeps one small set per
    invoice_id (a handful of versions at most), and each micro-batch emits the
    sets of the invoice_ids it touched. ``current_timestamp()`` is the batch's
    own timestamp, recorded in the offset log, so a replayed batch sees the same
    value and produces the same sets. It only marks what this batch (``batch``)
    brought: the order of the timestamps plays no part, so the clock may step back.
    """
    version = F.struct("loaded_at", "arrived", "invoice_date", "billing_start_date",
                       "billing_end_date", "amount_usd")
    return (stream.select(*INVOICES.fieldNames())
            .withColumn("arrived", F.current_timestamp())
            .groupBy("invoice_id").agg(F.collect_set(version).alias("versions"))
            .withColumn("batch", F.current_timestamp()))


def changes_of(version_sets_batch: DataFrame) -> DataFrame:
    """Signed changes of the current version from one batch of updated version sets.

    Versions are ordered by ``loaded_at`` first. The current version before the
    batch is the latest among versions that arrived earlier; after the batch, the
    latest of all. When they differ, the earlier one is retracted (sign -1) and
    the new one added (+1); a re-sent copy or an older version changes nothing.
    """
    before = F.array_max(F.filter("versions", lambda v: v["arrived"] != F.col("batch")))
    after = F.array_max("versions")
    changed = before.isNull() | (before["loaded_at"] < after["loaded_at"])

    def signed(sign: int, v: F.Column) -> F.Column:
        return F.struct(F.lit(sign).alias("sign"), v["invoice_date"].alias("invoice_date"),
                        v["billing_start_date"].alias("billing_start_date"),
                        v["billing_end_date"].alias("billing_end_date"),
                        v["amount_usd"].alias("amount_usd"))
    pair = F.when(before.isNull(), F.array(signed(1, after))).otherwise(
        F.array(signed(-1, before), signed(1, after)))
    return (version_sets_batch.where(changed)
            .select("invoice_id", F.explode(pair).alias("c"))
            .select("invoice_id", "c.*"))


def _already_applied(spark: SparkSession, root: str, name: str, batch_id: int) -> bool:
    commit = latest_commit(spark, root, name)
    return commit is not None and commit["tag"] != "" and int(commit["tag"]) >= batch_id


MONTHLY_TABLE = "stream_mrr_by_month_exact"
DAILY_TABLE = "stream_daily_billings_exact"
#: One digit less than the most Spark holds, so that a sum of two keeps all its decimals.
ADDEND = "decimal(37,11)"


def _apply_monthly(changes: DataFrame, batch_id: int, root: str) -> None:
    spark = changes.sparkSession
    if _already_applied(spark, root, MONTHLY_TABLE, batch_id):
        return
    usable = changes.where(usable_period() & F.col("amount_usd").isNotNull())
    sliced = (usable.withColumn("month", F.explode(months_between_inclusive(
                  "billing_start_date", "billing_end_date")))
              .withColumn("mrr", prorate("amount_usd", overlap_days(
                  "billing_start_date", "billing_end_date", "month"),
                  period_days("billing_start_date", "billing_end_date")))
              # negate rather than multiply by the sign: a product would widen the
              # decimal type past 38 digits and cut the slice's scale
              .withColumn("mrr", F.when(F.col("sign") < 0, -F.col("mrr")).otherwise(F.col("mrr"))))
    delta = sliced.groupBy("month").agg(F.sum("mrr").alias("d_exact"),
                                        F.sum("sign").alias("d_slices"))
    if table_exists(spark, root, MONTHLY_TABLE):
        old = read_table(spark, root, MONTHLY_TABLE)
        merged = (old.join(delta, "month", "full_outer")
                  .select("month",
                          (F.coalesce("exact", F.lit(0)).cast(ADDEND) + F.coalesce("d_exact", F.lit(0)).cast(ADDEND))
                          .cast("decimal(38,11)").alias("exact"),
                          (F.coalesce("slices", F.lit(0)) + F.coalesce("d_slices", F.lit(0)))
                          .cast("long").alias("slices")))
    else:
        merged = delta.select("month", F.col("d_exact").cast("decimal(38,11)").alias("exact"),
                              F.col("d_slices").cast("long").alias("slices"))
    write_table(merged.where(F.col("slices") > 0).repartition(1), root, MONTHLY_TABLE,
                tag=str(batch_id))


def _apply_daily(changes: DataFrame, batch_id: int, root: str) -> None:
    spark = changes.sparkSession
    if _already_applied(spark, root, DAILY_TABLE, batch_id):
        return
    s = F.col("sign")
    delta = (changes.where(F.col("invoice_date").isNotNull()).groupBy("invoice_date").agg(
        F.sum(s).alias("d_docs"),
        F.coalesce(F.sum(F.when(s < 0, -F.col("amount_usd")).otherwise(F.col("amount_usd"))),
                   F.lit(0)).alias("d_billed"),
        F.sum(F.when(F.col("amount_usd") < 0, s).otherwise(0)).alias("d_credits")))
    if table_exists(spark, root, DAILY_TABLE):
        old = read_table(spark, root, DAILY_TABLE)
        merged = old.join(delta, "invoice_date", "full_outer").select(
            "invoice_date",
            (F.coalesce("documents", F.lit(0)) + F.coalesce("d_docs", F.lit(0))).cast("long")
            .alias("documents"),
            (F.coalesce("billed_usd", F.lit(0)) + F.coalesce("d_billed", F.lit(0)))
            .cast("decimal(38,2)").alias("billed_usd"),
            (F.coalesce("credit_notes", F.lit(0)) + F.coalesce("d_credits", F.lit(0))).cast("long")
            .alias("credit_notes"))
    else:
        merged = delta.select("invoice_date", F.col("d_docs").cast("long").alias("documents"),
                              F.col("d_billed").cast("decimal(38,2)").alias("billed_usd"),
                              F.col("d_credits").cast("long").alias("credit_notes"))
    write_table(merged.where(F.col("documents") > 0).repartition(1), root, DAILY_TABLE,
                tag=str(batch_id))


def maintain_monthly_mrr(stream: DataFrame, root: str, checkpoint: str,
                         trigger_once: bool = True) -> StreamingQuery:
    """Keep exact monthly MRR of current versions in table ``stream_mrr_by_month_exact``."""
    writer = (version_sets(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _apply_monthly(changes_of(df), batch_id, root)))
    return _start(writer, trigger_once)


def maintain_daily_billings(stream: DataFrame, root: str, checkpoint: str,
                            trigger_once: bool = True) -> StreamingQuery:
    """Keep per-issue-day totals of current versions in ``stream_daily_billings_exact``."""
    writer = (version_sets(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _apply_daily(changes_of(df), batch_id, root)))
    return _start(writer, trigger_once)


def monthly_mrr_table(spark: SparkSession, root: str) -> DataFrame:
    """The stream-maintained monthly MRR, rounded to cents."""
    return read_table(spark, root, MONTHLY_TABLE).select("month", round_cents("exact").alias("mrr_usd"))


def daily_billings_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DAILY_TABLE).select(
        "invoice_date", "documents", "billed_usd", "credit_notes")
