"""Streaming totals over arriving carrier invoice files.

Charge lines arrive file by file, ordered by receipt.  Totals per package
and per (account, transaction date) are kept by Structured Streaming
aggregations in update mode: Spark keeps the running totals in its state
store and, after each micro-batch, emits only the keys that changed.  Each
micro-batch of changed keys is written under its batch id (replayed batches
overwrite themselves), so the totals table is current, exact, and survives
restarts: progress and state live in the checkpoint.

No watermark is set on purpose: a charge billed months after its
transaction still counts.  State grows with the number of keys, so large
deployments should use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipaudit.functions import MONEY
from shipaudit.streaming.common import latest_per_key, write_batch

# Lines received more than this long after the start of their transaction day are late.
LATE_AFTER = "INTERVAL 14 DAYS"


def package_totals_updates(lines: DataFrame) -> DataFrame:
    """Running billed total, line count and last receipt per package."""
    return (
        lines.where(F.col("tracking_number").isNotNull())
        .groupBy("tracking_number")
        .agg(
            F.sum("net_amount").cast(MONEY).alias("billed_total"),
            F.count(F.lit(1)).alias("line_count"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def daily_charge_updates(lines: DataFrame) -> DataFrame:
    """Running line count, net total and late lines per account and transaction date."""
    day_start = F.col("transaction_date").cast("timestamp_ntz")
    late = F.col("received_at").cast("timestamp_ntz") > day_start + F.expr(LATE_AFTER)
    return lines.groupBy("account_number", "transaction_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("net_amount").cast(MONEY).alias("net_total"),
        F.count(F.when(late, 1)).alias("late_lines"),
    )


def _start_upserts(updates: DataFrame, output: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, output, batch_id))
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


def start_package_totals(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keep per-package totals in ``output`` current as charge files arrive."""
    return _start_upserts(package_totals_updates(lines), output, checkpoint, "package_totals")


def start_daily_charges(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keep daily charges per account in ``output`` current as charge files arrive."""
    return _start_upserts(daily_charge_updates(lines), output, checkpoint, "daily_charges")


def read_package_totals(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(spark, output, ["tracking_number"])


def read_daily_charges(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(spark, output, ["account_number", "transaction_date"])
