"""Monthly reconciliation runs over one charge feed.

Each month of transactions is reconciled once, when its run closes on the 16th
of the following month.  A line that arrives later than that is carried into
the first run still open, so every line is reconciled exactly once and a closed
run never changes.

All runs are computed together: the keys of the reconciliation, the package
and the reference, are paired with the run, and each run's lines meet the whole
shipment export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.operators import bounded_broadcast, with_position
from shipaudit.plans.reconcile import (
    SHIPMENT_ORDER,
    kept_line_filter,
    kept_lines,
    match_orders,
    suffix_references,
    with_fee_columns,
)
from shipaudit.session import materialize
from shipaudit.sources.tables import read_table
from shipaudit.sources.versioned import read_if_exists

#: Days after the end of a month for which its run stays open.
GRACE_DAYS = 15

RUN_COLUMNS = [
    "run_month",
    "report_row",
    "carried",
    "account_number",
    "transaction_date",
    "invoice_number",
    "tracking_number",
    "shipment_reference_number_1",
    "billed_fee",
    "recorded_fee",
    "recorded_text",
    "fee_match",
    "difference",
]


def run_month(transaction_date: str = "transaction_date", received_at: str = "received_at") -> Column:
    """The first day of the month whose run takes a line: its own month, or the first still open on receipt."""
    still_open = F.trunc(F.date_sub(F.to_date(received_at), GRACE_DAYS), "month")
    return F.greatest(F.trunc(transaction_date, "month"), still_open)


def _shipments_by_run(suffixed: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipment rows with the ``final_ref`` that they have in each run where they meet a line.

    In a run that bills the shipment's package, that is the reference of the
    package's last line; in any other run, the shipment's own order number.
    """
    last = suffixed.groupBy("tracking_number").agg(F.max_by("final_ref", "line_pos").alias("final_ref"))
    last = materialize(last.select(F.col("tracking_number.number").alias("number"), "final_ref"))
    ships = shipments.select(*SHIPMENT_ORDER)
    repaired = ships.join(last, ships["tracking_number"] == last["number"]).drop("number")
    orders = suffixed.select("final_ref").distinct()
    own = ships.join(orders, ships["order_number"] == orders["final_ref.text"])
    billed = last.select("number", F.col("final_ref.run_month").alias("month"))
    elsewhere = (F.col("tracking_number") == billed["number"]) & (F.col("final_ref.run_month") == billed["month"])
    return repaired.unionByName(own.join(billed, elsewhere, "left_anti"))


def reconcile_runs(charges: DataFrame, shipments: DataFrame) -> DataFrame:
    """The reconciliation of every monthly run: totals, suffixes and row numbers are made anew in each.

    ``carried`` marks rows whose line missed the run of its own month.
    """
    charges = charges.withColumn("run_month", run_month())
    package = F.struct("run_month", F.col("tracking_number").alias("number"))
    scoped = charges.where(F.col("tracking_number").isNotNull()).withColumn("tracking_number", package)
    kept = kept_lines(scoped)
    order = lambda text: F.struct(F.col("tracking_number.run_month").alias("run_month"), F.col(text).alias("text"))
    suffixed = suffix_references(kept.withColumn("ref", order("ref")), text="ref.text")
    suffixed = suffixed.withColumn("final_ref", order("final_ref"))
    rows = match_orders(suffixed, _shipments_by_run(suffixed, shipments))
    numbered = with_position(rows, ["final_ref.run_month", "line_pos", "ship_key", "copy"], "_position")
    numbered = with_fee_columns(numbered).withColumn("run_month", F.col("final_ref.run_month"))
    first = numbered.groupBy("run_month").agg(F.min("_position").alias("_first"))  # a row for each run
    details = charges.where(kept_line_filter()).select("line_id", "account_number", "transaction_date", "invoice_number")
    report = numbered.join(bounded_broadcast(first), "run_month").join(details, "line_id")
    made = {
        "report_row": F.col("_position") - F.col("_first") + 1,
        "carried": F.trunc("transaction_date", "month") < F.col("run_month"),
        "tracking_number": F.col("tracking_number.number"),
        "shipment_reference_number_1": F.col("final_ref.text"),
    }
    return report.select(*[made.get(c, F.col(c)).alias(c) for c in RUN_COLUMNS])


def publish_closed_runs(charges: DataFrame, shipments: DataFrame, table: str, today: str) -> list[str]:
    """Append the runs that closed by ``today`` (a date) to ``table``, and return their months.

    Runs that the table already has stay as they were published, whatever the
    feeds say now.
    """
    spark = charges.sparkSession
    closed = F.trunc(F.date_sub(F.lit(today).cast("date"), GRACE_DAYS), "month")
    due = charges.select(run_month().alias("run_month")).distinct().where(F.col("run_month") < closed)
    known = read_if_exists(spark, table)
    if known is not None:
        due = due.join(known.select("run_month").distinct(), "run_month", "left_anti")
    months = sorted(r["run_month"] for r in due.collect())
    if months:
        lines = charges.where(run_month().isin(months))
        # A run is a folder that appears as a whole, or is written anew by the next attempt.
        report = reconcile_runs(lines, shipments).repartition("run_month")
        report.write.option("partitionOverwriteMode", "dynamic").partitionBy("run_month").mode("overwrite").parquet(table)
    return [month.isoformat() for month in months]


def reconcile_window_by_transaction_date(spark: SparkSession, root: str) -> DataFrame:
    """The reports of all monthly runs over the feeds under ``root``."""
    return reconcile_runs(read_table(spark, root, "charge_lines"), read_table(spark, root, "shipment_records"))
