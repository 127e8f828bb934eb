"""Reports around the reconciliation: its inputs, intermediate keys and outcomes.

These answer the questions an analyst asks of a reconciliation run: which
packages and references feed it, how references were split and repaired,
which orders were billed differently from what was recorded, and the totals
per run and per carrier account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.functions import MONEY, reference_as_text, round_money
from shipaudit.plans.reconcile import (
    first_rows,
    kept_line_filter,
    kept_lines,
    order_billed_totals,
    order_outcomes,
    package_totals,
    repair_shipment_references,
    suffix_references,
)
from shipaudit.sources.tables import read_table


def _charges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "charge_lines")


def _shipments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shipment_records")


def package_totals_report(spark: SparkSession, root: str) -> DataFrame:
    """Total billed and line count per package (tracking number)."""
    return package_totals(_charges(spark, root))


def reference_counts(charges: DataFrame) -> DataFrame:
    """Kept lines and distinct packages per order reference, before suffixing."""
    kept = charges.where(kept_line_filter()).select(
        reference_as_text("shipment_reference_number_1").alias("ref"), "tracking_number"
    )
    return kept.groupBy("ref").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("tracking_number").alias("package_count"),
    )


def reference_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return reference_counts(_charges(spark, root))


def repeated_references(charges: DataFrame) -> DataFrame:
    """References on more than one kept line, before (``before``) and after (``after``) suffixing."""
    suffixed = suffix_references(kept_lines(charges))
    before = (
        suffixed.groupBy("ref")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .where("line_count > 1")
        .select(F.lit("before").alias("stage"), "ref", "line_count")
    )
    after = (
        suffixed.groupBy("final_ref")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .where("line_count > 1")
        .select(F.lit("after").alias("stage"), F.col("final_ref").alias("ref"), "line_count")
    )
    return before.unionByName(after)


def repeated_references_report(spark: SparkSession, root: str) -> DataFrame:
    return repeated_references(_charges(spark, root))


def suffix_references_report(spark: SparkSession, root: str) -> DataFrame:
    """Each kept line with its reference and the per-line reference the reconciliation uses."""
    suffixed = suffix_references(kept_lines(_charges(spark, root)))
    return suffixed.select("line_id", "tracking_number", "ref", "final_ref")


def repair_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment row with the final invoice reference it is matched under."""
    suffixed = suffix_references(kept_lines(_charges(spark, root)))
    ships = _shipments(spark, root).select(
        "shipment_id", "exported_at", "tracking_number", "order_number", "carrier_fee"
    )
    return repair_shipment_references(suffixed, ships).select(
        "shipment_id",
        "exported_at",
        "tracking_number",
        "order_number",
        "carrier_fee",
        "final_ref",
        "repaired",
    )


def order_billed_totals_report(spark: SparkSession, root: str) -> DataFrame:
    """Billed total per final reference, counting packages per line and once."""
    return order_billed_totals(suffix_references(kept_lines(_charges(spark, root))))


def packages_dropped(charges: DataFrame) -> DataFrame:
    """Packages whose every line has entered weight exactly 0, so the reconciliation drops them."""
    return (
        charges.where(F.col("tracking_number").isNotNull())
        .groupBy("tracking_number")
        .agg(
            F.bool_and(F.coalesce(F.col("entered_weight") == 0, F.lit(False))).alias("_all_zero"),
            F.min_by(
                F.struct("account_number", "shipment_reference_number_1"), "line_id"
            ).alias("_first"),
            F.count(F.lit(1)).alias("line_count"),
            round_money(F.sum("net_amount")).alias("billed_total"),
        )
        .where("_all_zero")
        .select(
            "tracking_number",
            F.col("_first.account_number").alias("account_number"),
            F.col("_first.shipment_reference_number_1").alias("shipment_reference_number_1"),
            "line_count",
            "billed_total",
        )
    )


def packages_dropped_from_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return packages_dropped(_charges(spark, root))


def billing_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose billed total differs from the recorded fee, or that have no recorded fee."""
    outcomes = order_outcomes(_charges(spark, root), _shipments(spark, root))
    return outcomes.where(F.col("fee_match") == "No").select(
        "final_ref",
        "account_number",
        "tracking_number",
        "billed_fee",
        "recorded_fee",
        "difference",
        F.col("recorded_fee").isNull().alias("no_record"),
    )


def summarize_orders(orders: DataFrame) -> DataFrame:
    """One-row outcome of a run from the first report rows of its orders."""
    recorded = F.col("recorded_fee").isNotNull()
    return orders.agg(
        F.coalesce(F.sum("report_rows"), F.lit(0)).alias("report_rows"),
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("fee_match") == "Yes", 1)).alias("matched"),
        F.count(F.when((F.col("fee_match") == "No") & recorded, 1)).alias("mismatched"),
        F.count(F.when(~recorded, 1)).alias("unrecorded"),
        F.coalesce(F.sum("billed_fee"), F.lit(0)).cast(MONEY).alias("billed_total"),
        F.coalesce(F.sum("recorded_fee"), F.lit(0)).cast(MONEY).alias("recorded_total"),
        F.coalesce(F.sum(F.col("recorded_fee") - F.col("billed_fee")), F.lit(0)).cast(MONEY).alias("net_difference"),
    )


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders matched, mismatched and unrecorded in one run, with money totals."""
    return summarize_orders(first_rows(_charges(spark, root), _shipments(spark, root)))


def overbilling_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier account: orders over- and underbilled, unrecorded, and the amounts."""
    outcomes = order_outcomes(_charges(spark, root), _shipments(spark, root))
    d = F.col("difference")
    return outcomes.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(d < 0, 1)).alias("overbilled_orders"),
        F.count(F.when(d > 0, 1)).alias("underbilled_orders"),
        F.count(F.when(F.col("recorded_fee").isNull(), 1)).alias("unrecorded_orders"),
        F.coalesce(-F.sum(F.when(d < 0, d)), F.lit(0)).cast(MONEY).alias("overbilled_amount"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast(MONEY).alias("underbilled_amount"),
    )


def disputes_by_invoice(charges: DataFrame, shipments: DataFrame) -> DataFrame:
    """Reconciliation outcome per carrier invoice, to file one dispute per invoice.

    An order belongs to the invoice of its first report row.  Per
    (account_number, invoice_number): orders, mismatched orders with a
    record, orders without a record, the billed total of its orders, and the
    money over- and underbilled (both positive).
    """
    firsts = first_rows(charges, shipments)
    invoices = charges.where(kept_line_filter()).select("line_id", "account_number", "invoice_number")
    d = F.col("difference")
    recorded = F.col("recorded_fee").isNotNull()
    return (
        firsts.join(invoices, "line_id")
        .groupBy("account_number", "invoice_number")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when((F.col("fee_match") == "No") & recorded, 1)).alias("mismatched_orders"),
            F.count(F.when(~recorded, 1)).alias("unrecorded_orders"),
            F.coalesce(F.sum("billed_fee"), F.lit(0)).cast(MONEY).alias("billed_total"),
            F.coalesce(-F.sum(F.when(d < 0, d)), F.lit(0)).cast(MONEY).alias("overbilled_amount"),
            F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast(MONEY).alias("underbilled_amount"),
        )
    )


def invoice_disputes(spark: SparkSession, root: str) -> DataFrame:
    return disputes_by_invoice(_charges(spark, root), _shipments(spark, root))
