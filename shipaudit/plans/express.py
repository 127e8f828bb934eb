"""Express carrier invoices: order totals against recorded fees, and repeated airbills.

An express order can span several airbills.  The order-totals report puts
the order's billed total and the fee the shipping system recorded for it
beside the invoice, on the order's first row only, so the two can be read
side by side without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.functions import MONEY, decimal_sum
from shipaudit.plans.reconcile import SHIPMENT_ORDER
from shipaudit.sources.tables import read_table


def order_totals(invoice: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each invoice row with its order's billed total and recorded fee on the order's first row.

    ``combined_total`` sums ``shipment_total`` over the order's rows;
    ``recorded_total`` is the fee of the order's first shipment record by
    (shipment_id, exported_at).  Rows other than the order's lowest
    ``invoice_row``, and rows without a reference, get nulls.
    """
    orders = (
        invoice.where(F.col("shipper_reference").isNotNull())
        .groupBy("shipper_reference")
        .agg(
            decimal_sum("shipment_total").alias("_combined"),
            F.min("invoice_row").alias("_first_row"),
        )
    )
    fees = (
        shipments.where(F.col("order_number").isNotNull())
        .groupBy(F.col("order_number").alias("shipper_reference"))
        .agg(F.min_by("carrier_fee", F.struct(*SHIPMENT_ORDER)).alias("_fee"))
    )
    # Totals are matched by row, so neither a bulk order nor rows without a reference meet in one task.
    totals = orders.join(fees, "shipper_reference", "left").withColumnRenamed("_first_row", "invoice_row")
    joined = invoice.join(totals, ["invoice_row", "shipper_reference"], "left")
    return joined.select(
        "invoice_row",
        "invoice_no",
        "airbill",
        "shipper_reference",
        "shipment_total",
        F.col("_combined").cast(MONEY).alias("combined_total"),
        F.col("_fee").cast(MONEY).alias("recorded_total"),
    )


def drop_blank_first_column(df: DataFrame) -> DataFrame:
    """Drop rows whose first column is missing or blank text."""
    first = F.col(df.columns[0])
    blank = first.isNull() | (F.regexp_replace(first.cast("string"), r"^\s+|\s+$", "") == "")
    return df.where(~blank)


def order_totals_report(spark: SparkSession, root: str) -> DataFrame:
    return order_totals(read_table(spark, root, "express_invoice"), read_table(spark, root, "shipment_records"))


def fee_mismatches(invoice: DataFrame, shipments: DataFrame) -> DataFrame:
    """Express orders whose billed total differs from the recorded fee, or that have no record."""
    totals = order_totals(invoice, shipments).where(F.col("combined_total").isNotNull())
    counts = (
        invoice.where(F.col("shipper_reference").isNotNull())
        .groupBy("shipper_reference")
        .agg(F.count(F.lit(1)).alias("airbill_count"))
    )
    differs = F.col("recorded_total").isNull() | (F.col("recorded_total") != F.col("combined_total"))
    return (
        totals.where(differs)
        .join(counts, "shipper_reference")
        .select(
            "shipper_reference",
            "combined_total",
            "recorded_total",
            (F.col("recorded_total") - F.col("combined_total")).cast(MONEY).alias("difference"),
            "airbill_count",
        )
    )


def express_fee_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return fee_mismatches(read_table(spark, root, "express_invoice"), read_table(spark, root, "shipment_records"))


def repeated_airbills(invoice: DataFrame) -> DataFrame:
    """Airbills billed on two or more invoice rows, with the money billed beyond the first."""
    per_airbill = (
        invoice.where(F.col("airbill").isNotNull())
        .groupBy("airbill")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("invoice_no").alias("invoice_count"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
            decimal_sum("shipment_total").alias("billed_total"),
            F.min_by("shipment_total", "invoice_row").alias("_first_total"),
        )
        .where("row_count >= 2")
    )
    return per_airbill.withColumn(
        "overcharge", (F.col("billed_total") - F.col("_first_total")).cast(MONEY)
    ).drop("_first_total")


def duplicate_airbills(spark: SparkSession, root: str) -> DataFrame:
    return repeated_airbills(read_table(spark, root, "express_invoice"))
