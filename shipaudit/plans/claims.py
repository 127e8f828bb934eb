"""Refund claims: billed rows that a carrier should pay back, each claimed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.plans.charges import repeated_lines
from shipaudit.plans.manifest import void_packages
from shipaudit.sources.tables import read_table
from shipaudit.sources.versioned import current_version, publish, read_current

CLAIM_KEY = ["carrier", "source_row"]


def refundable_rows(charges: DataFrame, express: DataFrame, manifest: DataFrame) -> DataFrame:
    """Billed rows to be refunded: repeated parcel lines, express airbills of void labels, and repeated airbills.

    An airbill on a void label is claimed for that reason alone.  Rows without a
    positive amount are no claims.
    """
    parcel = charges.join(repeated_lines(charges).select("line_id"), "line_id", "left_semi").select(
        F.lit("parcel").alias("carrier"),
        F.col("line_id").alias("source_row"),
        F.lit("repeated_line").alias("reason"),
        "invoice_number",
        "tracking_number",
        F.col("net_amount").alias("claim_amount"),
    )
    void = void_packages(manifest).select(F.col("tracking").alias("airbill")).distinct().withColumn("_void", F.lit(True))
    first = express.groupBy("airbill").agg(F.min("invoice_row").alias("_first"))
    reason = F.when(F.col("_void"), "voided_label").when(F.col("invoice_row") > F.col("_first"), "repeated_airbill")
    billed = express.join(void, "airbill", "left").join(first, "airbill", "left").select(
        F.lit("express").alias("carrier"),
        F.col("invoice_row").alias("source_row"),
        reason.alias("reason"),
        F.col("invoice_no").alias("invoice_number"),
        F.col("airbill").alias("tracking_number"),
        F.col("shipment_total").alias("claim_amount"),
    )
    return parcel.unionByName(billed.where("reason IS NOT NULL")).where("claim_amount > 0")


def register_claims(claims: DataFrame, register: str) -> int:
    """Add claims to the register under ``register`` unless their row was claimed before; returns how many are new.

    Claims made earlier stay as they were.  The register is replaced by a new
    version, so a run that dies leaves the old one in place.
    """
    spark = claims.sparkSession
    known = read_current(spark, register)
    new = claims if known is None else claims.join(known, CLAIM_KEY, "left_anti")
    version = (current_version(spark, register) or 0) + 1
    publish(new if known is None else known.unionByName(new), register, version)
    return read_current(spark, register).count() - (0 if known is None else known.count())


def refund_claims(spark: SparkSession, root: str) -> DataFrame:
    """The claims that follow from the feeds under ``root``."""
    names = ("charge_lines", "express_invoice", "packed_manifest")
    return refundable_rows(*[read_table(spark, root, name) for name in names])
