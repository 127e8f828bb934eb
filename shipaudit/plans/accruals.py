"""Month-end accruals: shipping costs that are owed but not invoiced yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipaudit.functions import MONEY
from shipaudit.sources.tables import read_table

PACKAGE = ["carrier_code", "tracking_number"]


def accrued_packages(shipments: DataFrame, charges: DataFrame, express: DataFrame) -> DataFrame:
    """Packages that were not invoiced in the month they shipped in.

    Columns: ``carrier_code, tracking_number, ship_month, fee, release_month,
    billed``.  The fee is that of the newest shipment export.  Packages without
    any ship date can't be dated and are left out.
    """
    fee = F.coalesce("carrier_fee", F.lit(0).cast(MONEY))
    shipped = (
        shipments.where(F.col("carrier_code").isin("ups", "fedex") & F.col("tracking_number").isNotNull())
        .groupBy(*PACKAGE)
        .agg(F.min("ship_date").alias("_shipped"), F.max(F.struct("exported_at", fee.alias("fee"))).alias("_last"))
        .select(*PACKAGE, F.trunc("_shipped", "month").alias("ship_month"), F.col("_last.fee").alias("fee"))
    )
    bills = charges.select(F.lit("ups").alias("carrier_code"), "tracking_number", "invoice_date", "net_amount").union(
        express.select(F.lit("fedex"), "airbill", "invoice_date", "shipment_total")
    )
    billed = (
        bills.where(F.col("tracking_number").isNotNull())
        .groupBy(*PACKAGE)
        .agg(
            F.trunc(F.min("invoice_date"), "month").alias("release_month"),
            F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY).alias("billed"),
        )
    )
    late = F.col("release_month").isNull() | (F.col("release_month") > F.col("ship_month"))
    return shipped.join(billed, PACKAGE, "left").where(F.col("ship_month").isNotNull() & late)


def monthly_accruals(packages: DataFrame) -> DataFrame:
    """What each month accrues and releases per carrier, and the balance carried forward.

    Only months in which packages are accrued or released have a row.
    """
    none = F.lit(0).cast(MONEY)
    moves = packages.select(
        "carrier_code",
        F.explode(
            F.array(
                F.struct(F.col("ship_month").alias("month"), F.col("fee").alias("accrued"), none.alias("released"),
                         none.alias("billed"), F.lit(1).alias("opened")),
                F.struct(F.col("release_month").alias("month"), none.alias("accrued"), F.col("fee").alias("released"),
                         F.col("billed").alias("billed"), F.lit(-1).alias("opened")),
            )
        ).alias("move"),
    ).select("carrier_code", "move.*")
    months = (
        moves.where(F.col("month").isNotNull())
        .groupBy("carrier_code", "month")
        .agg(*[F.sum(c).alias(c) for c in ("accrued", "released", "billed", "opened")])
    )
    so_far = Window.partitionBy("carrier_code").orderBy("month")  # one row for each month
    return months.select(
        "carrier_code",
        "month",
        F.col("accrued").cast(MONEY).alias("accrued_amount"),
        F.col("released").cast(MONEY).alias("released_amount"),
        F.col("billed").cast(MONEY).alias("billed_amount"),
        F.sum(F.col("accrued") - F.col("released")).over(so_far).cast(MONEY).alias("closing_amount"),
        F.sum("opened").over(so_far).alias("open_packages"),
    )


def shipping_accruals(spark: SparkSession, root: str) -> DataFrame:
    """The accruals of the parcel and express carriers, by month."""
    names = ("shipment_records", "charge_lines", "express_invoice")
    return monthly_accruals(accrued_packages(*[read_table(spark, root, name) for name in names]))
