"""One cost ledger of all carriers, which audits read by carrier and month.

Every row of a carrier's invoice or report becomes one ledger row.  A carrier's
feed is loaded as a whole: each load is a folder of its own, divided by month,
and counts once it is recorded.  So a load replaces all that the carrier had
before, months that are gone from the feed included, and readers see either
the old rows or the new ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.functions import MONEY
from shipaudit.plans.manifest import order_margins
from shipaudit.session import ensure_checkpoint_dir
from shipaudit.sources.tables import read_table
from shipaudit.sources.versioned import read_if_exists

# Per carrier: its feed, and the feed's columns for row, order, tracking number, date and amount.
CARRIERS = {
    "parcel": ("charge_lines", "line_id", "shipment_reference_number_1", "tracking_number", "transaction_date", "net_amount"),
    "consolidator": ("fulfillment_invoice", "invoice_row", "order_id", "tracking_number", "ship_date", "billed_amount"),
    "postal": ("postal_report", "report_row", "custom_message1", "tracking_number", "ship_date", "postage_amount"),
    "freight": ("freight_report", "report_row", "billing_ref2", "pro_number", "ship_date", "charge_amount"),
    "express": ("express_invoice", "invoice_row", "shipper_reference", "airbill", "shipment_date", "shipment_total"),
}
LOAD_SCHEMA = (
    "source_row long, order_reference string, tracking_number string, charge_date date, amount decimal(18,2), charge_month date"
)
LEDGER_COLUMNS = ["carrier", "source_row", "order_reference", "tracking_number", "charge_date", "charge_month", "amount"]


def ledger_rows(feed: DataFrame, carrier: str) -> DataFrame:
    """A carrier's feed in the ledger's columns; freight amounts include accessorials."""
    _, row, order, tracking, date, amount = CARRIERS[carrier]
    billed = F.col(amount)
    if carrier == "freight" and "accessorial_amount" in feed.columns:
        billed += F.coalesce("accessorial_amount", F.lit(0))
    return feed.select(
        F.lit(carrier).alias("carrier"),
        F.col(row).cast("long").alias("source_row"),
        F.col(order).cast("string").alias("order_reference"),
        F.col(tracking).cast("string").alias("tracking_number"),
        F.col(date).cast("date").alias("charge_date"),
        F.trunc(date, "month").alias("charge_month"),
        billed.cast(MONEY).alias("amount"),
    )


def load_carrier(feed: DataFrame, carrier: str, ledger: str) -> None:
    """Replace the carrier's rows in the ledger under ``ledger`` with those of its feed."""
    spark = feed.sparkSession
    load = f"carrier={carrier}/load={uuid.uuid4().hex}"
    # Tasks follow the size of each month, so a busy month is written by several.
    rows = ledger_rows(feed, carrier).drop("carrier").hint("rebalance", "charge_month")
    rows.write.partitionBy("charge_month").parquet(f"{ledger.rstrip('/')}/{load}")
    loads = read_if_exists(spark, _loads(ledger))
    last = None if loads is None else loads.where(F.col("carrier") == carrier).agg(F.max("number")).first()[0]
    record = spark.range(1, numPartitions=1).select(
        F.lit(carrier).alias("carrier"), F.lit((last or 0) + 1).alias("number"), F.lit(load).alias("folder")
    )
    record.write.mode("append").parquet(_loads(ledger))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The newest load of every carrier; filters on carrier and month reach only their folders."""
    loads = read_if_exists(spark, _loads(ledger))
    newest = [] if loads is None else loads.groupBy("carrier").agg(F.max_by("folder", "number").alias("folder")).collect()
    rows = spark.createDataFrame([], f"carrier string, {LOAD_SCHEMA}").select(*LEDGER_COLUMNS)
    for load in sorted(newest):  # at most one for each carrier
        table = spark.read.schema(LOAD_SCHEMA).parquet(f"{ledger.rstrip('/')}/{load.folder}")
        rows = rows.unionByName(table.withColumn("carrier", F.lit(load.carrier)))
    return rows


def _loads(ledger: str) -> str:
    return f"{ledger.rstrip('/')}/_loads"


def carrier_cost_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of the five carriers' feeds under ``root``, written to the checkpoint folder."""
    ledger = f"{ensure_checkpoint_dir(spark).rstrip('/')}/ledger-{uuid.uuid4().hex}"
    for carrier, (feed, *_) in CARRIERS.items():
        load_carrier(read_table(spark, root, feed), carrier, ledger)
    return read_ledger(spark, ledger)


def order_costs(margins: DataFrame, bills: DataFrame) -> DataFrame:
    """Per order, what carriers billed against what the manifest charges the client.

    ``margins`` has a row per manifest order, ``bills`` are ledger rows.  Both
    are added up in one aggregation rather than joined, so several manifest rows
    or labels of an order never multiply amounts.  Rows without an order id form
    one group.
    """
    charged = margins.select(F.col("market_order_id").alias("order_id"), F.lit(1).alias("_charged"), "markup_total", "negotiated_total")
    billed = bills.select(F.col("order_reference").alias("order_id"), F.lit(1).alias("_billed"), "amount")
    totals = charged.unionByName(billed, allowMissingColumns=True).groupBy("order_id").agg(
        F.count("_charged").alias("manifest_rows"),
        F.count("_billed").alias("billed_rows"),
        F.sum("markup_total").cast(MONEY).alias("markup_total"),
        F.sum("negotiated_total").cast(MONEY).alias("negotiated_total"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("billed_total"),
    )
    known = lambda difference: F.when(F.col("billed_rows") > 0, difference.cast(MONEY))
    return totals.withColumns(
        {
            "margin": known(F.col("markup_total") - F.col("billed_total")),
            "cost_overrun": known(F.col("billed_total") - F.col("negotiated_total")),
        }
    )


def client_order_margin(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse orders: postal, freight and express bills against the client's markup."""
    bills = [ledger_rows(read_table(spark, root, CARRIERS[c][0]), c) for c in ("postal", "freight", "express")]
    margins = order_margins(read_table(spark, root, "packed_manifest"))
    return order_costs(margins, bills[0].unionByName(bills[1]).unionByName(bills[2]))
