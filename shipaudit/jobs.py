"""File-level audit jobs: read delivered feeds, run a job, write the report.

Each function is what a scheduled run calls: feeds are read as text (CSV or
workbooks), headers conformed, required columns checked and measures cast
(:mod:`shipaudit.schemas`); the job runs lazily on Spark; the report is
written as a headed CSV folder in report order.  Row positions in the
delivered files stand in for id columns a feed does not carry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.operators import bounded_broadcast, with_position
from shipaudit.plans.charges import line_issues, upsert_shipments
from shipaudit.plans.enrich import enrich_express, enrich_freight, enrich_postal, freight_row_audit
from shipaudit.plans.express import drop_blank_first_column, order_totals
from shipaudit.plans.manifest import merge_master, normalize
from shipaudit.plans.reconcile import reconcile
from shipaudit.plans.rerate import quarantine_orders, rerate
from shipaudit.schemas import FEEDS, column_name, conform_files, positional_invoice, report_headers, typed_feed
from shipaudit.session import materialize
from shipaudit.sources import LATIN1, UTF8, MissingColumnsError, read_feed, write_report, write_run
from shipaudit.sources.cells import ORIGIN, feed_cells, headings
from shipaudit.sources.sinks import run_stamp
from shipaudit.sources.versioned import VERSION, current_version, publish, read_current, read_if_exists


def read_typed(spark: SparkSession, path: str, feed: str, position: str | None = None, encoding: str = UTF8) -> DataFrame:
    """Read a CSV or workbook folder as a typed feed.

    When the feed has no ``position`` column, one is added from file order.
    """
    return with_file_position(typed_feed(read_feed(spark, path, encoding=encoding), feed), position)


def with_file_position(df: DataFrame, position: str | None) -> DataFrame:
    """Add ``position`` from (file, sheet row) order unless the feed already has it.

    The columns that tell where a row came from have then served their purpose and go.
    """
    origin = [c for c in ("source_file", "source_row") if c in df.columns]
    if position and position not in df.columns:
        df = with_position(df, origin, position)
    return df.drop(*origin)


def read_carrier_invoice(spark: SparkSession, path: str) -> DataFrame:
    """Charge lines of all carrier invoice files in a folder.

    A file whose headings name the columns that the reconciliation needs is read
    by heading, any other by position.  A file that is too narrow for that stops
    the job, since its charges would be missing.
    """
    cells = feed_cells(spark, path)
    required, types = FEEDS["charge_lines"]
    known = F.size(F.array_except(F.array(*map(F.lit, required)), "headings")) == 0
    files = materialize(headings(cells, column_name).select("source_file", known.alias("known")))
    some = lambda flag: cells.join(bounded_broadcast(files.where(flag).select("source_file")), "source_file", "left_semi")
    lines, narrow = positional_invoice(some("NOT known"))
    if refused := [f"{r.source_file} ({r.columns} columns)" for r in narrow.limit(20).collect()]:
        raise MissingColumnsError(f"neither headings nor positions of a carrier invoice: {', '.join(refused)}")
    if not files.where("known").isEmpty():
        lines = conform_files(some("known"), types)[0].unionByName(lines, allowMissingColumns=True)
    numbered = with_position(lines, ORIGIN, "_line")
    line = F.coalesce("line_id", "_line") if "line_id" in lines.columns else F.col("_line")
    return numbered.withColumn("line_id", line).drop("_line", *ORIGIN)


def reconcile_files(
    spark: SparkSession,
    charges_path: str,
    shipments_path: str,
    out_root: str,
    stamp: str | None = None,
    count_package_once: bool = False,
) -> str:
    """Reconcile a carrier invoice against a shipment export; keep the report as a stamped run.

    The report has the headers of the carrier invoice, and those of the compared fees.
    """
    charges = read_carrier_invoice(spark, charges_path)
    shipments = read_typed(spark, shipments_path, "shipment_records", position="shipment_id")
    if "exported_at" not in shipments.columns:
        shipments = shipments.withColumn("exported_at", F.lit(None).cast("timestamp_ntz"))
    report = reconcile(charges, shipments, count_package_once=count_package_once)
    stamp = stamp or run_stamp(dt.datetime.now())
    return write_run(report, out_root, stamp, order_by=["report_row"], headers=report_headers(report.columns))


def rerate_files(spark: SparkSession, orders_path: str, invoice_path: str, card_path: str, out: str) -> None:
    """Re-rate a consolidator invoice from its order export and the rate card."""
    orders = read_typed(spark, orders_path, "parcel_orders", position="order_row")
    invoice = read_typed(spark, invoice_path, "fulfillment_invoice", position="invoice_row")
    card = read_typed(spark, card_path, "rate_card", position="card_row")
    write_report(rerate(invoice, orders, card), out, order_by=["invoice_row", "order_row"])


def quarantine_order_files(spark: SparkSession, orders_path: str, card_path: str, quarantine: str, clean: str) -> None:
    """Write orders that cannot be priced, with reasons, and the remaining orders for re-rating."""
    orders = read_typed(spark, orders_path, "parcel_orders", position="order_row")
    card = read_typed(spark, card_path, "rate_card", position="card_row")
    issues, ok = quarantine_orders(orders, card)
    write_report(issues, quarantine, order_by=["order_row", "reason"])
    write_report(ok, clean, order_by=["order_row"])


def normalize_manifest_files(spark: SparkSession, packed_path: str, out: str, master_root: str) -> int:
    """Normalise a packed manifest export, write it as CSV and merge it into the manifest master.

    The merged master is published as a new version; the previous version
    stays readable until this one commits.  Returns the new version.
    """
    packed = typed_feed(read_feed(spark, packed_path), "packed_manifest")
    if "manifest_row" not in packed.columns:
        # Exports without row numbers follow each other: a newer one counts on from the master's last row.
        master = read_current(spark, master_root)
        last = master.agg(F.max("manifest_row")).first()[0] if master is not None else None
        packed = with_file_position(packed, "manifest_row")
        packed = packed.withColumn("manifest_row", F.col("manifest_row") + (last or 0))
    normalized = normalize(packed)
    write_report(normalized, out, order_by=["manifest_row"])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(packed_path)
    identity = F.sort_array(F.collect_list(F.concat_ws(" ", "path", "modificationTime", "length")))
    name = files.agg(F.sha2(F.array_join(identity, "\n"), 256)).first()[0]
    return merge_into_master(spark, normalized, master_root, name)


def merge_into_master(spark: SparkSession, normalized: DataFrame, master_root: str, export: str) -> int:
    """Publish the master with an export merged in, and return its version.

    ``export`` identifies the delivery; one that was merged before changes no
    row.  The record of a merge is written before the master it belongs to and
    counts only once that version exists, so a run that dies in between is
    simply repeated.
    """
    records = f"{master_root.rstrip('/')}/_merged_exports"  # readers of the master skip names with an underscore
    current = current_version(spark, master_root) or 0
    known = read_if_exists(spark, records)
    merged = known is not None and not known.where((F.col("export") == export) & (F.col(VERSION) <= current)).isEmpty()
    master = read_current(spark, master_root)
    publish(spark.createDataFrame([(export,)], "export string"), records, current + 1)
    publish(master if merged else merge_master(master, normalized), master_root, current + 1)
    return current + 1


def read_master_table(spark: SparkSession, master_root: str) -> DataFrame:
    """The manifest master, merged by export or appended to by a stream: the newest row of each order."""
    master = read_if_exists(spark, master_root)
    if master is None:
        raise FileNotFoundError(f"no manifest master under {master_root}")
    return read_current(spark, master_root) if VERSION in master.columns else merge_master(None, master)


def enrich_postal_files(spark: SparkSession, report_path: str, master_root: str, out: str) -> None:
    """Add manifest costs and carton bands to a postal report read as Latin-1."""
    report = read_typed(spark, report_path, "postal_report", position="report_row", encoding=LATIN1)
    write_report(enrich_postal(report, read_master_table(spark, master_root)), out, order_by=["report_row", "manifest_row"])


def enrich_freight_files(spark: SparkSession, report_path: str, master_root: str, out: str) -> dict[str, int]:
    """Add manifest costs to a freight report, one row per order and markup; returns row counts."""
    report = read_typed(spark, report_path, "freight_report", position="report_row")
    master = read_master_table(spark, master_root)
    write_report(enrich_freight(report, master), out, order_by=["report_row", "manifest_row"])
    return {r.stage: r.row_count for r in freight_row_audit(report, master).collect()}


def enrich_express_files(spark: SparkSession, invoice_path: str, master_root: str, out: str) -> None:
    """Add the manifest order id and costs to an express invoice, in the 22-column layout."""
    invoice = read_typed(spark, invoice_path, "express_invoice", position="invoice_row")
    write_report(enrich_express(invoice, read_master_table(spark, master_root)), out, order_by=["invoice_row", "manifest_row"])


def order_totals_files(spark: SparkSession, invoice_path: str, shipments_path: str, out: str) -> None:
    """Express order totals beside recorded fees, from CSV or workbook feeds.

    Shipment rows whose first column is blank are dropped before anything else.
    """
    invoice = typed_feed(read_feed(spark, invoice_path), "express_invoice")
    shipments = typed_feed(drop_blank_first_column(read_feed(spark, shipments_path)), "shipment_records")
    invoice = with_file_position(invoice, "invoice_row")
    shipments = with_file_position(shipments, "shipment_id")
    if "exported_at" not in shipments.columns:
        shipments = shipments.withColumn("exported_at", F.lit(None).cast("timestamp_ntz"))
    write_report(order_totals(invoice, shipments), out, order_by=["invoice_row"])


def validate_charge_files(spark: SparkSession, charges_path: str, side_table: str) -> None:
    """Write flagged charge lines with their reasons to a side table; the feed is not changed."""
    charges = read_typed(spark, charges_path, "charge_lines", position="line_id")
    line_issues(charges).write.mode("overwrite").parquet(side_table)


def upsert_shipment_files(spark: SparkSession, export_path: str, table_root: str) -> int:
    """Merge a shipment export into the current-state table; replaying an export changes nothing."""
    batch = read_typed(spark, export_path, "shipment_records")
    version = (current_version(spark, table_root) or 0) + 1
    publish(upsert_shipments(read_current(spark, table_root), batch), table_root, version)
    return version
