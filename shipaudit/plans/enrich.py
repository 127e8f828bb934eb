"""Enriching carrier reports with the manifest master's costs.

Postal, freight and express carriers bill the shipper separately.  Each of
their reports is joined to the normalised manifest (see
:mod:`shipaudit.plans.manifest`) to add the negotiated cost and the markup
charged to the client:

* postal labels join by order id and gain a carton weight band;
* freight lines join by order id and are then reduced to one row per
  (order, markup);
* express airbills join by the backtick-guarded tracking number.

The order-id joins can match a missing id to a missing id, as
spreadsheet-style merges do; the ``strict_keys`` variants use SQL semantics,
which also avoids the null-key hot spot on large feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.functions import guard_identifier, to_number, weight_band
from shipaudit.operators import enrich, keep_first, set_apart
from shipaudit.plans.manifest import normalize
from shipaudit.sources.tables import read_table

POSTAL_COLUMNS = [
    "report_row",
    "custom_message1",
    "tracking_number",
    "mail_class",
    "postage_amount",
    "ship_date",
    "recipient_name",
    "recipient_city",
    "recipient_zip",
    "weight_oz",
]
FREIGHT_COLUMNS = [
    "report_row",
    "billing_ref2",
    "service_type",
    "pro_number",
    "ship_date",
    "pieces",
    "weight_lb",
    "charge_amount",
    "accessorial_amount",
]
CONSIGNEE_FIELDS = ["name", "attention", "address_1", "address_2", "city", "state", "zip_code", "country_code"]

# The 22-column express report (plus the matched manifest row as its key).
EXPRESS_COLUMNS = [
    "invoice_row",
    "invoice_no",
    "invoice_date",
    "market_order_id",
    "tracking_number",
    *[f"consignee_{f}" for f in CONSIGNEE_FIELDS],
    "shipment_date",
    "product_code",
    "zone",
    "billed_weight",
    "pieces",
    "dimensions",
    "shipment_total",
    "base_charge_amount",
    "markup_cost",
    "negotiated_cost",
    "manifest_row",
]


def _master(spark: SparkSession, root: str) -> DataFrame:
    return normalize(read_table(spark, root, "packed_manifest"))


def enrich_postal(report: DataFrame, master: DataFrame, match_null_keys: bool = True) -> DataFrame:
    """Postal labels with manifest costs and the carton weight as a band.

    The carton weight is read as pounds; a missing manifest row, a missing
    weight or junk text reads as 0 (band ``0oz``).  All columns of the report
    stay; one named like an added column becomes ``reported_<name>``.
    """
    joined = enrich(
        set_apart(report, ["manifest_row", "negotiated_cost", "markup_cost", "carton_weight"]),
        master,
        "custom_message1",
        "market_order_id",
        ["manifest_row", "negotiated_cost", "markup_cost", F.col("carton_weight").alias("_carton")],
        match_null_keys=match_null_keys,
    )
    band = weight_band(F.coalesce(to_number("_carton"), F.lit(0.0)))
    return joined.withColumn("carton_weight", band).drop("_carton")


def enrich_postal_report(spark: SparkSession, root: str) -> DataFrame:
    return enrich_postal(read_table(spark, root, "postal_report").select(*POSTAL_COLUMNS), _master(spark, root))


def postal_band_costs(spark: SparkSession, root: str) -> DataFrame:
    """Labels, postage and manifest matches per carton weight band."""
    enriched = enrich_postal(read_table(spark, root, "postal_report"), _master(spark, root))
    return enriched.groupBy("carton_weight").agg(
        F.count(F.lit(1)).alias("label_count"),
        F.sum("postage_amount").cast("decimal(18,2)").alias("postage_total"),
        F.count("manifest_row").alias("matched_count"),
    )


def join_freight(report: DataFrame, master: DataFrame, match_null_keys: bool = True) -> DataFrame:
    """Freight lines joined to manifest costs by order id, before the dedupe.

    All columns of the report stay; one named like an added column becomes
    ``reported_<name>``.
    """
    return enrich(
        set_apart(report, ["manifest_row", "negotiated_cost", "markup_cost"]),
        master,
        "billing_ref2",
        "market_order_id",
        ["manifest_row", "negotiated_cost", "markup_cost"],
        match_null_keys=match_null_keys,
    )


def enrich_freight(report: DataFrame, master: DataFrame, match_null_keys: bool = True) -> DataFrame:
    """Freight lines with manifest costs, one row per (order id, markup).

    The first joined row by (report_row, manifest_row) is kept; nulls count
    as equal keys, so distinct lines of one order with the same markup
    collapse into one.
    """
    joined = join_freight(report, master, match_null_keys)
    return keep_first(joined, ["billing_ref2", "markup_cost"], ["report_row", "manifest_row"])


def enrich_freight_report(spark: SparkSession, root: str) -> DataFrame:
    return enrich_freight(read_table(spark, root, "freight_report").select(*FREIGHT_COLUMNS), _master(spark, root))


def enrich_freight_report_strict_keys(spark: SparkSession, root: str) -> DataFrame:
    out = enrich_freight(read_table(spark, root, "freight_report"), _master(spark, root), match_null_keys=False)
    return out.select("report_row", "billing_ref2", "manifest_row", "negotiated_cost", "markup_cost")


def freight_row_audit(report: DataFrame, master: DataFrame) -> DataFrame:
    """Row counts of the freight enrichment: report, joined, deduplicated.

    They follow from the rows per order id on both sides, so no join is built.
    """
    order = lambda name: F.struct(F.col(name).alias("id")).alias("order")  # a missing id matches a missing id
    lines = report.groupBy(order("billing_ref2")).agg(F.count(F.lit(1)).alias("lines"))
    costs = (
        master.groupBy(order("market_order_id"), "markup_cost")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("order")
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("markups"))
    )
    total = lambda count: F.coalesce(F.sum(count), F.lit(0))
    stages = {
        "report": total("lines"),
        "joined": total(F.col("lines") * F.coalesce("rows", F.lit(1))),
        "deduplicated": total(F.coalesce("markups", F.lit(1))),
    }
    counts = lines.join(costs, "order", "left").agg(
        F.array(*[F.struct(F.lit(name).alias("stage"), rows.alias("row_count")) for name, rows in stages.items()]).alias("counts")
    )
    return counts.select(F.inline("counts"))


def join_row_audit(spark: SparkSession, root: str) -> DataFrame:
    return freight_row_audit(read_table(spark, root, "freight_report"), _master(spark, root))


def freight_without_costs(report: DataFrame, master: DataFrame) -> DataFrame:
    """Freight lines that get no manifest cost: missing id, or an id the manifest lacks."""
    ids = master.where(F.col("market_order_id").isNotNull()).select(
        F.col("market_order_id").alias("_id")
    ).distinct()
    missing = report.join(ids, report["billing_ref2"] == ids["_id"], "left_anti")
    return missing.select(
        "report_row",
        "billing_ref2",
        "pro_number",
        "charge_amount",
        F.when(F.col("billing_ref2").isNull(), F.lit("missing_id")).otherwise(F.lit("unknown_order")).alias("reason"),
    )


def freight_lines_without_costs(spark: SparkSession, root: str) -> DataFrame:
    return freight_without_costs(read_table(spark, root, "freight_report"), _master(spark, root))


def enrich_express(invoice: DataFrame, master: DataFrame) -> DataFrame:
    """Express airbills with the manifest's order id and costs, by guarded tracking number.

    Only a manifest row's last tracking token can match; missing airbills
    match nothing.
    """
    guarded = invoice.withColumn("tracking_number", guard_identifier("airbill"))
    joined = enrich(
        guarded,
        master,
        "tracking_number",
        "tracking_number",
        ["market_order_id", "manifest_row", "markup_cost", "negotiated_cost"],
        match_null_keys=False,
    )
    return joined.select(*EXPRESS_COLUMNS)


def enrich_express_invoice(spark: SparkSession, root: str) -> DataFrame:
    return enrich_express(read_table(spark, root, "express_invoice"), _master(spark, root))


def unmatched_airbills(invoice: DataFrame, master: DataFrame) -> DataFrame:
    """Express rows whose guarded airbill is no manifest tracking number (missing airbills too)."""
    known = master.where(F.col("tracking_number").isNotNull()).select(
        F.col("tracking_number").alias("_tracking")
    ).distinct()
    guarded = invoice.withColumn("_guarded", guard_identifier("airbill"))
    return guarded.join(known, guarded["_guarded"] == known["_tracking"], "left_anti").select(
        "invoice_row", "invoice_no", "airbill", "shipper_reference", "shipment_total"
    )


def express_unmatched_airbills(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_airbills(read_table(spark, root, "express_invoice"), _master(spark, root))
