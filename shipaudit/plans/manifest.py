"""Warehouse manifest normalisation and the manifest master.

The warehouse exports one row per order with one comma-separated token per
package in ten columns (tracking numbers, costs, weights, carrier fields).
Normalisation keeps the orders with at least one billable package (a markup
token other than ``0.00``) and reduces each to one row: the last tracking
number (guarded with a backtick for spreadsheets), the non-zero cost tokens
still packed, and the last token of every other list.  It does not explode
packages into rows and does not filter voided labels; enrichment jobs join
carrier reports to this master by order id or by the guarded tracking number.

All of it is row-local array work (``split``, ``filter``, ``transform``,
``try_element_at``), so normalisation needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.functions import (
    MONEY,
    PACKED_COLUMNS,
    drop_zero_costs,
    guard_identifier_list,
    has_billable_token,
    last_guarded_token,
    last_packed_value,
    split_packed,
    strip,
    strip_guard,
)
from shipaudit.functions.packed import is_billable_token, tokens_or_null
from shipaudit.sources.tables import read_table

MANIFEST_COLUMNS = ["manifest_row", "market_order_id", *PACKED_COLUMNS]

# A plain decimal number token (no exponent), after stripping.
DECIMAL_TOKEN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def normalize(packed: DataFrame) -> DataFrame:
    """One row per billable packed manifest row; idempotent on its own output.

    Columns that the manifest format doesn't know follow unchanged.
    """
    last_value_columns = [c for c in PACKED_COLUMNS if c not in ("tracking_number", "markup_cost", "negotiated_cost")]
    return packed.where(has_billable_token("markup_cost")).select(
        "manifest_row",
        "market_order_id",
        last_guarded_token("tracking_number").alias("tracking_number"),
        drop_zero_costs("markup_cost").alias("markup_cost"),
        drop_zero_costs("negotiated_cost").alias("negotiated_cost"),
        *[last_packed_value(c).alias(c) for c in last_value_columns],
        *[F.col(f"`{c}`") for c in packed.columns if c not in MANIFEST_COLUMNS],
    )


def normalize_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The normalised manifest (the master the enrichment jobs read)."""
    return normalize(read_table(spark, root, "packed_manifest"))


def split_lists(packed: DataFrame) -> DataFrame:
    """The ten packed columns as lists of untrimmed tokens; null cells give empty lists."""
    return packed.select(
        "manifest_row", "market_order_id", *[split_packed(c).alias(c) for c in PACKED_COLUMNS]
    )


def split_packed_report(spark: SparkSession, root: str) -> DataFrame:
    return split_lists(read_table(spark, root, "packed_manifest"))


def guard_tracking(packed: DataFrame) -> DataFrame:
    """Every packed tracking number prefixed with a backtick, tokens stripped."""
    return packed.select("manifest_row", guard_identifier_list("tracking_number").alias("guarded_tracking"))


def guard_identifier_list_report(spark: SparkSession, root: str) -> DataFrame:
    return guard_tracking(read_table(spark, root, "packed_manifest"))


def billable_orders(packed: DataFrame) -> DataFrame:
    """Manifest rows with at least one billable markup token, with token counts."""
    tokens = tokens_or_null("markup_cost")
    return packed.where(has_billable_token("markup_cost")).select(
        "manifest_row",
        "market_order_id",
        F.size(F.filter(tokens, is_billable_token)).cast("int").alias("billable_tokens"),
        F.size(tokens).cast("int").alias("token_count"),
    )


def keep_billable(spark: SparkSession, root: str) -> DataFrame:
    return billable_orders(read_table(spark, root, "packed_manifest"))


def _token_total(c: str) -> F.Column:
    """Sum of the decimal tokens of a packed cost cell; null when none parse."""
    nums = F.filter(F.transform(tokens_or_null(c), strip), lambda t: t.rlike(DECIMAL_TOKEN))
    total = F.aggregate(
        nums, F.lit(0).cast("decimal(38,2)"), lambda acc, t: acc + t.try_cast(MONEY)
    )
    return F.when(F.size(nums) > 0, total.cast(MONEY))


def order_margins(packed: DataFrame) -> DataFrame:
    """Per manifest order: marked-up and negotiated totals and the margin between them."""
    return packed.select(
        "manifest_row",
        "market_order_id",
        F.size(tokens_or_null("tracking_number")).cast("int").alias("package_count"),
        _token_total("markup_cost").alias("markup_total"),
        _token_total("negotiated_cost").alias("negotiated_total"),
    ).withColumn("margin", (F.col("markup_total") - F.col("negotiated_total")).cast(MONEY))


def manifest_margin(spark: SparkSession, root: str) -> DataFrame:
    return order_margins(read_table(spark, root, "packed_manifest"))


def void_packages(packed: DataFrame) -> DataFrame:
    """``manifest_row, market_order_id, tracking`` for every package whose label is void.

    The i-th tracking token pairs with the i-th ``is_void`` token; tracking
    text is stripped and loses one leading backtick.
    """
    pairs = packed.select(
        "manifest_row",
        "market_order_id",
        F.posexplode(tokens_or_null("tracking_number")).alias("_pos", "_token"),
        tokens_or_null("is_void").alias("_void"),
    )
    flag = F.lower(strip(F.try_element_at(F.col("_void"), F.col("_pos") + 1)))
    return pairs.where(flag == "true").select(
        "manifest_row", "market_order_id", strip_guard("_token").alias("tracking")
    )


def voided_billed(invoice: DataFrame, packed: DataFrame) -> DataFrame:
    """Express airbills billed although the manifest marks that package's label void."""
    voids = void_packages(packed)
    return invoice.join(voids, invoice["airbill"] == voids["tracking"]).select(
        "invoice_row", "manifest_row", "airbill", "invoice_no", "shipment_total", "market_order_id"
    )


def voided_but_billed(spark: SparkSession, root: str) -> DataFrame:
    return voided_billed(read_table(spark, root, "express_invoice"), read_table(spark, root, "packed_manifest"))


def merge_master(master: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert a normalised export into the manifest master keyed by ``market_order_id``.

    The export's row of an order replaces the stored one, and within an export
    the highest ``manifest_row`` counts; exports may number their rows alike.
    Rows without an order id are each kept as their own entry.  Merging the same
    export again changes nothing.  One ``groupBy`` with ``max_by`` picks the
    winner per order, combined map-side.
    """
    newer = "_newer"
    rows = updates.withColumn(newer, F.lit(True))
    if master is not None:
        rows = rows.unionByName(master.withColumn(newer, F.lit(False)))
    keyed = (
        rows.where(F.col("market_order_id").isNotNull())
        .groupBy("market_order_id")
        .agg(F.max_by(F.struct(*updates.columns), F.struct(newer, "manifest_row")).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in updates.columns])
    )
    unkeyed = rows.where(F.col("market_order_id").isNull()).select(*updates.columns)
    return keyed.unionByName(unkeyed if master is None else unkeyed.distinct())


def manifest_master_merge(spark: SparkSession, root: str) -> DataFrame:
    """The manifest master after merging the normalised export, newest row per order."""
    normalized = normalize(read_table(spark, root, "packed_manifest"))
    return merge_master(None, normalized).select(
        "manifest_row", "market_order_id", "tracking_number", "markup_cost", "negotiated_cost", "carton_weight"
    )
