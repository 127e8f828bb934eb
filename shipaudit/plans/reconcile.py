"""Parcel invoice reconciliation: billed charges against recorded shipping fees.

The carrier invoice arrives as charge lines (several per package: shipping,
accessorials, corrections).  The shipping system exports one record per
shipment label with the fee the shipper recorded.  The reconciliation

1. totals every package (tracking number) over all its charge lines,
2. keeps the lines whose entered weight is not 0 (a missing weight is kept),
3. splits repeated long order references into per-line references that
   count down (``PO123-3``, ``PO123-2``, ``PO123-1``) so separate packages of
   one bulk order are compared separately,
4. gives each recorded shipment the invoice's final reference for its
   tracking number (falling back to its own order number),
5. pairs lines with shipments of equal reference and puts the order's billed
   total and the first shipment's recorded fee on the order's first row
   (later rows of the order read 0 and 0),
6. labels each row ``Yes``/``No`` and computes recorded minus billed.

Line order is (reference, tracking number, line id) by code point; shipment
order is (shipment id, export time).  Both are computed as global positions
(see :mod:`shipaudit.operators.ordering`) so that no reference, however many
lines it has, is handled by a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.functions import (
    MONEY,
    fee_difference,
    fee_match,
    recorded_text,
    reference_as_text,
    round_money,
    splittable_reference,
)
from shipaudit.operators import MAX_GROUP_ROWS, hot_keys, salt_rows, salted_join, with_position, with_total_before
from shipaudit.operators.skew import SALT
from shipaudit.session import materialize
from shipaudit.sources.tables import read_table

ADDRESS_FIELDS = [
    "name",
    "company_name",
    "address_line_1",
    "address_line_2",
    "city",
    "state",
    "postal",
    "country",
]
PARTY_COLUMNS = [f"sender_{f}" for f in ADDRESS_FIELDS] + [f"receiver_{f}" for f in ADDRESS_FIELDS]

# Columns of the reconciliation report, in order.
REPORT_COLUMNS = [
    "report_row",
    "account_number",
    "invoice_date",
    "transaction_date",
    "invoice_number",
    "tracking_number",
    "shipment_reference_number_1",
    "entered_weight",
    "billed_weight",
    "zone",
    "billed_fee",
    "recorded_fee",
    "recorded_text",
    "fee_match",
    "difference",
    *PARTY_COLUMNS,
]

# Types of detail columns a feed may lack (they are then reported as null).
DETAIL_TYPES = {
    "invoice_date": "date",
    "transaction_date": "date",
    "entered_weight": "double",
    "billed_weight": "double",
}

# Order of shipment records: by id and export time; the remaining columns only
# break ties between rows that share both, so results are reproducible.
SHIPMENT_ORDER = ["shipment_id", "exported_at", "carrier_fee", "order_number", "tracking_number"]

# Report rows that a task makes, and those of one line that it lists at a time.
TASK_ROWS = 2_000_000
PIECE_ROWS = 10_000

# Invoice columns carried into the report beside the computed ones.
LINE_DETAIL_COLUMNS = [
    "account_number",
    "invoice_date",
    "transaction_date",
    "invoice_number",
    "entered_weight",
    "billed_weight",
    "zone",
    *PARTY_COLUMNS,
]


def package_totals(charges: DataFrame) -> DataFrame:
    """Billed total and line count per tracking number, surcharges and credits included.

    Lines without a tracking number are left out.
    """
    return (
        charges.where(F.col("tracking_number").isNotNull())
        .groupBy("tracking_number")
        .agg(
            round_money(F.coalesce(F.sum("net_amount"), F.lit(0))).alias("billed_total"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def kept_line_filter() -> F.Column:
    """Lines the reconciliation keeps: a tracking number and entered weight not 0."""
    return F.col("tracking_number").isNotNull() & ~F.col("entered_weight").eqNullSafe(F.lit(0.0))


def kept_lines(charges: DataFrame) -> DataFrame:
    """``line_id, tracking_number, ref, package_total`` of every kept line.

    The package total is taken over all lines of the package before the
    weight filter, so surcharges on weightless lines still count.
    """
    totals = package_totals(charges).select(
        "tracking_number", F.col("billed_total").alias("package_total")
    )
    kept = charges.where(kept_line_filter()).select(
        "line_id",
        "tracking_number",
        reference_as_text("shipment_reference_number_1").alias("ref"),
    )
    return kept.join(totals, "tracking_number")


def suffix_references(kept: DataFrame, max_group_rows: int = MAX_GROUP_ROWS, text: str = "ref") -> DataFrame:
    """Add ``line_pos``, ``ref_lines`` and ``final_ref`` to kept lines.

    ``line_pos`` is the line's position in (ref, tracking_number, line_id)
    order.  A splittable reference on n lines gives its lines
    ``ref-n`` ... ``ref-1`` in that order; any other reference is its own
    final reference.  Where ``ref`` is a struct, say of a run and a reference,
    ``text`` names its text.  The per-reference count and first position come from a
    map-side-combined aggregation, and are joined back with hot references
    (more than ``max_group_rows`` lines) spread over several tasks, so a hot
    reference never sits in one task.
    """
    ordered = with_position(kept, ["ref", "tracking_number", "line_id"], "line_pos")
    per_ref = ordered.groupBy("ref").agg(
        F.count(F.lit(1)).alias("ref_lines"), F.min("line_pos").alias("_ref_first_pos")
    )
    countdown = F.col("ref_lines") - (F.col("line_pos") - F.col("_ref_first_pos"))
    hot = hot_keys(per_ref, "ref", "ref_lines", max_group_rows)
    # Checkpointed once: the totals, the shipment repair and the report rows
    # all read these lines, and must see the same suffixes.
    return materialize(
        salted_join(ordered, per_ref, "ref", hot, "line_pos")
        .drop(SALT)
        .withColumn(
            "final_ref",
            F.when(
                splittable_reference(text, "ref_lines"),
                F.concat(F.col(text), F.lit("-"), countdown.cast("string")),
            ).otherwise(F.col(text)),
        )
        .drop("_ref_first_pos")
    )


def repair_shipment_references(suffixed: DataFrame, shipments: DataFrame) -> DataFrame:
    """Give each shipment the final reference of the last kept line with its tracking number.

    Shipments whose tracking number is missing or not on the invoice keep
    their own order number; ``repaired`` tells which case applied.  Repeated
    shipment rows are all kept.
    """
    last_ref = suffixed.groupBy("tracking_number").agg(
        F.max_by("final_ref", "line_pos").alias("_mapped_ref")
    )
    return (
        shipments.join(last_ref, "tracking_number", "left")
        .withColumn("final_ref", F.coalesce(F.col("_mapped_ref"), F.col("order_number")))
        .withColumn("repaired", F.col("_mapped_ref").isNotNull())
        .drop("_mapped_ref")
    )


def order_billed_totals(suffixed: DataFrame) -> DataFrame:
    """Per final reference: kept lines, billed total and the total counting each package once.

    ``billed_total`` adds a package's total once per kept line (a package
    with k kept lines under one reference counts k times);
    ``package_billed_total`` adds each distinct tracking number once.
    """
    return _order_totals(suffixed).drop("first_line")


def _order_totals(suffixed: DataFrame) -> DataFrame:
    """Order totals plus ``first_line``, the order's first kept line by position."""
    per_package = suffixed.groupBy("final_ref", "tracking_number").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.max("package_total").alias("_total"),
        F.min(F.struct("line_pos", "line_id")).alias("_first"),
    )
    return per_package.groupBy("final_ref").agg(
        F.sum("_lines").cast("bigint").alias("line_count"),
        round_money(F.sum(F.col("_total") * F.col("_lines"))).alias("billed_total"),
        round_money(F.sum("_total")).alias("package_billed_total"),
        F.min(F.struct("_first.line_pos", "_first.line_id", "tracking_number")).alias("first_line"),
    )


def _shipment_groups(ships: DataFrame) -> DataFrame:
    """Shipment rows of one final reference that are copies of each other, as one row with ``_copies``."""
    return ships.groupBy("final_ref", F.struct(*SHIPMENT_ORDER).alias("ship_key")).agg(
        F.count(F.lit(1)).alias("_copies")
    )


def _orders(suffixed: DataFrame, groups: DataFrame, count_package_once: bool) -> DataFrame:
    """One row per final reference: its lines, first line and billed total, and its shipments and first shipment."""
    shipped = (
        groups.where(F.col("final_ref").isNotNull())
        .groupBy("final_ref")
        .agg(
            F.min("ship_key").alias("_first_ship_key"),
            F.count(F.lit(1)).alias("ship_groups"),
            F.sum("_copies").alias("ship_rows"),
        )
    )
    return (
        _order_totals(suffixed)
        .select(
            "final_ref",
            "line_count",
            "first_line",
            F.col("package_billed_total" if count_package_once else "billed_total").alias("_order_billed"),
        )
        .join(shipped, "final_ref", "left")
    )


def match_orders(
    suffixed: DataFrame, ships: DataFrame, count_package_once: bool = False, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Unnumbered reconciliation rows, from lines and shipments that have their ``final_ref``, of any type.

    Columns: ``line_id, tracking_number, final_ref, line_pos, ship_key,
    copy, order_first, billed_fee, recorded_fee``.  Shipment rows that are
    exact copies under the shipment order are collapsed into one group with
    a copy count (a map-side-combined aggregation) and expanded again after
    the join, so every shipment row still gives its own report row and the
    order (line_pos, ship_key, copy) is total without a global numbering of
    the shipment export.  Final references with more than
    ``max_group_rows`` lines or shipments are spread over several tasks in the joins.
    """
    # Written once: the totals per order and the report rows both read them.
    groups = materialize(_shipment_groups(ships))
    orders = materialize(
        _orders(suffixed, groups, count_package_once).withColumn("_first_line_pos", F.col("first_line.line_pos"))
    )
    hot = hot_keys(orders, "final_ref", "line_count", max_group_rows, "ship_groups")
    lines = salt_rows(
        suffixed.select("line_id", "tracking_number", "final_ref", "line_pos"), hot, "final_ref", "line_pos"
    )
    firsts = orders.select("final_ref", "_order_billed", "_first_line_pos", "_first_ship_key")
    rows = (
        salted_join(lines, firsts, "final_ref", hot, "line_pos")
        .transform(lambda df: salted_join(df, groups, "final_ref", hot, "line_pos", "left", "ship_key"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("_copies"), F.lit(1)))))
    )
    is_first = (F.col("line_pos") == F.col("_first_line_pos")) & (
        F.col("ship_key").isNull()
        | ((F.col("ship_key") == F.col("_first_ship_key")) & (F.col("copy") == 1))
    )
    zero = F.lit(0).cast(MONEY)
    return rows.select(
        "line_id",
        "tracking_number",
        "final_ref",
        "line_pos",
        "ship_key",
        "copy",
        is_first.alias("order_first"),
        F.when(is_first, F.col("_order_billed")).otherwise(zero).cast(MONEY).alias("billed_fee"),
        F.when(is_first, F.col("ship_key.carrier_fee")).otherwise(zero).cast(MONEY).alias("recorded_fee"),
    )


def reconciliation_rows(
    charges: DataFrame,
    shipments: DataFrame,
    count_package_once: bool = False,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Narrow reconciliation rows: one per kept line and shipment of equal final reference.

    Columns: ``report_row, line_id, tracking_number, final_ref, order_first,
    billed_fee, recorded_fee`` and those of :func:`with_fee_columns`.  A line without a matching shipment gives one
    row with a null fee.  Only the first row of a final reference carries
    money; later rows read 0 and 0.  Rows are numbered by line, then shipment.

    An order of many lines and many shipments has as many rows as it has pairs of
    them.  These are neither shuffled nor written here: each line gets its number
    of rows and the number of its first one, and is repeated when the rows are read.
    """
    suffixed = suffix_references(kept_lines(charges), max_group_rows)
    ships = repair_shipment_references(suffixed, shipments.select(*SHIPMENT_ORDER))
    orders = materialize(
        _orders(suffixed, _shipment_groups(ships), count_package_once).select(
            "final_ref",
            "line_count",
            F.coalesce("ship_rows", F.lit(1)).alias("_rows"),
            F.col("first_line.line_pos").alias("_first_line_pos"),
            F.col("_order_billed").cast(MONEY).alias("_billed"),
            F.col("_first_ship_key.carrier_fee").cast(MONEY).alias("_recorded"),
        )
    )
    hot = hot_keys(orders, "final_ref", "line_count", max_group_rows)
    lines = suffixed.select("line_id", "tracking_number", "final_ref", "line_pos")
    lines = salted_join(lines, orders.drop("line_count"), "final_ref", hot, "line_pos").drop(SALT)
    lines = with_total_before(lines, "line_pos", "_rows", "_before")
    # Long lists of rows are dealt out in pieces, or the lines of one large order would stay in few tasks.
    total = orders.agg(F.sum(F.col("line_count") * F.col("_rows"))).first()[0] or 0
    tasks = max(int(charges.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / TASK_ROWS))
    whole = lambda number: F.lit(number).cast("bigint")
    starts = lambda first: F.sequence(whole(first), F.col("_rows") - 1, whole(PIECE_ROWS))
    # The row with the order's money is a piece of its own, so that fees are compared once for a piece.
    leads = F.col("line_pos") == F.col("_first_line_pos")
    split = F.when(leads & (F.col("_rows") > 1), F.concat(F.array(whole(0)), starts(1))).otherwise(starts(0))
    pieces = lines.withColumn("_from", F.explode(split)).repartition(tasks, "line_pos", "_from")
    is_first = leads & (F.col("_from") == 0)
    end = F.when(is_first, whole(1)).otherwise(F.least(F.col("_from") + PIECE_ROWS, F.col("_rows")))
    zero = F.lit(0).cast(MONEY)
    pieces = pieces.select(
        "line_id",
        "tracking_number",
        "final_ref",
        is_first.alias("order_first"),
        F.when(is_first, F.col("_billed")).otherwise(zero).alias("billed_fee"),
        F.when(is_first, F.col("_recorded")).otherwise(zero).alias("recorded_fee"),
        F.sequence(F.col("_before") + F.col("_from") + 1, F.col("_before") + end).alias("_numbers"),
    )
    return with_fee_columns(pieces).withColumn("report_row", F.explode("_numbers")).drop("_numbers")


def first_rows(charges: DataFrame, shipments: DataFrame, count_package_once: bool = False) -> DataFrame:
    """The first report row of every order, the one with its money, and how many ``report_rows`` the order has.

    Columns: ``final_ref, line_id, tracking_number, billed_fee, recorded_fee,
    recorded_text, fee_match, difference, report_rows``.  They follow from
    totals per order, so lines and shipments are never paired.
    """
    suffixed = suffix_references(kept_lines(charges))
    ships = repair_shipment_references(suffixed, shipments.select(*SHIPMENT_ORDER))
    orders = _orders(suffixed, _shipment_groups(ships), count_package_once).where(F.col("final_ref").isNotNull())
    return with_fee_columns(
        orders.select(
            "final_ref",
            "first_line.line_id",
            "first_line.tracking_number",
            F.col("_order_billed").cast(MONEY).alias("billed_fee"),
            F.col("_first_ship_key.carrier_fee").cast(MONEY).alias("recorded_fee"),
            (F.col("line_count") * F.coalesce("ship_rows", F.lit(1))).alias("report_rows"),
        )
    )


def order_outcomes(
    charges: DataFrame, shipments: DataFrame, count_package_once: bool = False
) -> DataFrame:
    """One row per final reference: the first report row of the order, with its account.

    Columns: ``final_ref, line_id, account_number, tracking_number,
    billed_fee, recorded_fee, recorded_text, fee_match, difference``.
    Continuation rows (always 0 and 0) are not orders and are left out.
    """
    accounts = charges.where(kept_line_filter()).select("line_id", "account_number")
    return first_rows(charges, shipments, count_package_once).join(accounts, "line_id").select(
        "final_ref",
        "line_id",
        "account_number",
        "tracking_number",
        "billed_fee",
        "recorded_fee",
        "recorded_text",
        "fee_match",
        "difference",
    )


def with_fee_columns(rows: DataFrame) -> DataFrame:
    """Add ``recorded_text``, ``fee_match`` and ``difference`` to rows with both fees."""
    return rows.withColumns(
        {
            "recorded_text": recorded_text("recorded_fee"),
            "fee_match": fee_match("billed_fee", "recorded_fee"),
            "difference": fee_difference("billed_fee", "recorded_fee"),
        }
    )


def reconcile(
    charges: DataFrame,
    shipments: DataFrame,
    count_package_once: bool = False,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """The reconciliation report, one row per kept line and matching shipment.

    With ``count_package_once`` an order's billed total adds each package
    once, however many kept lines it has under the reference.
    """
    rows = reconciliation_rows(charges, shipments, count_package_once, max_group_rows)
    details = charges.where(kept_line_filter()).select(
        "line_id",
        *[
            F.col(c) if c in charges.columns else F.lit(None).cast(DETAIL_TYPES.get(c, "string")).alias(c)
            for c in LINE_DETAIL_COLUMNS
        ],
    )
    report = rows.join(details, "line_id")
    return report.select(
        *[
            F.col("final_ref").alias(c) if c == "shipment_reference_number_1" else F.col(c)
            for c in REPORT_COLUMNS
        ]
    )


def reconcile_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation report over the charge-line and shipment feeds under ``root``."""
    return reconcile(read_table(spark, root, "charge_lines"), read_table(spark, root, "shipment_records"))


def reconcile_invoice_package_once(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation report counting each package once in its order's billed total."""
    return reconcile(
        read_table(spark, root, "charge_lines"),
        read_table(spark, root, "shipment_records"),
        count_package_once=True,
    )
