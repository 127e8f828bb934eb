"""Analytics over the parcel carrier's charge lines and the shipment export.

Spend, invoice and surcharge summaries; packages billed twice, late or at an
adjusted weight; packages billed without a record and records never billed;
feed checks that flag lines the reconciliation would pool, drop or double
count.  Everything is a grouped aggregation or an anti-join, so a hot key
(one bulk order can own a large share of the lines) is combined map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipaudit.functions import MONEY, decimal_sum, strip
from shipaudit.operators import MAX_GROUP_ROWS, hot_keys, salted_join
from shipaudit.session import materialize
from shipaudit.sources.tables import read_table

# Charge lines billed more than this many days after the transaction.
DAYS_LATE_MIN = 30


def _charges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "charge_lines")


def _shipments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shipment_records")


def invoice_month(c: str = "invoice_date") -> F.Column:
    return F.trunc(F.col(c), "month").alias("invoice_month")


def content_columns(charges: DataFrame) -> list[str]:
    """Every column except the line id: the content that makes two lines copies."""
    return [c for c in charges.columns if c != "line_id"]


def suspected_copies(charges: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Lines whose content hash occurs more than once: all copies, and lines that share a hash by chance.

    Only hashes of the other lines are shuffled, not their content.
    """
    hashed = charges.withColumn("_hash", F.xxhash64(*content_columns(charges)))
    repeats = materialize(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows >= 2"))
    hot = hot_keys(repeats, "_hash", "_rows", max_group_rows)
    found = salted_join(hashed, repeats.select("_hash"), "_hash", hot, "line_id", "left_semi")
    return found.select(*charges.columns)


def copy_groups(charges: DataFrame) -> DataFrame:
    """Groups of lines identical in every column but the line id (nulls equal), two or more rows."""
    return (
        suspected_copies(charges)
        .groupBy(*content_columns(charges))
        .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies >= 2")
    )


def duplicate_lines(charges: DataFrame) -> DataFrame:
    """Charge lines billed more than once, with the money billed beyond the first copy."""
    return copy_groups(charges).select(
        "first_line_id",
        "copies",
        "tracking_number",
        "invoice_number",
        "charge_description",
        "net_amount",
        (F.col("net_amount") * (F.col("copies") - 1)).cast(MONEY).alias("overcharge"),
    )


def duplicate_charge_lines(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_lines(_charges(spark, root))


def multi_invoice_packages(charges: DataFrame) -> DataFrame:
    """Packages whose charges appear on two or more invoices."""
    return (
        charges.where(F.col("tracking_number").isNotNull())
        .groupBy("tracking_number")
        .agg(
            F.countDistinct("invoice_number").alias("invoice_count"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
            decimal_sum("net_amount").alias("billed_total"),
        )
        .where("invoice_count >= 2")
    )


def packages_on_multiple_invoices(spark: SparkSession, root: str) -> DataFrame:
    return multi_invoice_packages(_charges(spark, root))


def adjusted_weights(charges: DataFrame) -> DataFrame:
    """Packages billed at more than the entered weight rounded up to a whole pound."""
    shipping = charges.where((F.col("charge_category") == "SHP") & F.col("tracking_number").isNotNull())
    per_package = shipping.groupBy("tracking_number").agg(
        F.max("entered_weight").alias("entered_weight"),
        F.max("billed_weight").alias("billed_weight"),
        F.min_by("zone", "line_id").alias("zone"),
    )
    rounded = F.ceil(F.col("entered_weight")).cast("double")
    return per_package.where(F.col("billed_weight") > rounded).select(
        "tracking_number",
        "entered_weight",
        "billed_weight",
        (F.col("billed_weight") - rounded).alias("extra_pounds"),
        "zone",
    )


def weight_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return adjusted_weights(_charges(spark, root))


def surcharges(charges: DataFrame) -> DataFrame:
    """Accessorial lines, packages and amount per account and charge description."""
    return (
        charges.where(F.col("charge_category") == "ACC")
        .groupBy("account_number", "charge_description")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct("tracking_number").alias("package_count"),
            decimal_sum("net_amount").alias("total_amount"),
        )
    )


def surcharge_summary(spark: SparkSession, root: str) -> DataFrame:
    return surcharges(_charges(spark, root))


def monthly_spend(charges: DataFrame) -> DataFrame:
    """Lines, packages, net and shipping spend per account and invoice month."""
    shipping = F.when(F.col("charge_category") == "SHP", F.col("net_amount"))
    return charges.groupBy("account_number", invoice_month()).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("tracking_number").alias("package_count"),
        decimal_sum("net_amount").alias("net_total"),
        F.coalesce(F.sum(shipping), F.lit(0)).cast(MONEY).alias("shipping_total"),
    )


def monthly_carrier_spend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_spend(_charges(spark, root))


def invoices(charges: DataFrame) -> DataFrame:
    """One summary row per carrier invoice."""
    credit = F.when(F.col("net_amount") < 0, F.col("net_amount"))
    return charges.groupBy("account_number", "invoice_number").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("tracking_number").alias("package_count"),
        decimal_sum("net_amount").alias("net_total"),
        F.coalesce(F.sum(credit), F.lit(0)).cast(MONEY).alias("credit_total"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def invoice_summary(spark: SparkSession, root: str) -> DataFrame:
    return invoices(_charges(spark, root))


def late_lines(charges: DataFrame, days_late_min: int = DAYS_LATE_MIN) -> DataFrame:
    """Lines billed more than ``days_late_min`` days after their transaction."""
    days = F.datediff(F.col("invoice_date"), F.col("transaction_date"))
    return charges.where(days > days_late_min).select(
        "line_id",
        "account_number",
        "tracking_number",
        "transaction_date",
        "invoice_date",
        days.cast("int").alias("days_late"),
        "net_amount",
    )


def late_billed_charges(spark: SparkSession, root: str) -> DataFrame:
    return late_lines(_charges(spark, root))


def zone_spend(charges: DataFrame) -> DataFrame:
    """Packages, spend and billed shipping weight per zone and invoice month."""
    weight = F.when(F.col("charge_category") == "SHP", F.col("billed_weight"))
    return charges.groupBy("zone", invoice_month()).agg(
        F.countDistinct("tracking_number").alias("package_count"),
        decimal_sum("net_amount").alias("net_total"),
        F.coalesce(F.sum(weight), F.lit(0.0)).cast("double").alias("billed_weight_total"),
    )


def spend_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return zone_spend(_charges(spark, root))


def repeated_lines(charges: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """``line_id`` of every line that is a copy of a line with a lower line id.

    Lines whose content hash repeats are matched to their copy group on their
    whole content as one struct key (missing values match missing values).  A
    copy group holding a large share of the lines is spread over several tasks.
    """
    charges = materialize(suspected_copies(charges, max_group_rows))
    content = F.struct(*[F.col(c) for c in content_columns(charges)]).alias("_content")
    groups = materialize(
        charges.groupBy(content)
        .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies >= 2")
    )
    hot = hot_keys(groups, "_content", "copies", max_group_rows)
    lines = charges.select("line_id", content)
    matched = salted_join(lines, groups.drop("copies"), "_content", hot, "line_id")
    return matched.where(F.col("line_id") > F.col("first_line_id")).select("line_id")


def line_issues(charges: DataFrame) -> DataFrame:
    """One row per (line_id, reason) for each check a charge line fails; lines are not removed.

    Reasons: ``missing_tracking``, ``missing_reference``, ``missing_weight``
    (shipping line without entered weight), ``repeated_line`` (a copy of a
    line with a lower line id) and ``padded_reference`` (surrounding white
    space in the reference).
    """
    ref = F.col("shipment_reference_number_1")

    def check(reason: str, failed: F.Column) -> F.Column:
        return F.struct(F.lit(reason).alias("reason"), F.coalesce(failed, F.lit(False)).alias("failed"))

    checks = F.array(
        check("missing_tracking", F.col("tracking_number").isNull()),
        check("missing_reference", ref.isNull()),
        check("missing_weight", (F.col("charge_category") == "SHP") & F.col("entered_weight").isNull()),
        check("padded_reference", ref != strip(ref)),
    )
    direct = charges.select("line_id", F.explode(F.filter(checks, lambda c: c["failed"])).alias("c")).select(
        "line_id", F.col("c.reason").alias("reason")
    )
    repeats = repeated_lines(charges).select("line_id", F.lit("repeated_line").alias("reason"))
    return direct.unionByName(repeats)


def validate_charge_lines(spark: SparkSession, root: str) -> DataFrame:
    return line_issues(_charges(spark, root))


def never_billed(shipments: DataFrame, charges: DataFrame) -> DataFrame:
    """Parcel shipments whose tracking number never appears on the carrier invoice.

    One row per shipment id, described by its latest export.
    """
    billed = charges.where(F.col("tracking_number").isNotNull()).select(
        F.col("tracking_number").alias("_billed")
    ).distinct()
    ups = shipments.where((F.col("carrier_code") == "ups") & F.col("tracking_number").isNotNull())
    missing = ups.join(billed, ups["tracking_number"] == billed["_billed"], "left_anti")
    return (
        missing.groupBy("shipment_id")
        .agg(
            F.max_by(F.struct("tracking_number", "order_number", "carrier_fee"), latest_first()).alias("_latest"),
            F.count(F.lit(1)).alias("export_rows"),
        )
        .select(
            "shipment_id",
            F.col("_latest.tracking_number").alias("tracking_number"),
            F.col("_latest.order_number").alias("order_number"),
            F.col("_latest.carrier_fee").alias("carrier_fee"),
            "export_rows",
        )
    )


def unbilled_shipments(spark: SparkSession, root: str) -> DataFrame:
    return never_billed(_shipments(spark, root), _charges(spark, root))


def package_summary(charges: DataFrame) -> DataFrame:
    """Per package: account and reference of its first line, line count and billed total."""
    return (
        charges.where(F.col("tracking_number").isNotNull())
        .groupBy("tracking_number")
        .agg(
            F.min_by(F.struct("account_number", "shipment_reference_number_1"), "line_id").alias("_first"),
            F.count(F.lit(1)).alias("line_count"),
            F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY).alias("billed_total"),
        )
        .select(
            "tracking_number",
            F.col("_first.account_number").alias("account_number"),
            F.col("_first.shipment_reference_number_1").alias("shipment_reference_number_1"),
            "line_count",
            "billed_total",
        )
    )


def never_recorded(charges: DataFrame, shipments: DataFrame) -> DataFrame:
    """Billed packages the shipping system has no record of."""
    recorded = shipments.where(F.col("tracking_number").isNotNull()).select(
        F.col("tracking_number").alias("_recorded")
    ).distinct()
    packages = package_summary(charges)
    return packages.join(recorded, packages["tracking_number"] == recorded["_recorded"], "left_anti")


def unrecorded_packages(spark: SparkSession, root: str) -> DataFrame:
    return never_recorded(_charges(spark, root), _shipments(spark, root))


def package_sketches(charges: DataFrame, lg_k: int = 14) -> DataFrame:
    """A mergeable distinct-package sketch per account and invoice month.

    Sketches of different months or files combine with ``hll_union_agg``, so
    a dashboard over the full history never rescans old invoices.
    """
    return charges.groupBy("account_number", invoice_month()).agg(
        F.hll_sketch_agg("tracking_number", lg_k).alias("package_sketch"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_packages(charges: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct packages per account and invoice month.

    DataSketches HLL with ``2^lg_k`` registers: small groups are counted
    exactly (the sketch keeps a list of hashes until it fills up), large ones
    with about 0.8% standard error.
    """
    return package_sketches(charges, lg_k).select(
        "account_number",
        "invoice_month",
        F.hll_sketch_estimate("package_sketch").cast("double").alias("packages_estimate"),
        "line_count",
    )


def approx_packages_per_account(spark: SparkSession, root: str) -> DataFrame:
    return approx_packages(_charges(spark, root))


def zone_charge_quantiles(charges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and tail package totals per zone (zone of the package's first line).

    ``percentile_approx`` returns actual package totals, with a rank error of
    at most n / ``accuracy``.
    """
    packages = (
        charges.where(F.col("tracking_number").isNotNull())
        .groupBy("tracking_number")
        .agg(
            F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY).alias("total"),
            F.min_by("zone", "line_id").alias("zone"),
        )
    )
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (
        packages.groupBy("zone")
        .agg(F.count(F.lit(1)).alias("package_count"), q.alias("_q"))
        .select(
            "zone",
            "package_count",
            F.col("_q")[0].cast(MONEY).alias("p50"),
            F.col("_q")[1].cast(MONEY).alias("p90"),
            F.col("_q")[2].cast(MONEY).alias("p99"),
        )
    )


def approx_charge_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return zone_charge_quantiles(_charges(spark, root))


# Seed of the reproducible audit sample.
AUDIT_SEED = 20240101


def in_sample(key: F.Column, rate: float, seed: int) -> F.Column:
    """True for keys drawn into a sample of ``rate``, decided by the key and seed alone."""
    buckets = 1_000_000
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)) < F.lit(int(round(rate * buckets)))


def package_sample(charges: DataFrame, rate: float = 0.01, seed: int = AUDIT_SEED) -> DataFrame:
    """About ``rate`` of all billed packages, the same for the same seed on any partitioning.

    The draw happens per line before any shuffle, so only sampled packages
    are aggregated.
    """
    sampled = charges.where(F.col("tracking_number").isNotNull() & in_sample(F.col("tracking_number"), rate, seed))
    return package_summary(sampled).select("tracking_number", "account_number", "billed_total")


def audit_sample(spark: SparkSession, root: str) -> DataFrame:
    return package_sample(_charges(spark, root))


SHIPMENT_COLUMNS = [
    "shipment_id",
    "order_number",
    "tracking_number",
    "ship_date",
    "carrier_code",
    "service_code",
    "carrier_fee",
    "weight_oz",
    "store_name",
    "recipient_name",
    "exported_at",
]


def latest_first() -> F.Column:
    """Ordering key of shipment exports: the export time, then the other columns.

    The extra columns only decide between rows exported at the same instant
    with different content, so the surviving row does not depend on the
    partitioning.
    """
    return F.struct("exported_at", *[c for c in SHIPMENT_COLUMNS if c != "exported_at"])


def upsert_shipments(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a shipment export batch into the current-state table keyed by ``shipment_id``.

    A row replaces the stored one when its ``exported_at`` is later; exact
    repeats collapse, so replaying a batch changes nothing.
    """
    rows = batch.select(*SHIPMENT_COLUMNS)
    if current is not None:
        rows = current.select(*SHIPMENT_COLUMNS).unionByName(rows)
    return (
        rows.groupBy("shipment_id")
        .agg(F.max_by(F.struct(*SHIPMENT_COLUMNS), latest_first()).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in SHIPMENT_COLUMNS])
    )


def shipment_export_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every shipment after merging the export."""
    return upsert_shipments(None, _shipments(spark, root))


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and non-null count of every column, in one scan of the table."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("column_position"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.col("_rows").alias("row_count"), F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.column_position").cast("int").alias("column_position"),
        "row_count",
        F.col("e.non_null").alias("non_null"),
    )


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of all nine audit feeds."""
    from shipaudit.sources.tables import FEEDS

    out = None
    for name in FEEDS:
        p = profile(read_table(spark, root, name), name)
        out = p if out is None else out.unionByName(p)
    return out


def surcharge_rates(charges: DataFrame) -> DataFrame:
    """Surcharges per package for each zone, service and invoice month, and the change since the month before.

    A package belongs to the zone, service and month of its first shipping line;
    its surcharges count there whatever their own zone or date.  The change is
    taken from the latest earlier month that has packages.
    """
    lines = charges.where(F.col("tracking_number").isNotNull() & F.col("charge_category").isin("SHP", "ACC"))
    shipping, surcharge = F.col("charge_category") == "SHP", F.col("charge_category") == "ACC"
    origin = F.struct("zone", F.col("charge_description").alias("service"), invoice_month().alias("invoice_month"))
    packages = lines.groupBy("tracking_number").agg(
        F.min_by(F.when(shipping, origin), F.when(shipping, F.col("line_id"))).alias("origin"),
        F.sum(F.when(surcharge, F.col("net_amount"))).alias("amount"),
    )
    rates = packages.where("origin IS NOT NULL").groupBy("origin.zone", "origin.service", "origin.invoice_month").agg(
        F.count(F.lit(1)).alias("package_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("surcharge_total"),
    )
    rate = F.round(F.col("surcharge_total") / F.col("package_count"), 4).cast("decimal(18,4)")
    earlier = Window.partitionBy("zone", "service").orderBy("invoice_month")  # a row for each month
    return rates.withColumn("surcharge_per_package", rate).withColumn(
        "rate_change", (F.col("surcharge_per_package") - F.lag("surcharge_per_package").over(earlier)).cast("decimal(18,4)")
    )


def surcharge_rate_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return surcharge_rates(_charges(spark, root))
