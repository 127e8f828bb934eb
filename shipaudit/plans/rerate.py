"""Re-rating consolidator invoices from the rate card.

The consolidator bills each package; its order export says where the order
went (pricing zone), what it weighed and which service it used.  The rate
card prices every (zone, weight band, service).  Re-rating joins each
invoice package to its order, derives the zone number and weight band, and
looks the price up, so billed amounts can be compared with the card.

Pricing rules kept on purpose:

* the price uses the order's weight, the invoice's own weight only gets a
  displayed band (``package_weight_converted2``);
* a miss (no card row for the key, including bands above the card, zone 0
  and service names differing in case or trailing space) prices as text
  ``'0'`` with a null amount;
* when the card repeats a key, the row with the highest ``card_row`` (the
  later revision) wins.

The card is a small dimension: it is broadcast after its row count is
checked, and joined by a shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.functions import (
    MONEY,
    decimal_sum,
    dollars,
    guard_identifier,
    to_number,
    weight_band,
    zone_number,
)
from shipaudit.operators import bounded_broadcast, enrich, set_apart
from shipaudit.sources.tables import read_table

CARD_KEY = ["pricing_zone", "weight", "service_type"]

# Columns of the re-rated invoice, in order.
RERATED_COLUMNS = [
    "invoice_row",
    "invoice_number",
    "order_id",
    "tracking_number",
    "package_weight",
    "ship_date",
    "service_level",
    "billed_amount",
    "order_row",
    "pricing_zone",
    "service_type",
    "weight",
    "package_weight_converted",
    "package_weight_converted2",
    "total_price",
    "total_price_amount",
]


# Those that re-rating adds to the invoice.
ADDED_COLUMNS = RERATED_COLUMNS[RERATED_COLUMNS.index("order_row") :]


def latest_rates(card: DataFrame) -> DataFrame:
    """One price per (zone, band, service): the row with the highest ``card_row``."""
    return (
        card.groupBy(*CARD_KEY)
        .agg(F.max_by(F.struct("card_row", "price"), "card_row").alias("_latest"))
        .select(
            "pricing_zone",
            "weight",
            "service_type",
            F.col("_latest.card_row").alias("card_row"),
            F.col("_latest.price").alias("price"),
            dollars(F.col("_latest.price")).alias("price_amount"),
        )
    )


def price_lookup(rows: DataFrame, card: DataFrame, zone: str, band: str, service: str) -> DataFrame:
    """Left-join card ``price`` and ``price_amount`` on exact (zone, band, service).

    Never multiplies rows: the card is reduced to one row per key first.
    """
    rates = bounded_broadcast(
        latest_rates(card).select(
            F.col("pricing_zone").alias("_card_zone"),
            F.col("weight").alias("_card_band"),
            F.col("service_type").alias("_card_service"),
            F.col("price").alias("_card_price"),
            F.col("price_amount").alias("_card_amount"),
        )
    )
    cond = (
        (F.col(zone) == F.col("_card_zone"))
        & (F.col(band) == F.col("_card_band"))
        & (F.col(service) == F.col("_card_service"))
    )
    return rows.join(rates, cond, "left").drop("_card_zone", "_card_band", "_card_service")


def rate_lookup(orders: DataFrame, card: DataFrame) -> DataFrame:
    """Price every order by parsed zone, weight band and service; one row per order."""
    parsed = orders.select(
        "order_row",
        zone_number("pricing_zone").alias("pricing_zone"),
        F.coalesce(to_number("weight"), F.lit(0.0)).alias("weight"),
        "service_type",
    ).withColumn("band", weight_band("weight"))
    priced = price_lookup(parsed, card, "pricing_zone", "band", "service_type")
    return priced.select(
        "order_row",
        "pricing_zone",
        "weight",
        "band",
        "service_type",
        F.col("_card_price").alias("price"),
        F.col("_card_amount").alias("price_amount"),
    )


def rerate(
    invoice: DataFrame, orders: DataFrame, card: DataFrame, match_null_keys: bool = True
) -> DataFrame:
    """Re-rate each invoice package from the card by its order's zone, band and service.

    One row per invoice row and order row with ``billing_ref2 = order_id``;
    an invoice row without an order keeps one row with order columns null.
    With ``match_null_keys`` a missing order id matches a missing order id;
    without it, missing ids match nothing.  All columns of the invoice stay;
    one named like an added column becomes ``reported_<name>``.
    """
    invoice = set_apart(invoice, ADDED_COLUMNS)
    details = [
        "order_row",
        F.col("pricing_zone").alias("_zone_text"),
        "service_type",
        F.col("weight").alias("_weight_text"),
    ]
    joined = enrich(invoice, orders, "order_id", "billing_ref2", details, match_null_keys)
    parsed = joined.select(
        "*",
        zone_number("_zone_text").alias("pricing_zone"),
        F.coalesce(to_number("_weight_text"), F.lit(0.0)).alias("weight"),
    ).withColumns(
        {
            "package_weight_converted": weight_band("weight"),
            "package_weight_converted2": weight_band(to_number("package_weight")),
            "tracking_number": guard_identifier("tracking_number"),
        }
    )
    priced = price_lookup(parsed, card, "pricing_zone", "package_weight_converted", "service_type")
    return priced.withColumns(
        {
            "total_price": F.coalesce(F.col("_card_price"), F.lit("0")),
            "total_price_amount": F.col("_card_amount"),
        }
    ).drop("_zone_text", "_weight_text", "_card_price", "_card_amount")


def _feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "fulfillment_invoice"),
        read_table(spark, root, "parcel_orders"),
        read_table(spark, root, "rate_card"),
    )


def rate_card_scan(spark: SparkSession, root: str) -> DataFrame:
    """The rate card as one price per zone, band and service, later rows winning."""
    return latest_rates(read_table(spark, root, "rate_card"))


def rate_lookup_report(spark: SparkSession, root: str) -> DataFrame:
    return rate_lookup(read_table(spark, root, "parcel_orders"), read_table(spark, root, "rate_card"))


def rerate_invoice(spark: SparkSession, root: str) -> DataFrame:
    """The re-rated consolidator invoice."""
    return rerate(*_feeds(spark, root)).select(*RERATED_COLUMNS)


def rerate_invoice_strict_keys(spark: SparkSession, root: str) -> DataFrame:
    """The re-rated invoice where missing order ids match nothing."""
    return rerate(*_feeds(spark, root), match_null_keys=False).select(
        "invoice_row",
        "order_row",
        "pricing_zone",
        "service_type",
        "weight",
        "package_weight_converted",
        "package_weight_converted2",
        "total_price",
        "total_price_amount",
    )


def card_misses(rerated: DataFrame) -> DataFrame:
    """Re-rated rows the card could not price, per zone, band and service."""
    return (
        rerated.where(F.col("total_price_amount").isNull())
        .groupBy("pricing_zone", "package_weight_converted", "service_type")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum("billed_amount"), F.lit(0)).cast(MONEY).alias("billed_total"),
        )
    )


def rate_card_misses(spark: SparkSession, root: str) -> DataFrame:
    return card_misses(rerate(*_feeds(spark, root)))


def variance_by_zone(rerated: DataFrame) -> DataFrame:
    """Billed against card price per zone and service; positive means billed above the card."""
    return (
        rerated.where(F.col("total_price_amount").isNotNull() & F.col("billed_amount").isNotNull())
        .groupBy("pricing_zone", "service_type")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            decimal_sum("billed_amount").alias("billed_total"),
            decimal_sum("total_price_amount").alias("rated_total"),
        )
        .withColumn("variance", (F.col("billed_total") - F.col("rated_total")).cast(MONEY))
    )


def rerate_variance(spark: SparkSession, root: str) -> DataFrame:
    return variance_by_zone(rerate(*_feeds(spark, root)))


def order_issues(orders: DataFrame, card: DataFrame) -> DataFrame:
    """One row per (order_row, reason) for each check an order fails before re-rating.

    Reasons: ``missing_order_id``, ``missing_zone``, ``bad_zone``,
    ``missing_weight``, ``bad_weight``, ``unknown_service``,
    ``repeated_order_id``; ``value`` is the offending raw text.
    """
    services = bounded_broadcast(
        card.select(F.col("service_type").alias("_known_service")).distinct()
    )
    repeats = (
        orders.where(F.col("billing_ref2").isNotNull())
        .groupBy(F.col("billing_ref2").alias("_ref"))
        .agg(F.count(F.lit(1)).alias("_ref_rows"))
        .where("_ref_rows > 1")
    )
    checked = orders.join(services, F.col("service_type") == F.col("_known_service"), "left").join(
        repeats, F.col("billing_ref2") == F.col("_ref"), "left"
    )
    zone_rest = F.regexp_replace(F.col("pricing_zone"), r"^[A-Za-z]+", "")
    zone_ok = F.regexp_replace(zone_rest, r"^\s+|\s+$", "").rlike(r"^[+-]?[0-9]+$")
    weight = F.col("weight")

    def check(reason: str, failed, value) -> F.Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.coalesce(failed, F.lit(False)).alias("failed"),
            value.cast("string").alias("value"),
        )

    null_text = F.lit(None).cast("string")
    checks = F.array(
        check("missing_order_id", F.col("billing_ref2").isNull(), null_text),
        check("missing_zone", F.col("pricing_zone").isNull(), null_text),
        check("bad_zone", F.col("pricing_zone").isNotNull() & ~zone_ok, F.col("pricing_zone")),
        check("missing_weight", weight.isNull() | (weight == ""), null_text),
        check("bad_weight", (weight != "") & to_number(weight).isNull(), weight),
        check(
            "unknown_service",
            F.col("service_type").isNull() | F.col("_known_service").isNull(),
            F.col("service_type"),
        ),
        check("repeated_order_id", F.col("_ref").isNotNull(), F.col("billing_ref2")),
    )
    return (
        checked.select("order_row", F.explode(F.filter(checks, lambda c: c["failed"])).alias("c"))
        .select("order_row", F.col("c.reason").alias("reason"), F.col("c.value").alias("value"))
    )


def validate_parcel_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that cannot be priced as sent, one row per failed check."""
    return order_issues(read_table(spark, root, "parcel_orders"), read_table(spark, root, "rate_card"))


def quarantine_orders(orders: DataFrame, card: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into (issues, clean): clean orders failed no check and go on to re-rating."""
    issues = order_issues(orders, card)
    bad = issues.select("order_row").distinct()
    return issues, orders.join(bad, "order_row", "left_anti")


def band_mismatches(invoice: DataFrame, orders: DataFrame, card: DataFrame) -> DataFrame:
    """Re-rated packages whose invoice weight falls in another band than the order's weight.

    ``order_band_amount`` is the card price at the order's band (what
    re-rating charges); ``invoice_band_amount`` the price at the band of the
    weight the consolidator invoiced; ``price_difference`` is invoice band
    minus order band, null when either band is not on the card.
    """
    rerated = rerate(invoice, orders, card).where(
        F.col("package_weight_converted2").isNotNull()
        & (F.col("package_weight_converted2") != F.col("package_weight_converted"))
    )
    priced = price_lookup(rerated, card, "pricing_zone", "package_weight_converted2", "service_type")
    return priced.select(
        "invoice_row",
        "order_row",
        "pricing_zone",
        "service_type",
        F.col("package_weight_converted").alias("order_band"),
        F.col("package_weight_converted2").alias("invoice_band"),
        F.col("total_price_amount").alias("order_band_amount"),
        F.col("_card_amount").alias("invoice_band_amount"),
        (F.col("_card_amount") - F.col("total_price_amount")).cast(MONEY).alias("price_difference"),
    )


def rerate_band_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return band_mismatches(*_feeds(spark, root))


def cheapest_rates(card: DataFrame) -> DataFrame:
    """The lowest dollar price per (zone, band) over all services, and the first service by name that has it."""
    priced = latest_rates(card).where(F.col("price_amount").isNotNull())
    return (
        priced.groupBy(F.col("pricing_zone").alias("_card_zone"), F.col("weight").alias("_card_band"))
        .agg(F.min(F.struct("price_amount", "service_type")).alias("_cheapest"))
        .select(
            "_card_zone",
            "_card_band",
            F.col("_cheapest.price_amount").alias("_cheapest_amount"),
            F.col("_cheapest.service_type").alias("_cheapest_service"),
        )
    )


def _with_cheapest(rows: DataFrame, card: DataFrame) -> DataFrame:
    """Left-join the cheapest service for ``pricing_zone`` and ``band``; never multiplies rows."""
    same = (F.col("pricing_zone") == F.col("_card_zone")) & (F.col("band") == F.col("_card_band"))
    return rows.join(bounded_broadcast(cheapest_rates(card)), same, "left")


def service_choices(orders: DataFrame, card: DataFrame) -> DataFrame:
    """Every order's price beside that of the cheapest service for its zone and band.

    An order that already uses one of the cheapest services keeps it.
    """
    own = F.col("price_amount") == F.col("_cheapest_amount")
    return _with_cheapest(rate_lookup(orders, card), card).select(
        "order_row",
        "pricing_zone",
        "band",
        "service_type",
        "price_amount",
        F.when(own, F.col("service_type")).otherwise(F.col("_cheapest_service")).alias("cheapest_service"),
        F.col("_cheapest_amount").alias("cheapest_amount"),
        (F.col("price_amount") - F.col("_cheapest_amount")).cast(MONEY).alias("saving"),
    )


def service_choice_savings(spark: SparkSession, root: str) -> DataFrame:
    """What the cheapest service would have saved on every consolidator order."""
    return service_choices(read_table(spark, root, "parcel_orders"), read_table(spark, root, "rate_card"))


def carrier_switches(charges: DataFrame, card: DataFrame) -> DataFrame:
    """Parcel packages priced on the consolidator's card, at the cheapest service for their zone and weight.

    Zone, weight and account come from the package's first shipping line; the
    billed total includes surcharges and credits.  A package without a shipping
    line or a tracking number is left out.  One aggregation per package does
    both, so the lines are shuffled once, already combined.
    """
    first = F.when(
        F.col("charge_category") == "SHP", F.struct("line_id", "account_number", "zone", "entered_weight")
    )
    packages = (
        charges.where(F.col("tracking_number").isNotNull())
        .groupBy("tracking_number")
        .agg(F.min(first).alias("_first"), F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY).alias("billed_total"))
        .where(F.col("_first").isNotNull())
    )
    parsed = packages.select(
        "tracking_number",
        "_first.account_number",
        zone_number("_first.zone").alias("pricing_zone"),
        weight_band(F.coalesce(F.nanvl("_first.entered_weight", F.lit(0.0)), F.lit(0.0))).alias("band"),
        "billed_total",
    )
    return _with_cheapest(parsed, card).select(
        *parsed.columns,
        F.col("_cheapest_service").alias("switch_service"),
        F.col("_cheapest_amount").alias("switch_amount"),
        (F.col("billed_total") - F.col("_cheapest_amount")).cast(MONEY).alias("saving"),
    )


def carrier_switch_savings(spark: SparkSession, root: str) -> DataFrame:
    """Parcel packages that the consolidator would have shipped for less, or for more."""
    return carrier_switches(read_table(spark, root, "charge_lines"), read_table(spark, root, "rate_card"))
