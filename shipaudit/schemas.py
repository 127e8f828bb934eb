"""Feed contracts: header names as exported, required columns and measure types.

Carrier and shipping-tool exports name their columns in their own way; the
jobs use one snake_case vocabulary.  Headers are conformed by name (unknown
columns pass through untouched), then each feed's required columns are
checked and only its measures are cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipaudit.sources.cells import ORIGIN, by_heading, by_position
from shipaudit.sources.csv import cast_columns, require_columns

# Export header names and the column names the jobs use for them.
HEADER_MAP = {
    # parcel carrier invoice (workbook)
    "Account Number": "account_number",
    "Invoice Date": "invoice_date",
    "Transaction Date": "transaction_date",
    "Invoice Number": "invoice_number",
    "Lead Shipment Number": "lead_shipment_number",
    "Shipment Reference Number 1": "shipment_reference_number_1",
    "Tracking Number": "tracking_number",
    "Entered Weight": "entered_weight",
    "Billed Weight": "billed_weight",
    "Zone": "zone",
    "Net Amount": "net_amount",
    "Sender Name": "sender_name",
    "Sender Company Name": "sender_company_name",
    "Sender Address Line 1": "sender_address_line_1",
    "Sender Address Line 2": "sender_address_line_2",
    "Sender City": "sender_city",
    "Sender State": "sender_state",
    "Sender Postal": "sender_postal",
    "Sender Country": "sender_country",
    "Receiver Name": "receiver_name",
    "Receiver Company Name": "receiver_company_name",
    "Receiver Address Line 1": "receiver_address_line_1",
    "Receiver Address Line 2": "receiver_address_line_2",
    "Receiver City": "receiver_city",
    "Receiver State": "receiver_state",
    "Receiver Postal": "receiver_postal",
    "Receiver Country": "receiver_country",
    # shipping-system export
    "Order Number": "order_number",
    "Carrier Fee": "carrier_fee",
    # consolidator order export and invoice
    "Billing_Ref2": "billing_ref2",
    "Pricing_Zone": "pricing_zone",
    "Service Type ": "service_type",
    "Service Type": "service_type",
    "Weight": "weight",
    "ORDER ID": "order_id",
    "Package Weight": "package_weight",
    "TRACKING NUMBER": "tracking_number",
    # rate card
    "Price": "price",
    # postal report
    "customMessage1": "custom_message1",
    # warehouse manifest
    "MarketOrderId": "market_order_id",
    "TrackingNumber": "tracking_number",
    "MarkupCost": "markup_cost",
    "NegotiatedCost": "negotiated_cost",
    "CartonWeight": "carton_weight",
    "Class": "class",
    "ShippedCarrierCode": "shipped_carrier_code",
    "Carrier": "carrier",
    "IsVoid": "is_void",
    "DateShipped": "date_shipped",
    "ShipUsername": "ship_username",
    # express invoice
    "AIRBILL #": "airbill",
    "INVOICE #": "invoice_no",
    "INVOICE DATE": "invoice_date",
    "SHIPPER REFERENCE": "shipper_reference",
    "CONSIGNEE NAME": "consignee_name",
    "CONSIGNEE ATTENTION": "consignee_attention",
    "CONSIGNEE ADDRESS 1": "consignee_address_1",
    "CONSIGNEE ADDRESS 2": "consignee_address_2",
    "CONSIGNEE CITY": "consignee_city",
    "CONSIGNEE STATE": "consignee_state",
    "CONSIGNEE ZIP CODE": "consignee_zip_code",
    "CONSIGNEE COUNTRY CODE": "consignee_country_code",
    "SHIPMENT DATE": "shipment_date",
    "PRODUCT CODE": "product_code",
    "ZONE": "zone",
    "BILLED WEIGHT": "billed_weight",
    "PIECES": "pieces",
    "DIMENSIONS": "dimensions",
    "SHIPMENT TOTAL": "shipment_total",
    "BASE CHARGE AMOUNT": "base_charge_amount",
}

# Zero-based positions of the 26 invoice columns the reconciliation uses in a
# carrier invoice sheet of at least 82 columns, in report order.
CARRIER_INVOICE_POSITIONS = [2, 4, 11, 5, 15, 20, 26, 28, 33, 52, 66, 67, 68, 69, 70, 71, 72, 73, 74, 75, 76, 77, 78, 79, 80, 81]

# Names of those 26 columns, in the same order.
CARRIER_INVOICE_NAMES = [
    "account_number",
    "invoice_date",
    "transaction_date",
    "invoice_number",
    "shipment_reference_number_1",
    "tracking_number",
    "entered_weight",
    "billed_weight",
    "zone",
    "net_amount",
    *[f"{party}_{field}" for party in ("sender", "receiver") for field in (
        "name", "company_name", "address_line_1", "address_line_2", "city", "state", "postal", "country")],
]

# Headers of the written reconciliation report that are not those of the invoice.
FEE_HEADERS = {
    "billed_fee": "Carrier Fee(UPS)",
    "recorded_text": "Carrier Fee(SS)",
    "fee_match": "Carrier Fee Match",
    "difference": "Difference",
}

# Words that exports write for a missing value.
MISSING_WORDS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                 "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

MONEY = "decimal(18,2)"

# Per feed: columns a job cannot run without, and measure types to cast.
FEEDS = {
    "charge_lines": (
        ["tracking_number", "shipment_reference_number_1", "entered_weight", "net_amount"],
        {"line_id": "bigint", "entered_weight": "double", "billed_weight": "double", "net_amount": MONEY,
         "invoice_date": "date", "transaction_date": "date", "received_at": "timestamp_ntz"},
    ),
    "shipment_records": (
        ["tracking_number", "order_number", "carrier_fee"],
        {"shipment_id": "bigint", "carrier_fee": MONEY, "ship_date": "date", "weight_oz": "double",
         "exported_at": "timestamp_ntz"},
    ),
    "rate_card": (["pricing_zone", "weight", "service_type", "price"], {"card_row": "int", "pricing_zone": "int"}),
    "parcel_orders": (["billing_ref2", "pricing_zone", "service_type", "weight"],
                      {"order_row": "bigint", "ship_date": "date", "declared_value": MONEY}),
    "fulfillment_invoice": (["order_id", "package_weight", "tracking_number"],
                            {"invoice_row": "bigint", "ship_date": "date", "billed_amount": MONEY}),
    "packed_manifest": (["market_order_id", "tracking_number", "markup_cost", "negotiated_cost"],
                        {"manifest_row": "bigint"}),
    "postal_report": (["custom_message1"], {"report_row": "bigint", "postage_amount": MONEY, "ship_date": "date",
                                            "weight_oz": "double"}),
    "freight_report": (["billing_ref2"], {"report_row": "bigint", "ship_date": "date", "pieces": "int",
                                          "weight_lb": "double", "charge_amount": MONEY, "accessorial_amount": MONEY}),
    "express_invoice": (["airbill"], {"invoice_row": "bigint", "invoice_date": "date", "shipment_date": "date",
                                      "billed_weight": "double", "pieces": "int", "shipment_total": MONEY,
                                      "base_charge_amount": MONEY}),
}


def conform(df: DataFrame, mapping: dict[str, str] = HEADER_MAP) -> DataFrame:
    """Rename export headers to job column names; absent names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns and v not in df.columns})


def typed_feed(df: DataFrame, feed: str) -> DataFrame:
    """Conform headers, check the feed's required columns and cast its measures.

    A word for a missing value is read as missing in the required columns,
    which hold the keys; elsewhere it may be a name or a country code.
    """
    required, types = FEEDS[feed]
    conformed = require_columns(conform(df), required, feed)
    present = {c: F.when(~F.col(c).isin(MISSING_WORDS), F.col(c)) for c in required}
    return cast_columns(conformed.withColumns(present), types)


def report_headers(columns: list[str]) -> dict[str, str]:
    """The header that exports use for each of these report columns; helper columns have none."""
    headers = dict(FEE_HEADERS)
    for header, name in HEADER_MAP.items():
        headers.setdefault(name, header)  # the carrier invoice's headers come first
    return {c: headers[c] for c in columns if c in headers}


def column_name(heading: Column) -> Column:
    """The job column that an export heading stands for; headings unknown here in lower case with underscores."""
    known = F.create_map(*[F.lit(x) for pair in HEADER_MAP.items() for x in pair])
    plain = F.trim(F.regexp_replace(F.lower(heading), "[^\\p{L}\\p{N}]+", " "))
    return F.coalesce(known[heading], F.replace(plain, F.lit(" "), F.lit("_")))


def _present(column: str) -> Column:
    return F.when(~F.col(column).isin(MISSING_WORDS), F.col(column))


def conform_files(cells: DataFrame, types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """One typed table from files that differ in column order, headings, and number and date formats.

    Columns are matched by heading in each file; those without a type in
    ``types`` stay text, where words for a missing value become null.  Returns
    the rows, and a report of values that cannot be read as their column's
    type: ``source_file``, ``source_row``, ``column`` and ``value``.
    """
    text = by_heading(cells, column_name)
    measures = {c: kind for c, kind in types.items() if c in text.columns}
    text = text.withColumns({c: _present(c) for c in text.columns if c not in measures and c not in ORIGIN})
    typed = cast_columns(text.withColumn("_raw", F.struct(*[_present(c).alias(c) for c in measures])), measures)
    failed = [
        F.when(F.col(c).isNull() & F.col("_raw")[c].isNotNull(), F.struct(F.lit(c).alias("column"), F.col("_raw")[c].alias("value")))
        for c in measures
    ]
    unreadable = typed.select(*ORIGIN, F.inline(F.filter(F.array(*failed), lambda x: x.isNotNull())))
    return typed.drop("_raw"), unreadable


def positional_invoice(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The 26 reconciliation columns of carrier invoices, taken by position in each file, whatever its headings.

    Words for a missing value, NaN among them, become null in all columns.
    Returns the typed rows, and the files with too few columns, of which nothing
    is loaded.
    """
    places = dict(zip(CARRIER_INVOICE_NAMES, CARRIER_INVOICE_POSITIONS))
    text, narrow = by_position(cells, places, max(CARRIER_INVOICE_POSITIONS) + 1)
    text = text.withColumns({c: _present(c) for c in places})
    return cast_columns(text, {c: kind for c, kind in FEEDS["charge_lines"][1].items() if c in places}), narrow
