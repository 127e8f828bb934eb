"""Delivered files as they really come: mixed layouts, odd names, repeated exports."""

from __future__ import annotations

import os

import pytest

from shipaudit import jobs
from shipaudit.jobs import normalize_manifest_files
from shipaudit.schemas import typed_feed
from shipaudit.sources import MissingColumnsError, read_report, write_report
from shipaudit.sources.ingest import load_charge_files, read_charge_table, read_ledger, rejected_files
from shipaudit.sources.versioned import publish, read_current
from tests.xlsx import workbook

def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
        out.write(text)


def test_amounts_and_dates_as_spreadsheets_write_them(spark):
    raw = spark.createDataFrame([("a", "$1,234.50", "01/05/2024")], "airbill string, shipment_total string, invoice_date string")
    row = typed_feed(raw, "express_invoice").first()
    assert (str(row.shipment_total), str(row.invoice_date)) == ("1234.50", "2024-01-05")


def _export(folder: str, orders: dict[str, str]) -> str:
    head = "market_order_id,tracking_number,markup_cost,negotiated_cost,carton_weight,class,shipped_carrier_code,carrier,is_void,date_shipped,ship_username"
    lines = [f"{order},T{order},{cost},1.00,2,x,c,c,False,2024-01-01 00:00:00,u" for order, cost in orders.items()]
    _write(folder, "export.csv", "\n".join([head, *lines]) + "\n")
    return folder


def test_exports_without_row_numbers_keep_all_orders(spark, scratch):
    master = f"{scratch}/master"
    first = _export(f"{scratch}/1", {"M1": "5.00", "M2": "6.00"})
    second = _export(f"{scratch}/2", {"M3": "7.00", "M2": "8.00"})
    load = lambda folder: normalize_manifest_files(spark, folder, f"{folder}-out", master)
    costs = lambda: {r.market_order_id: r.markup_cost for r in read_current(spark, master).collect()}
    assert (load(first), load(second)) == (1, 2)
    assert costs() == {"M1": "5.00", "M2": "8.00", "M3": "7.00"}
    load(first)  # delivered again
    assert costs() == {"M1": "5.00", "M2": "8.00", "M3": "7.00"}


def test_exports_that_number_their_rows_alike_keep_all_orders(spark, scratch):
    columns = "manifest_row long, market_order_id string, markup_cost string"
    export = lambda *rows: spark.createDataFrame([*rows], columns)
    merge = lambda rows, name: jobs.merge_into_master(spark, rows, f"{scratch}/master", name)
    costs = lambda: sorted((r.market_order_id or "", r.markup_cost) for r in read_current(spark, f"{scratch}/master").collect())
    first = export((1, "M1", "5"), (2, "M2", "6"), (3, None, "1"), (4, None, "1"))
    assert merge(first, "a") == 1
    assert merge(export((1, "M3", "7"), (2, "M1", "8")), "b") == 2
    assert costs() == [("", "1"), ("", "1"), ("M1", "8"), ("M2", "6"), ("M3", "7")]
    assert merge(first, "a") == 3  # delivered again
    assert merge(export((1, "M1", "5")), "c") == 4  # changed back
    assert costs() == [("", "1"), ("", "1"), ("M1", "5"), ("M2", "6"), ("M3", "7")]
    # A record without its master, as a run leaves it that dies between the two writes.
    publish(spark.createDataFrame([("d",)], "export string"), f"{scratch}/master/_merged_exports", 5)
    assert merge(export((1, "M4", "9")), "d") == 5 and ("M4", "9") in costs()


def test_files_with_spaces_load_and_blank_ones_are_rejected(spark, scratch):
    header = "line_id,tracking_number,shipment_reference_number_1,entered_weight,net_amount"
    _write(f"{scratch}/in", "week 1 é.csv", f"{header}\n1,T,R,2,3.50\n")
    _write(f"{scratch}/in", "blank.csv", "\n")
    result = load_charge_files(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ledger")
    assert len(result.loaded) == 1 and len(result.rejected) == 1


def test_corrected_file_replaces_the_rejected_one(spark, scratch):
    load = lambda: load_charge_files(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ledger")
    _write(f"{scratch}/in", "a.csv", "line_id\n1\n")
    assert len(load().rejected) == 1 and rejected_files(spark, f"{scratch}/ledger").count() == 1
    _write(f"{scratch}/in", "a.csv", "line_id,tracking_number,shipment_reference_number_1,entered_weight,net_amount\n1,T,R,2,3.50\n")
    os.utime(f"{scratch}/in/a.csv", (2_000_000_000, 2_000_000_000))
    assert len(load().loaded) == 1 and not load().loaded
    assert read_charge_table(spark, f"{scratch}/table").count() == 1
    assert rejected_files(spark, f"{scratch}/ledger").count() == 0 and read_ledger(spark, f"{scratch}/ledger").count() == 2


def test_line_breaks_survive_in_reports(spark, scratch):
    write_report(spark.createDataFrame([("a\nb", 1)], "note string, n int"), f"{scratch}/report")
    assert [r.note for r in read_report(spark, f"{scratch}/report").collect()] == ["a\nb"]


def test_rerating_needs_only_its_own_columns_and_keeps_the_others(spark, scratch):
    _write(f"{scratch}/orders", "o.csv", "Billing_Ref2,Pricing_Zone,Service Type ,Weight\nM1,USPS03,Ground,0.5\nN/A,USPS03,Ground,2\n")
    _write(f"{scratch}/invoice", "i.csv", "ORDER ID,Package Weight,TRACKING NUMBER,No. of pieces,Weight\nM1,1.5,T1,4,9\nM2,1,T2,5,8\n")
    _write(f"{scratch}/card", "c.csv", "Pricing_Zone,Weight,Service Type,Price\n3,8oz,Ground,$4.10\n")
    jobs.rerate_files(spark, f"{scratch}/orders", f"{scratch}/invoice", f"{scratch}/card", f"{scratch}/out")
    rows = read_report(spark, f"{scratch}/out").collect()
    assert [(r.tracking_number, r["No. of pieces"], r.reported_weight, r.total_price) for r in rows] == [
        ("`T1", "4", "9", "$4.10"), ("`T2", "5", "8", "0")]


def test_carrier_reports_gain_costs_and_keep_their_columns(spark, scratch):
    _export(f"{scratch}/manifest", {"M1": "5.00", "M2": "6.00"})
    packed = spark.read.option("header", True).csv(f"{scratch}/manifest").selectExpr("1L AS manifest_row", "*")
    master = f"{scratch}/master"
    jobs.normalize(packed).drop("class", "carrier").write.parquet(master)  # as the stream appends it
    _write(f"{scratch}/postal", "p.csv", "customMessage1,Label No.\nM1,7\nM9,8\n")
    jobs.enrich_postal_files(spark, f"{scratch}/postal", master, f"{scratch}/postal-out")
    rows = read_report(spark, f"{scratch}/postal-out").collect()
    assert [(r.custom_message1, r["Label No."], r.markup_cost, r.carton_weight) for r in rows] == [
        ("M1", "7", "5.00", "2lb"), ("M9", "8", None, "0oz")]
    _write(f"{scratch}/freight", "f.csv", "Billing_Ref2,Dock No.\nM2,1\nM2,2\nM3,3\n")
    counts = jobs.enrich_freight_files(spark, f"{scratch}/freight", master, f"{scratch}/freight-out")
    rows = read_report(spark, f"{scratch}/freight-out").collect()
    assert [(r.billing_ref2, r["Dock No."], r.markup_cost) for r in rows] == [("M2", "1", "6.00"), ("M3", "3", None)]
    assert counts == {"report": 3, "joined": 3, "deduplicated": 2}


def test_express_invoice_and_order_totals_from_files(spark, scratch):
    _export(f"{scratch}/manifest", {"M1": "5.00"})
    normalize_manifest_files(spark, f"{scratch}/manifest", f"{scratch}/manifest-out", f"{scratch}/master")
    head = ("AIRBILL #,INVOICE #,INVOICE DATE,SHIPPER REFERENCE,CONSIGNEE NAME,CONSIGNEE ATTENTION,CONSIGNEE ADDRESS 1,"
            "CONSIGNEE ADDRESS 2,CONSIGNEE CITY,CONSIGNEE STATE,CONSIGNEE ZIP CODE,CONSIGNEE COUNTRY CODE,SHIPMENT DATE,"
            "PRODUCT CODE,ZONE,BILLED WEIGHT,PIECES,DIMENSIONS,SHIPMENT TOTAL,BASE CHARGE AMOUNT")
    lines = [f"{bill},I,01/05/2024,R1,n,,,,,,,NA,,,,1,1,,{total},1" for bill, total in (("TM1", "1.50"), ("X", "2.00"))]
    _write(f"{scratch}/express", "e.csv", "\n".join([head, *lines]) + "\n")
    jobs.enrich_express_files(spark, f"{scratch}/express", f"{scratch}/master", f"{scratch}/express-out")
    rows = read_report(spark, f"{scratch}/express-out").collect()
    assert [(r.market_order_id, r.markup_cost, r.consignee_country_code) for r in rows] == [("M1", "5.00", "NA"), (None, None, "NA")]
    with open(f"{scratch}/shipments.xlsx", "wb") as out:
        out.write(workbook([["Order Number", "Tracking Number", "Carrier Fee"], [" ", "T0", "9.00"], ["R1", "T1", "3.50"]]))
    jobs.order_totals_files(spark, f"{scratch}/express", f"{scratch}/shipments.xlsx", f"{scratch}/totals")
    rows = read_report(spark, f"{scratch}/totals").collect()
    assert [(r.combined_total, r.recorded_total) for r in rows] == [("3.50", "3.50"), (None, None)]


def _wide(headings: str, tracking: str, amount: str) -> str:
    """Made-up invoice text of 82 columns, with an address of two lines."""
    cells = ["x"] * 82
    cells[15], cells[20], cells[26], cells[52], cells[68] = "O1", tracking, "NaN", amount, '"Dock 1\nHall 2"'
    return ",".join(f"{headings} {i // 2}" for i in range(82)) + "\n" + ",".join(cells) + "\n"


def test_invoices_with_different_headings_keep_all_charges(spark, scratch):
    _write(scratch, "1.csv", _wide("Column", "T1", '"$1,001.50"'))
    _write(scratch, "2.csv", _wide("Spalte", "T2", "2.00"))
    _write(scratch, "3.csv", "Net Amount,Tracking Number,Shipment Reference Number 1,Entered Weight,Site\n3.00,T3,O3,1.5,S\n")
    rows = {r.tracking_number: r for r in jobs.read_carrier_invoice(spark, scratch).collect()}
    assert {t: str(r.net_amount) for t, r in rows.items()} == {"T1": "1001.50", "T2": "2.00", "T3": "3.00"}
    assert (rows["T1"].entered_weight, rows["T1"].sender_address_line_1, rows["T3"].site) == (None, "Dock 1\nHall 2", "S")
    assert len({r.line_id for r in rows.values()}) == 3
    _write(scratch, "4.csv", "a,b\n1,2\n")
    with pytest.raises(MissingColumnsError, match="4.csv"):
        jobs.read_carrier_invoice(spark, scratch)
