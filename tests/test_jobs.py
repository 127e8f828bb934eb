"""File-level jobs end to end on small made-up exports named as carriers name their columns."""

import os

from shipaudit import jobs
from shipaudit.sources import read_report, read_runs
from tests.xlsx import workbook


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_reconcile_from_exports(spark, scratch):
    write(
        f"{scratch}/ups/inv.csv",
        "\ufeffShipment Reference Number 1,Tracking Number,Entered Weight,Net Amount,Account Number,Invoice Date,"
        "Transaction Date,Invoice Number,Billed Weight,Zone\n"
        "PO1234567,1Z1,2,10.00,ACC,2024-01-05,2024-01-02,INV1,2,002\n"
        "PO1234567,1Z2,3,12.00,ACC,2024-01-05,2024-01-02,INV1,3,002\n"
        "A-1,1Z3,1,5.00,ACC,2024-01-05,2024-01-02,INV1,1,003\n"
        "A-1,1Z3,0,1.25,ACC,2024-01-05,2024-01-02,INV1,1,003\n",
    )
    os.makedirs(f"{scratch}/ss")
    with open(f"{scratch}/ss/export.xlsx", "wb") as fh:
        fh.write(workbook([["Order Number", "Tracking Number", "Carrier Fee"], ["PO1234567", "1Z1", "10.00"],
                           ["PO1234567", "1Z2", "11.00"], ["A-1", "1Z3", "6.25"]]))
    run = jobs.reconcile_files(spark, f"{scratch}/ups", f"{scratch}/ss", f"{scratch}/out", stamp="20240105093000")
    rows = read_report(spark, run).collect()
    got = [(r["Shipment Reference Number 1"], r["Carrier Fee(UPS)"], r["Carrier Fee(SS)"], r["Carrier Fee Match"]) for r in rows]
    assert got == [
        ("A-1", "6.25", "6.25", "Yes"),
        ("PO1234567-2", "10.00", "10.0", "Yes"),
        ("PO1234567-1", "12.00", "11.0", "No"),
    ]
    assert read_runs(spark, f"{scratch}/out").select("run_ts").distinct().first()[0] == "20240105093000"


def test_manifest_master_versions(spark, scratch):
    write(
        f"{scratch}/dsx/a.csv",
        "MarketOrderId,TrackingNumber,MarkupCost,NegotiatedCost,CartonWeight,Class,ShippedCarrierCode,Carrier,"
        "IsVoid,DateShipped,ShipUsername\n"
        'M1,"111,222","0.00,7.50","0.00,6.00","1.0,2.5","A,B","x,y","P,Q","False,False","d1,d2","u1,u2"\n'
        "M2,333,0.00,1.00,1,A,x,P,False,d1,u1\n",
    )
    v1 = jobs.normalize_manifest_files(spark, f"{scratch}/dsx", f"{scratch}/dsx-out", f"{scratch}/master")
    v2 = jobs.normalize_manifest_files(spark, f"{scratch}/dsx", f"{scratch}/dsx-out", f"{scratch}/master")
    assert (v1, v2) == (1, 2)
    master = jobs.read_master_table(spark, f"{scratch}/master").collect()
    assert [(r.market_order_id, r.tracking_number, r.markup_cost) for r in master] == [("M1", "`222", "7.50")]


def test_wide_invoice_sheet_is_read_by_position(spark, scratch):
    from shipaudit.jobs import read_carrier_invoice
    from shipaudit.schemas import CARRIER_INVOICE_POSITIONS

    width = 84
    header = [f"Col {i}" for i in range(width)]
    row = [None] * width
    values = {2: "ACC9", 5: "INV9", 15: "PO7654321", 20: "1Z9", 26: "2.5", 52: "8.80", 66: "Ship Desk"}
    for i, v in values.items():
        row[i] = v
    os.makedirs(f"{scratch}/wide")
    with open(f"{scratch}/wide/invoice.xlsx", "wb") as fh:
        fh.write(workbook([header, row]))
    got = read_carrier_invoice(spark, f"{scratch}/wide").first()
    assert (got.account_number, got.invoice_number, got.shipment_reference_number_1, got.tracking_number) == (
        "ACC9", "INV9", "PO7654321", "1Z9")
    assert got.entered_weight == 2.5 and str(got.net_amount) == "8.80" and got.sender_name == "Ship Desk"
    assert got.line_id == 1 and len(CARRIER_INVOICE_POSITIONS) == 26
