"""Feed readers and report writers; all feed rows here are made up for the tests."""

import os
import tracemalloc

import pytest
from pyspark.sql import functions as F

from shipaudit.sources import (
    LATIN1,
    MissingColumnsError,
    read_csv_text,
    read_report,
    require_columns,
    run_counts,
    with_source_order,
    write_report,
    write_run,
)
from shipaudit.session import materialize
from shipaudit.sources import ordering
from shipaudit.sources.ingest import load_charge_files, read_charge_table, rejected_files
from shipaudit.sources.workbook import sheet_rows
from tests.xlsx import workbook


def write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_utf8_csv_keeps_text_exactly(spark, scratch):
    write(
        f"{scratch}/orders/a.csv",
        '\ufefforder_row,billing_ref2,recipient_postal,name\r\n'
        '1,"ORD-1, rush",02134,"Zoë ""Z"" Núñez"\r\n'
        '2,,"",  padded  \r\n',
    )
    write(f"{scratch}/orders/b.csv", "\ufefforder_row,billing_ref2,recipient_postal,name\n3,ORD-3,00501,Ana\n")
    df = read_csv_text(spark, f"{scratch}/orders")
    assert df.columns == ["order_row", "billing_ref2", "recipient_postal", "name"]
    rows = {r.order_row: r for r in df.collect()}
    assert rows["1"].billing_ref2 == "ORD-1, rush" and rows["1"].recipient_postal == "02134"
    assert rows["1"].name == 'Zoë "Z" Núñez'
    assert rows["2"].billing_ref2 is None and rows["2"].recipient_postal == ""
    assert rows["2"].name == "  padded  "
    assert rows["3"].recipient_postal == "00501"


def test_latin1_csv_keeps_accents(spark, scratch):
    write(f"{scratch}/postal/a.csv", "report_row,recipient_city,recipient_zip\n1,Peñón,01234\n2,Zürich,\n", LATIN1)
    rows = sorted(read_csv_text(spark, f"{scratch}/postal", encoding=LATIN1).collect())
    assert [tuple(r) for r in rows] == [("1", "Peñón", "01234"), ("2", "Zürich", None)]


def test_required_columns_are_checked(spark, scratch):
    write(f"{scratch}/f/a.csv", "a,b,extra\n1,2,3\n")
    df = read_csv_text(spark, f"{scratch}/f")
    assert require_columns(df, ["a", "b"]).columns == ["a", "b", "extra"]
    with pytest.raises(MissingColumnsError):
        require_columns(df, ["a", "net_amount"])


def test_report_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(2, "`1Z999", "$5.72 ", "5.72", None, ""), (1, "`1Z001", "0", None, "a,\"b\"", "x")],
        "invoice_row int, tracking_number string, total_price string, amount string, note string, other string",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    write_report(df, f"{scratch}/report", order_by=["invoice_row"])
    back = read_report(spark, f"{scratch}/report").collect()
    assert [r.invoice_row for r in back] == ["1", "2"]
    r1, r2 = back
    assert r2.total_price == "$5.72 " and r2.tracking_number == "`1Z999" and r2.amount == "5.72"
    assert r2.note is None and r2.other == ""
    assert r1.note == 'a,"b"' and r1.amount is None


def test_runs_are_kept_under_their_stamps(spark, scratch):
    root = f"{scratch}/runs"
    write_run(spark.range(3).withColumn("v", F.lit("a")), root, "20240105093000")
    write_run(spark.range(5).withColumn("v", F.lit("b")), root, "20240105094500")
    write_run(spark.range(2).withColumn("v", F.lit("c")), root, "20240105093000")
    counts = {r.run_ts: r.row_count for r in run_counts(spark, root).collect()}
    assert counts == {"20240105093000": 2, "20240105094500": 5}


def test_source_order_follows_files_and_lines(spark, scratch):
    folder = f"{scratch}/lines"
    n = 0
    for f in range(3):
        body = "line_id,pad\n" + "".join(f"{n + i},{'x' * 200}\n" for i in range(2000))
        n += 2000
        write(f"{folder}/part-{f:02d}.csv", body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        rows = with_source_order(read_csv_text(spark, folder).select("line_id")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.source_position, int(r.line_id)) for r in rows) == [(i + 1, i) for i in range(n)]


def test_intermediate_tables_are_small_on_disk(spark):
    assert all(name.endswith(".zstd.parquet") for name in materialize(spark.range(10)).inputFiles())


def test_source_order_sorts_no_rows(spark, scratch, monkeypatch):
    for f in range(3):
        write(f"{scratch}/lines/part-{f}.csv", "line_id\n" + "".join(f"{100 * f + i}\n" for i in range(100)))
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", recorded)
    rows = with_source_order(read_csv_text(spark, f"{scratch}/lines")).collect()
    assert sorted((r.source_position, int(r.line_id)) for r in rows) == [(i + 1, i) for i in range(300)]
    assert plans and not any("Sort " in plan or "rangepartitioning" in plan for plan in plans)


def test_ingest_loads_once_and_rejects_incomplete_files(spark, scratch):
    landing, table, ledger = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ledger"
    header = "line_id,tracking_number,shipment_reference_number_1,entered_weight,net_amount,invoice_date,received_at,zone\n"
    write(f"{landing}/inv-1.csv", header + "1,1Z01,000123,1.5,10.00,2024-01-05,2024-01-06T10:00:00.123456,002\n2,1Z01,000123,0,2.10,2024-01-05,2024-01-06T10:00:00.123456,002\n")
    write(f"{landing}/inv-2.csv", "zone,line_id,tracking_number,shipment_reference_number_1,entered_weight,net_amount,invoice_date,received_at\n044,3,1Z02,,,-1.00,2024-01-12,2024-01-13T08:00:00.000001\n")
    write(f"{landing}/broken.csv", "line_id,tracking_number,entered_weight\n9,1Z09,1\n")
    first = load_charge_files(spark, landing, table, ledger)
    assert len(first.loaded) == 2 and len(first.rejected) == 1
    again = load_charge_files(spark, landing, table, ledger)
    assert again.loaded == [] and again.rejected == {}
    loaded = read_charge_table(spark, table)
    types = dict(loaded.dtypes)
    assert types["line_id"] == "bigint" and types["net_amount"] == "decimal(18,2)" and types["zone"] == "string"
    rows = {r.line_id: r for r in loaded.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].shipment_reference_number_1 == "000123" and rows[3].zone == "044"
    assert rows[3].received_at.microsecond == 1
    assert rejected_files(spark, ledger).count() == 1


def test_loaded_files_are_small_on_disk_and_leave_the_session_as_it_was(spark, scratch):
    write(f"{scratch}/in/a.csv", "line_id,tracking_number,shipment_reference_number_1,entered_weight,net_amount\n1,1Z1,A,1,2.50\n")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    load_charge_files(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ledger")
    assert all(name.endswith(".zstd.parquet") for name in read_charge_table(spark, f"{scratch}/table").inputFiles())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_long_sheet_is_read_row_by_row():
    content = workbook([["n"]] + [[i] for i in range(40_000)])
    tracemalloc.start()
    count = sum(1 for _ in sheet_rows(content))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 40_001
    assert peak < 1_000_000
