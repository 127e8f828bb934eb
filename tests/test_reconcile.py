from pyspark.sql import functions as F

from shipaudit.operators import ordering, with_total_before
from shipaudit.plans import reconcile
from shipaudit.plans.reconcile import reconcile_invoice, reconciliation_rows
from shipaudit.session import materialize


def test_pairs_of_a_large_order_are_not_written(spark, monkeypatch):
    written = []

    def counted(df):
        table = materialize(df)
        written.append(table.count())
        return table

    monkeypatch.setattr(reconcile, "materialize", counted)
    monkeypatch.setattr(ordering, "materialize", counted)
    monkeypatch.setattr(reconcile, "PIECE_ROWS", 7)
    lines = spark.range(1, 101).selectExpr(
        "id AS line_id", "concat('1Z', 1000 + id) AS tracking_number", "CAST(NULL AS string) AS shipment_reference_number_1",
        "1.0D AS entered_weight", "CAST(2 AS decimal(18,2)) AS net_amount",
    )
    shipments = spark.range(1, 81).selectExpr(
        "id AS shipment_id", "TIMESTAMP '2024-01-05 09:30:00' AS exported_at", "concat('1Z', 1000 + id) AS tracking_number",
        "CAST(NULL AS string) AS order_number", "CAST(id AS decimal(18,2)) AS carrier_fee",
    )
    rows = reconciliation_rows(lines, shipments).orderBy("report_row").collect()
    assert max(written) <= 100
    assert [(r.report_row, r.line_id) for r in rows] == [(i + 1, i // 80 + 1) for i in range(8000)]
    assert (rows[0].billed_fee, rows[0].recorded_fee, rows[0].order_first) == (200, 1, True)
    assert {(r.billed_fee, r.recorded_fee, r.order_first) for r in rows[1:]} == {(0, 0, False)}


def test_totals_before_a_row_run_over_all_blocks(spark):
    rows = with_total_before(spark.range(1, 51).withColumn("n", F.col("id") % 4), "id", "n", "before", block=7)
    assert {r.id: r.before for r in rows.collect()} == {i: sum(j % 4 for j in range(1, i)) for i in range(1, 51)}
