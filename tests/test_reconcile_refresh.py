"""The reconciliation kept current batch by batch equals the one over all lines received so far."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shipaudit.plans.reconcile import reconcile
from shipaudit.streaming.common import BATCH
from shipaudit.streaming.reconcile import REPORT_COLUMNS, read_published_report, refresh

CHARGES = (
    "line_id long, tracking_number string, shipment_reference_number_1 string, entered_weight double, net_amount decimal(18,2)"
)
SHIPMENTS = (
    "shipment_id long, exported_at timestamp_ntz, carrier_fee decimal(18,2), order_number string, tracking_number string"
)
# Made-up references: ones that are split, what they are split into, a short one and a missing one.
REFERENCES = ["ORDER77", "ORDER77-1", "ORDER77-2", "ORDER88", "ORDER99", "ORDER99-3", "A1", None]


def rows(report):
    return sorted(tuple(r) for r in report.select(*REPORT_COLUMNS).collect())


@pytest.fixture(scope="module")
def feeds():
    draw = random.Random(4)
    fee = lambda: Decimal(draw.randrange(100, 900)) / 100
    package = lambda: draw.choice([f"1Z{i}" for i in range(12)] + [None])
    lines = [(i, package(), draw.choice(REFERENCES), draw.choice([0.0, 1.0, None]), fee()) for i in range(36)]
    ships = [(i, None, fee(), draw.choice(REFERENCES), package()) for i in range(24)]
    return lines, ships + ships[:2]


def test_every_refresh_equals_the_whole_reconciliation(spark, scratch, feeds):
    lines, ships = feeds
    shipments = spark.createDataFrame(ships, SHIPMENTS)
    shipments.write.parquet(f"{scratch}/export-1")
    ends = [14, 20, 21, 36]
    for batch, (start, end) in enumerate(zip([0, *ends], ends)):
        for _ in range(2 if batch == 1 else 1):  # a batch may run again after a stop
            refresh(spark.createDataFrame(lines[start:end], CHARGES), batch, f"{scratch}/export-1", f"{scratch}/report")
        expected = reconcile(spark.createDataFrame(lines[:end], CHARGES), shipments)
        assert rows(read_published_report(spark, f"{scratch}/report")) == rows(expected)
    newer = shipments.withColumn("carrier_fee", (F.col("carrier_fee") + 1).cast("decimal(18,2)"))
    newer.write.parquet(f"{scratch}/export-2")
    refresh(spark.createDataFrame([], CHARGES), len(ends), f"{scratch}/export-2", f"{scratch}/report")
    expected = reconcile(spark.createDataFrame(lines, CHARGES), newer)
    assert rows(read_published_report(spark, f"{scratch}/report")) == rows(expected)


def test_a_batch_leaves_other_orders_alone(spark, scratch):
    lines = [(i, f"1Z{i}", f"ORDER{i:03d}", 1.0, Decimal("5.00")) for i in range(30)]
    spark.createDataFrame([(1, None, Decimal("5.00"), "ORDER001", "1Z1")], SHIPMENTS).write.parquet(f"{scratch}/export")
    refresh(spark.createDataFrame(lines, CHARGES), 0, f"{scratch}/export", f"{scratch}/report")
    late = [(99, "1Z1", "ORDER002", 1.0, Decimal("2.00"))]
    refresh(spark.createDataFrame(late, CHARGES), 1, f"{scratch}/export", f"{scratch}/report")
    written = spark.read.parquet(f"{scratch}/report/rows").where(F.col(BATCH) == 1)
    assert sorted(r.line_id for r in written.collect()) == [1, 2, 99]
