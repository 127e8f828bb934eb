"""The cost ledger: loading a carrier again replaces all its rows and no other carrier's."""

import datetime as dt
from decimal import Decimal

from shipaudit.plans.ledger import load_carrier, read_ledger

# Made-up postal labels and express airbills.
POSTAL = "report_row long, custom_message1 string, tracking_number string, ship_date date, postage_amount decimal(18,2)"
EXPRESS = "invoice_row long, shipper_reference string, airbill string, shipment_date date, shipment_total decimal(18,2)"
JANUARY, MARCH = dt.date(2024, 1, 31), dt.date(2024, 3, 1)


def rows(spark, ledger):
    return sorted((r.carrier, r.source_row, r.charge_month, r.amount) for r in read_ledger(spark, ledger).collect())


def test_a_smaller_feed_leaves_no_old_rows(spark, scratch):
    labels = [(1, "A", "9400", JANUARY, Decimal("4.10")), (2, None, None, MARCH, Decimal("5.00"))]
    load_carrier(spark.createDataFrame(labels, POSTAL), "postal", scratch)
    load_carrier(spark.createDataFrame([(1, "A", "7700", None, Decimal("9.00"))], EXPRESS), "express", scratch)
    express = ("express", 1, None, Decimal("9.00"))
    january = ("postal", 1, JANUARY.replace(day=1), Decimal("4.10"))
    assert rows(spark, scratch) == [express, january, ("postal", 2, MARCH, Decimal("5.00"))]
    load_carrier(spark.createDataFrame(labels[:1], POSTAL), "postal", scratch)
    assert rows(spark, scratch) == [express, january]
    load_carrier(spark.createDataFrame([], POSTAL), "postal", scratch)
    assert rows(spark, scratch) == [express]


def test_a_load_that_was_never_recorded_does_not_count(spark, scratch):
    load_carrier(spark.createDataFrame([(1, "A", "9400", MARCH, Decimal("4.10"))], POSTAL), "postal", scratch)
    before = rows(spark, scratch)
    stray = spark.createDataFrame([(7, "B", "9401", MARCH, Decimal("1.00"), MARCH)],
                                  "source_row long, order_reference string, tracking_number string, charge_date date, "
                                  "amount decimal(18,2), charge_month date")
    stray.write.partitionBy("charge_month").parquet(f"{scratch}/carrier=postal/load=stopped")
    assert rows(spark, scratch) == before


def test_no_loads_give_an_empty_ledger(spark, scratch):
    assert rows(spark, f"{scratch}/none") == []
