"""Monthly runs against the plain reconciliation of each run's own lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from shipaudit.plans.reconcile import (
    SHIPMENT_ORDER,
    kept_lines,
    match_orders,
    reconcile,
    repair_shipment_references,
    suffix_references,
)
from shipaudit.plans.runs import RUN_COLUMNS, publish_closed_runs, reconcile_runs, run_month
from shipaudit.sources import read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def test_lines_belong_to_the_first_run_still_open(spark):
    cases = [  # transaction, receipt, run
        ("2024-01-31", "2024-02-15 23:59:59", "2024-01-01"), ("2024-01-31", "2024-02-16 00:00:00", "2024-02-01"),
        ("2024-03-01", "2024-02-20 00:00:00", "2024-03-01"), ("2023-11-30", "2024-03-10 00:00:00", "2024-02-01"),
    ]
    rows = spark.createDataFrame(cases, "t string, r string, run string")
    typed = rows.select("run", F.to_date("t").alias("transaction_date"), F.col("r").cast("timestamp_ntz").alias("received_at"))
    found = typed.select("run", run_month().cast("string").alias("got"))
    assert all(r.run == r.got for r in found.collect())


def test_each_run_equals_a_reconciliation_of_its_lines(spark, odd):
    charges, shipments = read_table(spark, odd, "charge_lines"), read_table(spark, odd, "shipment_records")
    runs = reconcile_runs(charges, shipments).cache()
    sizes = charges.groupBy(run_month().alias("run")).count().orderBy(F.desc("count")).limit(2).collect()
    for month in [r["run"] for r in sizes]:
        own = reconcile(charges.where(run_month() == month), shipments)
        columns = [c for c in RUN_COLUMNS if c not in ("run_month", "carried")]
        assert _rows(runs.where(F.col("run_month") == month).select(*columns)) == _rows(own.select(*columns))


def test_published_runs_stay_as_they_are(spark, odd, scratch):
    charges, shipments = read_table(spark, odd, "charge_lines"), read_table(spark, odd, "shipment_records")
    months = [r[0] for r in charges.select(run_month().alias("m")).distinct().orderBy("m").limit(2).collect()]
    charges = charges.where(run_month().isin(months))
    table = f"{scratch}/runs"
    close = F.add_months(F.lit(months[0]), 1) + F.expr("INTERVAL 15 DAYS")
    day = spark.range(1).select(close.cast("date").cast("string")).first()[0]
    assert publish_closed_runs(charges, shipments, table, day) == [months[0].isoformat()]
    before = _rows(spark.read.parquet(table))
    assert publish_closed_runs(charges, shipments.limit(0), table, "2100-01-01") == [months[1].isoformat()]
    assert _rows(spark.read.parquet(table).where(F.col("run_month") == months[0])) == before
    assert publish_closed_runs(charges, shipments, table, "2100-01-01") == []


def test_shipments_are_matched_to_runs_once(spark, small):
    charges, shipments = (read_table(spark, small, name) for name in ("charge_lines", "shipment_records"))
    suffixed = suffix_references(kept_lines(charges))
    rows = match_orders(suffixed, repair_shipment_references(suffixed, shipments.select(*SHIPMENT_ORDER)))
    assert rows.count() > 0
    assert not [path for path in rows.inputFiles() if "shipment_records" in path]
