"""Streaming jobs stopped and restarted between arrivals; charge rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shipaudit.streaming import (
    file_stream,
    read_daily_charges,
    read_master,
    read_package_totals,
    run_until_caught_up,
    start_daily_charges,
    start_manifest_append,
    start_package_totals,
)
from tests.test_worked_cases import packed_rows

SCHEMA = (
    "line_id long, account_number string, tracking_number string, transaction_date date, "
    "received_at timestamp_ntz, net_amount decimal(18,2)"
)


def charge_batches(spark):
    t0 = dt.datetime(2024, 3, 1, 8, 0)
    rows = [
        (1, "ACC1", "1Z01", dt.date(2024, 2, 28), t0, Decimal("10.00")),
        (2, "ACC1", "1Z01", dt.date(2024, 2, 28), t0, Decimal("2.50")),
        (3, "ACC2", "1Z02", dt.date(2024, 2, 29), t0, Decimal("7.00")),
        (4, "ACC1", None, dt.date(2024, 2, 28), t0 + dt.timedelta(days=1), Decimal("1.00")),
        (5, "ACC1", "1Z01", dt.date(2023, 11, 2), t0 + dt.timedelta(days=2), Decimal("-3.00")),
        (6, "ACC2", "1Z03", dt.date(2024, 2, 29), t0 + dt.timedelta(days=20), Decimal("4.40")),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    return df, [df.where(F.col("line_id").isin(1, 2)), df.where(F.col("line_id").isin(3, 4)), df.where(F.col("line_id") >= 5)]


def land_and_run(spark, scratch, batches, start):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    schema = batches[0].schema
    for phase in ([0, 1], [2]):
        for i in phase:
            batches[i].coalesce(1).write.mode("overwrite").parquet(f"{landing}/arrival-{i:03d}")
        run_until_caught_up(start(file_stream(spark, f"{landing}/*", schema, 1), checkpoint))


def test_package_totals_survive_a_restart(spark, scratch):
    full, batches = charge_batches(spark)
    land_and_run(spark, scratch, batches, lambda s, c: start_package_totals(s, f"{scratch}/totals", c))
    got = {r.tracking_number: (r.billed_total, r.line_count) for r in read_package_totals(spark, f"{scratch}/totals").collect()}
    assert got == {"1Z01": (Decimal("9.50"), 3), "1Z02": (Decimal("7.00"), 1), "1Z03": (Decimal("4.40"), 1)}


def test_daily_charges_count_late_lines(spark, scratch):
    full, batches = charge_batches(spark)
    land_and_run(spark, scratch, batches, lambda s, c: start_daily_charges(s, f"{scratch}/daily", c))
    got = {(r.account_number, r.transaction_date): (r.line_count, r.net_total, r.late_lines)
           for r in read_daily_charges(spark, f"{scratch}/daily").collect()}
    assert got[("ACC1", dt.date(2024, 2, 28))] == (3, Decimal("13.50"), 0)
    assert got[("ACC1", dt.date(2023, 11, 2))] == (1, Decimal("-3.00"), 1)
    assert got[("ACC2", dt.date(2024, 2, 29))] == (2, Decimal("11.40"), 1)


def test_manifest_append_is_exactly_once(spark, scratch):
    packed = packed_rows(spark)
    batches = [packed.where(F.col("manifest_row") <= 2), packed.where(F.col("manifest_row") == 3), packed.where(F.col("manifest_row") >= 4)]
    land_and_run(spark, scratch, batches, lambda s, c: start_manifest_append(s, f"{scratch}/master", c))
    # A second run over the same landing folder adds nothing.
    run_until_caught_up(start_manifest_append(file_stream(spark, f"{scratch}/landing/*", packed.schema, 1), f"{scratch}/master", f"{scratch}/checkpoint"))
    assert sorted(r.manifest_row for r in read_master(spark, f"{scratch}/master").collect()) == [1, 2, 3]
