"""Small hand-worked cases; every identifier and amount here is made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shipaudit.functions import weight_band, zone_number
from shipaudit.plans.enrich import enrich_freight, join_freight
from shipaudit.plans.manifest import normalize
from shipaudit.plans.reconcile import reconciliation_rows, with_fee_columns

CHARGES = [
    (1, "T01", "A-100", 5.0, "10.00"),
    (2, "T01", "A-100", 0.0, "2.10"),
    (3, "T02", "A-200", 8.0, "10.99"),
    (4, "T03", "4600", 27.0, "20.00"),
    (5, "T04", "4600", 27.0, "15.50"),
    (6, "T05", "WEB0001", 31.0, "21.00"),
    (7, "T06", "WEB0001", 42.0, "22.50"),
    (8, "T07", "A-300", 3.0, "9.30"),
    (9, "T08", "A-400", 0.0, "4.00"),
    (10, None, "A-500", 1.0, "7.00"),
    (11, "T09", "A-600", 2.0, "3.00"),
    (12, "T09", "A-600", 2.0, "1.00"),
    (13, "T10", "A-700", None, "6.00"),
    (14, "T11", None, 1.0, "5.00"),
    (15, "T12", None, 1.0, "2.50"),
]
SHIPMENTS = [
    (1, "T01", "WRONG", "12.10"),
    (2, "T02", "A-200", "10.98"),
    (3, "T03", "4600", "35.50"),
    (4, "T05", "WEB0001", "21.00"),
    (5, "T06", "WEB0001", "22.50"),
    (6, "T09", "A-600", "4.00"),
    (7, "T98", "A-700", "6.00"),
    (8, "T99", "A-700", "1.00"),
    (9, "T97", "A-999", "8.00"),
    (10, "T11", "B-1", "5.00"),
]
EXPECTED = [
    ("T03", "4600", "35.50", "35.5", "Yes", "0.00"),
    ("T04", "4600", "0.00", "0.0", "Yes", "0.00"),
    ("T01", "A-100", "12.10", "12.1", "Yes", "0.00"),
    ("T02", "A-200", "10.99", "10.98", "No", "-0.01"),
    ("T07", "A-300", "9.30", "no records found", "No", None),
    ("T09", "A-600", "8.00", "4.0", "No", "-4.00"),
    ("T09", "A-600", "0.00", "0.0", "Yes", "0.00"),
    ("T10", "A-700", "6.00", "6.0", "Yes", "0.00"),
    ("T10", "A-700", "0.00", "0.0", "Yes", "0.00"),
    ("T05", "WEB0001-2", "21.00", "21.0", "Yes", "0.00"),
    ("T06", "WEB0001-1", "22.50", "22.5", "Yes", "0.00"),
    ("T11", "nan", "7.50", "5.0", "No", "-2.50"),
    ("T12", "nan", "0.00", "0.0", "Yes", "0.00"),
]


def feeds(spark):
    charges = spark.createDataFrame(
        CHARGES,
        "line_id long, tracking_number string, shipment_reference_number_1 string, "
        "entered_weight double, amount string",
    ).withColumn("net_amount", F.col("amount").cast("decimal(18,2)"))
    exported = dt.datetime(2024, 1, 5, 9, 30)
    shipments = spark.createDataFrame(
        [(i, exported, t, o, Decimal(f)) for i, t, o, f in SHIPMENTS],
        "shipment_id long, exported_at timestamp, tracking_number string, order_number string, "
        "carrier_fee decimal(18,2)",
    )
    return charges, shipments


def test_reconciliation_worked_case(spark):
    charges, shipments = feeds(spark)
    rows = with_fee_columns(reconciliation_rows(charges, shipments)).orderBy("report_row").collect()
    got = [
        (
            r.tracking_number,
            r.final_ref,
            str(r.billed_fee),
            r.recorded_text,
            r.fee_match,
            None if r.difference is None else str(r.difference),
        )
        for r in rows
    ]
    assert got == EXPECTED
    assert [r.report_row for r in rows] == list(range(1, len(EXPECTED) + 1))


def test_reconciliation_does_not_depend_on_partitioning(spark):
    charges, shipments = feeds(spark)
    base = with_fee_columns(reconciliation_rows(charges, shipments)).orderBy("report_row").collect()
    shuffled = with_fee_columns(
        reconciliation_rows(charges.repartition(5), shipments.repartition(3))
    ).orderBy("report_row").collect()
    assert base == shuffled


def test_weight_bands_and_zones(spark):
    pounds = [0.0, 0.01, 0.0625, 0.5, 0.95, 1.0, 1.01, 4.2, None]
    bands = ["0oz", "1oz", "1oz", "8oz", "16oz", "1lb", "2lb", "5lb", None]
    df = spark.createDataFrame([(p,) for p in pounds], "x double")
    assert [r[0] for r in df.select(weight_band("x")).collect()] == bands
    zones = ["USPS08", "Z11", None, "5", "LOCAL", "12"]
    zdf = spark.createDataFrame([(z,) for z in zones], "z string")
    assert [r[0] for r in zdf.select(zone_number("z")).collect()] == [8, 11, 0, 5, 0, 12]


MANIFEST_COLUMNS = (
    "manifest_row long, market_order_id string, tracking_number string, markup_cost string, "
    "negotiated_cost string, carton_weight string, class string, shipped_carrier_code string, "
    "carrier string, is_void string, date_shipped string, ship_username string"
)


def packed_rows(spark):
    rows = [
        (1, "M1", "111, 222", "0.00,7.50", "0.00,6.00", "1.0,2.5"),
        (2, "M2", "333,444", "5.00,6.00", "4.00,0.00", "0.5,0.7"),
        (3, "M3", "`555", "0.0", "0.00", None),
        (4, "M4", "666", "0.00, 0.00", "1.00", "1"),
        (5, "M5", "777", None, "1.00", "1"),
    ]
    full = [r + ("Ground,Ground", "ups,ups", "UPS,UPS", "False,True", "2024-01-01 10:00:00", "packer01") for r in rows]
    return spark.createDataFrame(full, MANIFEST_COLUMNS)


def test_manifest_normalisation_worked_case(spark):
    out = normalize(packed_rows(spark)).orderBy("manifest_row").collect()
    got = [(r.manifest_row, r.tracking_number, r.markup_cost, r.negotiated_cost, r.carton_weight) for r in out]
    assert got == [
        (1, "`222", "7.50", "6.00", "2.5"),
        (2, "`444", "5.00,6.00", "4.00", "0.7"),
        (3, "`555", "0.0", "", None),
    ]
    assert out[0].is_void == "True" and out[0].carrier == "UPS"


def test_manifest_normalisation_is_idempotent(spark):
    once = normalize(packed_rows(spark))
    twice = normalize(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_freight_dedupe_worked_case(spark):
    report = spark.createDataFrame(
        [(i + 1, ref) for i, ref in enumerate(["A", "A", "B", "C", "C"])], "report_row long, billing_ref2 string"
    )
    for c, t in [("service_type", "string"), ("pro_number", "string"), ("ship_date", "date"), ("pieces", "int"),
                 ("weight_lb", "double"), ("charge_amount", "decimal(18,2)"), ("accessorial_amount", "decimal(18,2)")]:
        report = report.withColumn(c, F.lit(None).cast(t))
    master = spark.createDataFrame(
        [(1, "A", "5.00", "4.00"), (2, "A", "5.00", "4.10"), (3, "A", "6.00", "5.00"), (4, "B", "3.00", "2.00")],
        "manifest_row long, market_order_id string, markup_cost string, negotiated_cost string",
    )
    assert join_freight(report, master).count() == 9
    got = sorted(
        (r.report_row, r.billing_ref2, r.markup_cost, r.manifest_row)
        for r in enrich_freight(report, master).collect()
    )
    assert got == [(1, "A", "5.00", 1), (1, "A", "6.00", 3), (3, "B", "3.00", 4), (4, "C", None, None)]


def test_hot_references_spread_over_tasks_give_the_same_report(spark):
    charges, shipments = feeds(spark)
    plain = with_fee_columns(reconciliation_rows(charges, shipments)).orderBy("report_row").collect()
    spread = with_fee_columns(reconciliation_rows(charges, shipments, max_group_rows=1)).orderBy("report_row").collect()
    assert plain == spread


def test_repeated_lines_flag_every_copy_after_the_first(spark):
    from shipaudit.plans.charges import repeated_lines

    # Made-up lines: three copies of one charge (one pair differing only by a null), and a distinct line.
    rows = [(5, "1Z1", None, "1.00"), (2, "1Z1", None, "1.00"), (9, "1Z1", None, "1.00"), (3, "1Z1", "x", "1.00"), (4, None, None, None)]
    df = spark.createDataFrame(rows, "line_id long, tracking_number string, note string, amount string")
    assert sorted(r.line_id for r in repeated_lines(df.repartition(3)).collect()) == [5, 9]
    assert sorted(r.line_id for r in repeated_lines(df, max_group_rows=1).collect()) == [5, 9]


def test_enrich_with_hot_and_missing_keys_spread_matches_plain_join(spark):
    from shipaudit.operators import enrich

    # Made-up report rows: one hot order id, missing ids on both sides, an unknown id.
    left = spark.createDataFrame(
        [(i, "HOT") for i in range(12)] + [(100, None), (101, None), (102, "Z"), (103, "B")],
        "report_row int, order_id string",
    )
    right = spark.createDataFrame(
        [("HOT", "1.00"), ("HOT", "2.00"), (None, "9.00"), ("B", "3.00")], "order_id string, cost string"
    )
    for nulls in (True, False):
        plain = sorted(map(tuple, enrich(left, right, "order_id", "order_id", ["cost"], nulls).collect()), key=str)
        spread = sorted(
            map(tuple, enrich(left, right, "order_id", "order_id", ["cost"], nulls, max_group_rows=2).collect()), key=str
        )
        assert plain == spread
    with_nulls = enrich(left, right, "order_id", "order_id", ["cost"], True, max_group_rows=2)
    assert with_nulls.count() == 12 * 2 + 2 + 1 + 1
    assert sorted(r.cost for r in with_nulls.where("report_row = 100").collect()) == ["9.00"]


def test_keys_hot_on_either_side_spread_give_the_plain_join(spark):
    from shipaudit.operators import enrich

    # Made-up rows: ids with many rows on the left, on the right, on both sides and on one side alone.
    ids = lambda sizes: [(i, k) for k, n in sizes.items() for i in range(n)]
    left = spark.createDataFrame(ids({"L": 9, "R": 2, "B": 7, "only": 8, None: 5}), "row int, id string")
    right = spark.createDataFrame(ids({"L": 1, "R": 9, "B": 6, "other": 8, None: 4}), "cost int, id string")
    for nulls, missing in ((True, 5 * 4), (False, 5)):
        plain = enrich(left, right, "id", "id", ["cost"], nulls)
        assert plain.count() == 9 + 2 * 9 + 7 * 6 + 8 + missing
        for budget in (1, 3):
            spread = enrich(left, right, "id", "id", ["cost"], nulls, max_group_rows=budget)
            assert spread.columns == plain.columns
            assert sorted(map(tuple, spread.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
