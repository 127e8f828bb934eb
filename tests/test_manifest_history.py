"""The history of manifest costs over successive exports, on made-up orders."""

from shipaudit.plans.manifest_history import costs_known_at, merge_export, read_history

SCHEMA = "manifest_row long, market_order_id string, markup_cost string"


def versions(spark, history):
    rows = read_history(spark, history).collect()
    return sorted((r.market_order_id, r.version, r.from_export, r.to_export, r.markup_cost) for r in rows)


def test_versions_follow_the_exports_that_changed_an_order(spark, scratch):
    history = f"{scratch}/history"
    exports = {
        "may": [(1, "A", "1.00"), (2, "A", "2.00"), (3, "B", None), (4, None, "9.00")],
        "june": [(1, "A", "3.00"), (2, "C", "5.00")],
        "july": [(1, "A", "2.00"), (2, "B", None)],  # A is back at its first state, B was left out and is unchanged
    }
    for number, (name, rows) in enumerate(exports.items(), 1):
        assert merge_export(spark.createDataFrame(rows, SCHEMA), history, name) == number
    expected = [("A", 1, 1, 1, "2.00"), ("A", 2, 2, 2, "3.00"), ("A", 3, 3, None, "2.00"), ("B", 1, 1, None, None), ("C", 1, 2, None, "5.00")]
    assert versions(spark, history) == expected
    assert merge_export(spark.createDataFrame(exports["june"], SCHEMA), history, "june") == 2
    assert versions(spark, history) == expected
    known = {r.market_order_id: r.markup_cost for r in costs_known_at(spark, history, 2).collect()}
    assert known == {"A": "3.00", "B": None, "C": "5.00"}


def test_new_columns_and_unrecorded_merges(spark, scratch):
    history = f"{scratch}/history"
    assert merge_export(spark.createDataFrame([], SCHEMA), history, "empty") == 1
    merge_export(spark.createDataFrame([(1, "A", "1.00"), (2, "B", "1.00")], SCHEMA), history, "first")
    stray = spark.createDataFrame([("A", "7.00")], "market_order_id string, markup_cost string")
    stray.write.parquet(f"{history}/changes/merge=stopped")
    noted = spark.createDataFrame([(1, "A", "1.00", 5), (2, "B", "1.00", None)], f"{SCHEMA}, `client note` int")
    assert merge_export(noted, history, "second") == 3
    assert versions(spark, history) == [("A", 1, 2, 2, "1.00"), ("A", 2, 3, None, "1.00"), ("B", 1, 2, None, "1.00")]
