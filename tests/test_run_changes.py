"""Changed orders between two reconciliation runs, against the full reports of both."""

import datetime as dt
from decimal import Decimal

from shipaudit.plans.reconcile import reconciliation_rows, with_fee_columns
from shipaudit.plans.run_changes import AS_OF, reconcile_run_changes
from shipaudit.sources import read_table


def outcomes(charges, shipments):
    references = {r.line_id: r.shipment_reference_number_1 for r in charges.collect()}
    orders = {}
    for row in with_fee_columns(reconciliation_rows(charges, shipments)).collect():
        name = references[row.line_id]
        orders.setdefault("nan" if name is None else name, []).append(row)
    found = {}
    for name, rows in orders.items():
        unrecorded = any(r.recorded_fee is None for r in rows)
        status = "unrecorded" if unrecorded else "mismatch" if any(r.fee_match == "No" for r in rows) else "match"
        found[name] = (status, sum(r.billed_fee for r in rows), sum(r.recorded_fee or Decimal(0) for r in rows))
    return found


def test_changes_equal_those_between_the_full_reports(spark, small):
    charges, shipments = read_table(spark, small, "charge_lines"), read_table(spark, small, "shipment_records")
    limit = f"timestamp_ntz'{AS_OF}'"
    before = outcomes(charges.where(f"received_at < {limit}"), shipments.where(f"exported_at < {limit}"))
    after = outcomes(charges, shipments)
    expected = {name: (before.get(name), outcome) for name, outcome in after.items() if before.get(name) != outcome}
    got = {
        r.order_reference: (
            (r.earlier_status, r.earlier_billed, r.earlier_recorded) if r.earlier_status else None,
            (r.later_status, r.later_billed, r.later_recorded),
        )
        for r in reconcile_run_changes(spark, small).collect()
    }
    assert got == expected and len(expected) > 10
    assert len(expected) < len(after)


def test_runs_over_the_same_rows_do_not_differ(spark, small):
    assert reconcile_run_changes(spark, small, str(dt.datetime(2100, 1, 1))).count() == 0
