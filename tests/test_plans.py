"""The physical plans the jobs are written for."""

from shipaudit.plans import charges, reconcile, rerate


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_runs_without_python(spark, small):
    text = plan_text(reconcile.reconcile_invoice(spark, small))
    assert "Python" not in text and "ArrowEval" not in text


def test_rate_card_is_broadcast(spark, small):
    text = plan_text(rerate.rerate_invoice(spark, small))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_filters_and_columns_reach_the_scan(spark, small):
    text = plan_text(charges.surcharge_summary(spark, small))
    assert "PushedFilters: [IsNotNull(charge_category), EqualTo(charge_category,ACC)]" in text
    read = text.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "sender_name" not in read and "line_id" not in read and read.startswith("account_number:string")
