"""Jobs whose output is an estimate, a sample, a model or a graph: checked against exact answers."""

import duckdb
from pyspark.sql import functions as F

from shipaudit.plans import charges, clusters, models
from shipaudit.sources import read_table


def exact(sql, root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW charge_lines AS SELECT * FROM read_parquet('{root}/charge_lines.parquet')")
    con.execute(f"CREATE VIEW shipment_records AS SELECT * FROM read_parquet('{root}/shipment_records.parquet')")
    return con.execute(sql).fetchall()


def test_package_estimates_within_five_percent(spark, medium):
    got = {
        (r.account_number, r.invoice_month): (r.packages_estimate, r.line_count)
        for r in charges.approx_packages_per_account(spark, medium).collect()
    }
    truth = exact(
        "SELECT account_number, CAST(date_trunc('month', invoice_date) AS DATE), count(DISTINCT tracking_number), "
        "count(*) FROM charge_lines GROUP BY 1, 2",
        medium,
    )
    assert len(got) == len(truth)
    for account, month, n, lines in truth:
        est, line_count = got[(account, month)]
        assert line_count == lines
        assert abs(est - n) <= 0.05 * n


def test_quantiles_are_actual_totals_within_the_rank_window(spark, medium):
    rows = charges.approx_charge_quantiles(spark, medium).collect()
    totals = exact(
        "WITH p AS (SELECT tracking_number, sum(net_amount) AS t, (array_agg(zone ORDER BY line_id))[1] AS z "
        "FROM charge_lines WHERE tracking_number IS NOT NULL GROUP BY 1) SELECT z, t FROM p",
        medium,
    )
    by_zone = {}
    for z, t in totals:
        by_zone.setdefault(z, []).append(t)
    for r in rows:
        values = sorted(by_zone[r.zone])
        n = len(values)
        assert r.package_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_audit_sample_is_reproducible_and_sized(spark, medium):
    a = charges.audit_sample(spark, medium)
    b = charges.package_sample(read_table(spark, medium, "charge_lines").repartition(7))
    ids_a = sorted(r.tracking_number for r in a.collect())
    assert ids_a == sorted(r.tracking_number for r in b.collect())
    n = exact("SELECT count(DISTINCT tracking_number) FROM charge_lines", medium)[0][0]
    sd = (n * 0.01 * 0.99) ** 0.5
    assert abs(len(ids_a) - 0.01 * n) <= 4 * sd
    totals = dict(exact("SELECT tracking_number, sum(net_amount) FROM charge_lines GROUP BY 1", medium))
    for r in a.collect():
        assert r.billed_total == totals[r.tracking_number]


def test_expected_charge_beats_zone_medians(spark, medium):
    predictions = models.expected_package_charge(spark, medium)
    rows = models.shipping_rows(read_table(spark, medium, "charge_lines"))
    held = models.holdout(F.col("tracking_number"))
    med = rows.where(~held).groupBy("zone").agg(F.percentile("y", 0.5).alias("m"))
    baseline = rows.where(held).join(med, "zone", "left").select(F.avg(F.abs(F.col("y") - F.col("m")))).first()[0]
    model = predictions.select(F.avg(F.abs("residual"))).first()[0]
    assert predictions.count() == rows.where(held).count()
    assert model <= 0.8 * baseline


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for node, key in edges:
        if key in first:
            a, b = find(node), find(first[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[key] = node
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_reference_clusters_match_union_find(spark, odd):
    charges_lines = read_table(spark, odd, "charge_lines")
    shipments = read_table(spark, odd, "shipment_records")
    result = clusters.reference_clusters(spark, odd)
    spread = clusters.connected_packages(
        clusters.packages(charges_lines, shipments), clusters.package_keys(charges_lines, shipments), max_group_rows=20
    )
    got = {r.tracking_number: (r.cluster_id, r.cluster_size) for r in result.collect()}
    assert got == {r.tracking_number: (r.cluster_id, r.cluster_size) for r in spread.collect()}
    edges = exact(
        "SELECT tracking_number, 'r' || shipment_reference_number_1 FROM charge_lines "
        "WHERE tracking_number IS NOT NULL AND shipment_reference_number_1 IS NOT NULL "
        "UNION SELECT tracking_number, 'o' || order_number FROM shipment_records "
        "WHERE tracking_number IS NOT NULL AND order_number IS NOT NULL",
        odd,
    )
    nodes = [r[0] for r in exact(
        "SELECT tracking_number FROM charge_lines WHERE tracking_number IS NOT NULL "
        "UNION SELECT tracking_number FROM shipment_records WHERE tracking_number IS NOT NULL",
        odd,
    )]
    assert got == union_find(nodes, edges)


def test_clusters_are_found_on_numbers(spark, monkeypatch):
    seen = []
    find = clusters.connected_components
    monkeypatch.setattr(clusters, "connected_components", lambda edges, *rest: seen.extend(edges.dtypes) or find(edges, *rest))
    nodes = spark.createDataFrame([("1Zb",), ("1Za",), ("1ZB",), ("9",)], "tracking_number string")
    edges = spark.createDataFrame([("1Zb", "x"), ("1ZB", "x"), ("1ZB", "y"), ("1Za", "y"), ("9", "z")], "tracking_number string, key string")
    got = {tuple(r) for r in clusters.connected_packages(nodes, edges).collect()}
    assert got == {("1ZB", "1ZB", 3), ("1Za", "1ZB", 3), ("1Zb", "1ZB", 3), ("9", "9", 1)}
    assert {kind for _, kind in seen} == {"bigint"}


def test_anomaly_scores_cover_every_line(spark, small):
    scores = charges_lines = read_table(spark, small, "charge_lines")
    scored = models.anomaly_scores(charges_lines)
    assert scored.count() == scores.count()
    assert scored.where(F.col("score").isNull() & F.col("net_amount").isNotNull()).count() == 0
