"""Connected components on chains, stars and loops."""

from __future__ import annotations

import random

from shipaudit.operators import components


def test_long_chain_needs_few_steps(spark, monkeypatch):
    order = list(range(800))
    random.Random(3).shuffle(order)
    edges = [*zip(order, order[1:]), (900, 900), (901, None), (902, 903), (903, 902)]
    steps = []
    star = components._star
    monkeypatch.setattr(components, "_star", lambda *a, **k: steps.append(1) or star(*a, **k))
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in order} | {900: 900, 902: 902, 903: 902}
    assert len(steps) / 2 < 20


def test_hot_nodes_are_spread(spark):
    edges = [(0, i) for i in range(1, 60)] + [(59, 100), (200, 201)]
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long"), max_group_rows=5).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in [*range(60), 100]} | {200: 200, 201: 200}
