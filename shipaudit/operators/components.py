"""Connected components of a graph given as a table of edges.

Large-star and small-star steps take turns.  A large-star step links each
node's larger neighbours to the least node near it, a small-star step links a
node and its smaller neighbours to the least of them.  Chains shrink
geometrically, and no node gathers its neighbours: each step is one aggregation
with partial results and one join.  Rows of a node with very many neighbours
are spread over several tasks in that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipaudit.operators.skew import MAX_GROUP_ROWS, hot_keys, salted_join
from shipaudit.session import materialize


def _star(rows: DataFrame, max_group_rows: int, take: Column | None = None) -> DataFrame:
    """Link ``b`` to the least node among ``a`` and the ``b`` beside it; ``take`` picks the rows to link."""
    least = rows.groupBy("a").agg(F.min("b").alias("_least"), F.count(F.lit(1)).alias("_size"))
    least = materialize(least)
    hot = hot_keys(least, "a", "_size", max_group_rows)
    linked = rows if take is None else rows.where(take)
    joined = salted_join(linked, least.drop("_size"), "a", hot, "b")
    return joined.select(F.col("b").alias("a"), F.least("a", "_least").alias("b"))


def connected_components(edges: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns); a component is its least node.

    Loops and repeated edges do no harm; edges with a null end are ignored.
    The table is written to the checkpoint folder after every step, so a lost
    executor repeats one step at most.
    """
    a, b = edges.columns
    start = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    links = materialize(start.where("a <> b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = materialize(_star(both, max_group_rows, F.col("b") > F.col("a")).where("a <> b").distinct())
        downward = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        tops = downward.groupBy("a").agg(F.min("b").alias("b"))
        links = materialize(_star(downward, max_group_rows).unionByName(tops).where("a <> b").distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    nodes = start.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("_root")), "node", "left").select(
        "node", F.coalesce("_root", "node").alias("component")
    )
