"""Packages that belong together through shared order references or order numbers.

Nodes are tracking numbers seen on the invoice or in the shipment export.
A charge-line reference links all packages billed under it; a shipment
order number links all packages recorded under it.  Each key becomes a star
around its least package, so a bulk order adds one edge per package, and the
components of these edges are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.operators import MAX_GROUP_ROWS, connected_components, hot_keys, salted_join, with_position
from shipaudit.session import materialize
from shipaudit.sources.tables import read_table


def package_keys(charges: DataFrame, shipments: DataFrame) -> DataFrame:
    """Distinct (tracking_number, key) edges; references and order numbers never share a key."""
    refs = charges.where(
        F.col("tracking_number").isNotNull() & F.col("shipment_reference_number_1").isNotNull()
    ).select("tracking_number", F.struct(F.lit("ref").alias("kind"), F.col("shipment_reference_number_1").alias("value")).alias("key"))
    orders = shipments.where(F.col("tracking_number").isNotNull() & F.col("order_number").isNotNull()).select(
        "tracking_number", F.struct(F.lit("order").alias("kind"), F.col("order_number").alias("value")).alias("key")
    )
    return refs.unionByName(orders).distinct()


def packages(charges: DataFrame, shipments: DataFrame) -> DataFrame:
    return (
        charges.where(F.col("tracking_number").isNotNull()).select("tracking_number")
        .unionByName(shipments.where(F.col("tracking_number").isNotNull()).select("tracking_number"))
        .distinct()
    )


def connected_packages(nodes: DataFrame, edges: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """``tracking_number, cluster_id, cluster_size``: the least tracking number of each component.

    Keys and clusters of more than ``max_group_rows`` packages (a bulk order)
    are spread over several tasks wherever rows are joined to them.
    """
    # Packages are numbered in the order of their tracking numbers: the least number is the least package,
    # and numbers are aggregated without the sorting that texts need.
    numbered = materialize(with_position(nodes, ["tracking_number"], "node"))
    edges = materialize(edges.join(numbered, "tracking_number").select("node", "key"))
    keys = materialize(
        edges.groupBy("key").agg(F.count(F.lit(1)).alias("_size"), F.min("node").alias("first")).where("_size > 1")
    )
    hot = hot_keys(keys, "key", "_size", max_group_rows)
    stars = salted_join(edges, keys.drop("_size"), "key", hot, "node").select("node", "first")
    found = connected_components(stars, max_group_rows)
    labels = materialize(
        numbered.join(found, "node", "left").select("tracking_number", F.coalesce("component", "node").alias("cluster"))
    )
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    names = numbered.select(F.col("node").alias("cluster"), F.col("tracking_number").alias("cluster_id"))
    sizes = materialize(sizes.join(names, "cluster"))
    large = hot_keys(sizes, "cluster", "cluster_size", max_group_rows)
    return salted_join(labels, sizes, "cluster", large, "tracking_number").select(
        "tracking_number", "cluster_id", "cluster_size"
    )


def reference_clusters(spark: SparkSession, root: str) -> DataFrame:
    charges = read_table(spark, root, "charge_lines")
    shipments = read_table(spark, root, "shipment_records")
    return connected_packages(packages(charges, shipments), package_keys(charges, shipments))
