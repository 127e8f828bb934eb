"""Loading the audit feeds stored as parquet tables under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Feeds the audit jobs read, one parquet table each.
FEEDS = [
    "charge_lines",
    "shipment_records",
    "rate_card",
    "parcel_orders",
    "fulfillment_invoice",
    "packed_manifest",
    "postal_report",
    "freight_report",
    "express_invoice",
]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``root``; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(root, name))
