"""Normalising manifest exports as they land, appending each row to the master once.

Each packed manifest row is normalised on its own (see
:mod:`shipaudit.plans.manifest`), so the stream needs no state.  The parquet
file sink records committed files in its own log next to the data, and the
checkpoint records progress, so a stop and restart at any point neither
loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shipaudit.plans.manifest import normalize

MASTER_COLUMNS = [
    "manifest_row",
    "market_order_id",
    "tracking_number",
    "markup_cost",
    "negotiated_cost",
    "carton_weight",
    "is_void",
]


def start_manifest_append(packed: DataFrame, master: str, checkpoint: str) -> StreamingQuery:
    """Append the normalised rows of arriving manifest files to ``master``."""
    return (
        normalize(packed)
        .select(*MASTER_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName("manifest_append")
        .start(master)
    )


def read_master(spark: SparkSession, master: str) -> DataFrame:
    """The manifest master: only files the sink committed are read."""
    return spark.read.parquet(master)
