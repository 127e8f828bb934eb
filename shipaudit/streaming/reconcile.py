"""Refreshing the reconciliation as carrier invoice files arrive.

A new charge line changes more than its own order: its package's total counts
in every order that the package has lines under, and a reference that gains a
line is split anew.  Orders are therefore kept in families, a reference with
all that it can be split into, and a batch recomputes the families that it
touches and no others.

Each micro-batch (a) appends its lines to the received lines, (b) works out the
report rows of the families it touches and writes them to a log, and (c) marks
the batch as published.  Readers take the newest published rows of each family
and number them, so they never see half a refresh.  Replayed batches overwrite
their own earlier output, and the checkpoint lets a restart resume from the
last completed batch.  A changed shipment export can change any order, so all
families are recomputed then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipaudit.functions import reference_as_text
from shipaudit.operators import hot_keys, salted_join, with_position
from shipaudit.plans.reconcile import (
    SHIPMENT_ORDER,
    kept_line_filter,
    kept_lines,
    match_orders,
    suffix_references,
    with_fee_columns,
)
from shipaudit.session import materialize
from shipaudit.sources.versioned import read_if_exists
from shipaudit.streaming.common import BATCH, write_batch

REPORT_COLUMNS = [
    "report_row",
    "tracking_number",
    "shipment_reference_number_1",
    "billed_fee",
    "recorded_fee",
    "recorded_text",
    "fee_match",
    "difference",
]



def family(reference: Column | str) -> Column:
    """What a reference and the per-line references made from it have in common."""
    return F.regexp_replace(reference, "-[0-9]+$", "")


def touched_families(received: DataFrame, shipments: DataFrame, batch: DataFrame) -> DataFrame:
    """Families whose rows the batch can change: of all lines and shipments of its packages."""
    packages = materialize(batch.select("tracking_number").dropna().distinct())
    lines = received.where(kept_line_filter()).join(packages, "tracking_number", "left_semi")
    own = shipments.join(packages, "tracking_number", "left_semi").select(family("order_number").alias("family"))
    billed = lines.select(family(reference_as_text("shipment_reference_number_1")).alias("family"))
    return billed.unionByName(own).dropna().distinct()


def family_rows(received: DataFrame, shipments: DataFrame, families: DataFrame) -> DataFrame:
    """Unnumbered report rows of the given families, with the columns that order them."""
    reference = reference_as_text("shipment_reference_number_1")
    kept = received.where(kept_line_filter()).select("line_id", "tracking_number", reference.alias("ref"))
    packages = materialize(
        kept.withColumn("family", family("ref")).join(families, "family", "left_semi").select("tracking_number").distinct()
    )
    lines = kept_lines(received.join(packages, "tracking_number", "left_semi")).withColumn("family", family("ref"))
    suffixed = suffix_references(lines.join(families, "family", "left_semi"))

    # A shipment belongs to the last line of its package, which may lie in another family, or else to its own order.
    ships = shipments.select(*SHIPMENT_ORDER, family("order_number").alias("family"))
    known = ships.join(packages, "tracking_number", "left_semi")
    others = ships.join(families, "family", "left_semi").join(packages, "tracking_number", "left_anti")
    ships = materialize(known.unionByName(others))
    last = (
        kept.join(ships.select("tracking_number").distinct(), "tracking_number", "left_semi")
        .groupBy("tracking_number")
        .agg(F.max(F.struct("ref", "line_id")).alias("_last"))
        .select("tracking_number", "_last.line_id")
    )
    mapped = ships.join(last, "tracking_number").join(suffixed.select("line_id", "final_ref"), "line_id")
    own = ships.join(last, "tracking_number", "left_anti").withColumn("final_ref", F.col("order_number"))
    matched = match_orders(suffixed, mapped.drop("line_id").unionByName(own))
    return matched.join(suffixed.select("line_id", "ref", "family"), "line_id")


def _fingerprint(shipments: DataFrame) -> str:
    content = F.sum(F.xxhash64(*SHIPMENT_ORDER).cast("decimal(20,0)"))
    return shipments.agg(F.concat_ws("/", F.count(F.lit(1)), content)).first()[0]


def refresh(batch: DataFrame, batch_id: int, shipments_path: str, root: str) -> None:
    spark = batch.sparkSession
    write_batch(batch, f"{root}/received", batch_id)
    received = spark.read.parquet(f"{root}/received").drop(BATCH)
    shipments = spark.read.parquet(shipments_path)
    export = _fingerprint(shipments)
    published = read_if_exists(spark, f"{root}/published")
    earlier = published and published.where(F.col(BATCH) < batch_id).agg(F.max_by("export", BATCH)).first()[0]
    changed = received if earlier != export else spark.read.parquet(f"{root}/received").where(F.col(BATCH) == batch_id)
    families = materialize(touched_families(received, shipments, changed))
    write_batch(families, f"{root}/families", batch_id)
    write_batch(family_rows(received, shipments, families), f"{root}/rows", batch_id)
    marker = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(export).alias("export"))
    write_batch(marker, f"{root}/published", batch_id)


def start_reconcile_refresh(lines: DataFrame, shipments_path: str, root: str, checkpoint: str) -> StreamingQuery:
    """Keep the reconciliation under ``root`` current with every batch of arriving charge lines."""
    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: refresh(df, batch_id, shipments_path, root))
        .trigger(availableNow=True)
        .queryName("reconcile_refresh")
        .start()
    )


def read_published_report(spark: SparkSession, root: str) -> DataFrame:
    """The newest published reconciliation report."""
    latest = spark.read.parquet(f"{root}/published").agg(F.max(BATCH)).first()[0]
    log = lambda name: spark.read.parquet(f"{root}/{name}").where(F.col(BATCH) <= latest)
    version = F.struct("family", BATCH)
    rows = log("rows").withColumn("version", version)
    current = log("families").groupBy("family").agg(F.max(BATCH).alias(BATCH)).select(version.alias("version"))
    sizes = rows.groupBy("version").agg(F.count(F.lit(1)).alias("size"))
    newest = salted_join(rows, current, "version", hot_keys(sizes, "version", "size"), "line_id", "left_semi")
    numbered = with_position(newest, ["ref", "tracking_number", "line_id", "ship_key", "copy"], "report_row")
    report = with_fee_columns(numbered).withColumn("shipment_reference_number_1", F.col("final_ref"))
    return report.select(*REPORT_COLUMNS)
