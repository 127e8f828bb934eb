"""What each order's packages cost according to every manifest export so far.

The manifest master holds only the newest costs.  An audit of a past month
needs those that were known then, so this table keeps a version of an order for
each export that changed it.

Each merge writes only the orders that are new or different, into a folder of
its own, which counts once the merge is recorded.  A run that dies in between
leaves the history as it was and is simply repeated.  One run may merge at a
time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shipaudit.operators import bounded_broadcast
from shipaudit.sources.versioned import read_if_exists

ORDER = "market_order_id"


def merge_export(normalized: DataFrame, history: str, export: str) -> int:
    """Add a normalised export to the history under ``history``; returns the export's number, from 1.

    ``export`` names the delivery; one that was merged before changes nothing.
    An order's state is its row with the highest ``manifest_row``; rows without
    an order id have no history.  Orders that an export leaves out keep their
    version.  Columns may come and go between exports and read as null where
    they are missing.
    """
    spark = normalized.sparkSession
    merges = read_if_exists(spark, _merges(history))
    last = 0
    if merges is not None:
        known = merges.where(F.col("export") == export).agg(F.min("from_export")).first()[0]
        if known is not None:
            return known
        last = merges.agg(F.max("from_export")).first()[0]
    stored = _changes(spark, history)
    columns = {f.name: f.dataType for f in (stored.schema if stored is not None else [])}
    columns |= {f.name: f.dataType for f in normalized.schema if f.name not in columns}
    columns = {c: kind for c, kind in columns.items() if c not in (ORDER, "manifest_row", "from_export")}
    latest = _latest(normalized.where(F.col(ORDER).isNotNull()), columns, "manifest_row", "_state")
    if stored is not None:
        before = _latest(stored, columns, "from_export", "_before")
        latest = latest.join(before, ORDER, "left").where(~F.col("_state").eqNullSafe(F.col("_before")))
    folder = f"m{uuid.uuid4().hex}"
    latest.select(ORDER, "_state.*").write.parquet(f"{history.rstrip('/')}/changes/merge={folder}")
    record = spark.range(1, numPartitions=1).select(
        F.lit(export).alias("export"), F.lit(last + 1).alias("from_export"), F.lit(folder).alias("merge")
    )
    record.write.mode("append").parquet(_merges(history))
    return last + 1


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """Every version of every order: ``version`` from 1, and the first and last export for which it held.

    ``to_export`` is null for the current version.
    """
    by_order = Window.partitionBy(ORDER).orderBy("from_export")  # at most one row for each export
    changes = _changes(spark, history)
    return changes.select(
        ORDER,
        F.row_number().over(by_order).alias("version"),
        "from_export",
        (F.lead("from_export").over(by_order) - 1).alias("to_export"),
        *[F.col(f"`{c}`") for c in changes.columns if c not in (ORDER, "from_export")],
    )


def costs_known_at(spark: SparkSession, history: str, export: int) -> DataFrame:
    """The manifest's orders as they stood after the given export."""
    versions = read_history(spark, history)
    return versions.where((F.col("from_export") <= export) & (F.coalesce("to_export", F.lit(export)) >= export))


def _latest(rows: DataFrame, columns: dict[str, DataType], order: str, name: str) -> DataFrame:
    """The last row of each order as a struct of ``columns``, those that ``rows`` lacks being null."""
    own = [(F.col(f"`{c}`") if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()]
    return rows.groupBy(ORDER).agg(F.max_by(F.struct(*own), order).alias(name))


def _merges(history: str) -> str:
    return f"{history.rstrip('/')}/_merges"


def _changes(spark: SparkSession, history: str) -> DataFrame | None:
    """All recorded changes with ``from_export``, the number of the export that brought them."""
    merges = read_if_exists(spark, _merges(history))
    if merges is None:
        return None
    rows = spark.read.option("mergeSchema", True).parquet(f"{history.rstrip('/')}/changes")
    return rows.join(bounded_broadcast(merges.select("merge", "from_export")), "merge").drop("merge")
