"""Row positions that reproduce file order.

First and last rules (the last invoice line wins, the first shipment row
carries the fee) depend on where a row sat in its delivered file.  Spark
reads files in splits, possibly packing several small files into one task,
so file order is rebuilt explicitly from each row's file path, the start of
its split, and its place inside the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipaudit.operators import bounded_broadcast
from shipaudit.session import materialize


def with_source_order(df: DataFrame, name: str = "source_position") -> DataFrame:
    """Add ``name``: the 1-based rank of each row in (file name, line within file) order.

    ``df`` must come straight from a scan that reads each file once (it reads
    ``_metadata``).  The position does not depend on how the read was split into
    tasks.  Rows are not sorted: a split delivers its rows in file order, so only
    the splits are put in order, one row each.
    """
    split = ["_src_file", "_src_block"]
    staged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.file_block_start").alias("_src_block"),
        F.monotonically_increasing_id().alias("_src_seq"),
    )
    staged = materialize(staged.hint("rebalance"))  # or every small split would be written as a file of its own
    splits = materialize(
        staged.groupBy(*split).agg(F.min("_src_seq").alias("_src_first"), F.count(F.lit(1)).alias("_src_rows"))
    )
    before = lambda window: F.coalesce(F.sum("_src_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = splits.groupBy("_src_file").agg(F.sum("_src_rows").alias("_src_rows"))
    files = files.select("_src_file", before(Window.orderBy("_src_file")).alias("_src_earlier"))
    in_file = before(Window.partitionBy("_src_file").orderBy("_src_block"))
    shifts = splits.withColumn("_src_shift", in_file - F.col("_src_first") + 1).join(files, "_src_file")
    shifts = shifts.select(*split, (F.col("_src_shift") + F.col("_src_earlier")).alias("_src_shift"))
    placed = staged.join(bounded_broadcast(shifts), split)
    return placed.withColumn(name, F.col("_src_seq") + F.col("_src_shift")).drop(*split, "_src_seq", "_src_shift")
