"""Global row positions without a single-task window.

Several audit rules depend on a total order: the reconciliation numbers its
report rows, counts suffixes down within a reference and picks the first or
last line of a reference.  A ``row_number()`` window without ``partitionBy``
would pull every row into one task, and one partitioned by reference would
pull a hot reference (a bulk order can hold a large share of all lines) into
one task.  Instead the rows are range-partitioned on the order, numbered
inside each partition, and shifted by the row counts of the partitions
before them -- the DataFrame form of ``zipWithIndex``.  Only one count per
partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipaudit.operators.joins import bounded_broadcast
from shipaudit.session import materialize

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the record number inside the partition in the lower 33 bits.
_RECORD_BITS = 33
_RECORD_MASK = (1 << _RECORD_BITS) - 1


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order`` (ascending).

    Rows that tie on ``order`` get distinct, consecutive positions in an
    arbitrary but fixed order.  The result is checkpointed, so every later
    use of the positions sees the same numbering.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tie = "_position_tie"
    rid = "_position_rid"
    pid = "_position_pid"
    staged = df.withColumn(tie, F.monotonically_increasing_id())
    if partitions:
        staged = staged.repartitionByRange(partitions, *cols, F.col(tie))
    else:
        staged = staged.repartitionByRange(*cols, F.col(tie))
    staged = (
        staged.sortWithinPartitions(*cols, F.col(tie))
        .drop(tie)
        .withColumn(rid, F.monotonically_increasing_id())
    )
    staged = materialize(staged)
    counts = (
        staged.groupBy(F.shiftrightunsigned(F.col(rid), _RECORD_BITS).alias(pid))
        .count()
        .collect()
    )
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r[pid]):
        offsets.append((int(row[pid]), running))
        running += int(row["count"])
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{pid} long, _position_offset long")
    return (
        staged.withColumn(pid, F.shiftrightunsigned(F.col(rid), _RECORD_BITS))
        .join(F.broadcast(offset_df), pid, "left")
        .withColumn(
            name,
            F.col("_position_offset") + F.col(rid).bitwiseAND(F.lit(_RECORD_MASK)) + 1,
        )
        .drop(rid, pid, "_position_offset")
    )


def with_total_before(
    df: DataFrame, position: str, amount: str, name: str = "total_before", block: int = 100_000
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows at smaller positions, 0 for the first row.

    ``position`` numbers the rows without repeats.  They are summed in blocks of
    ``block`` positions each, and only the sums of whole blocks, one row each,
    are put in order together.
    """
    blocked = materialize(df.withColumn("_block", F.floor(F.col(position) / block)))
    before = lambda column, window: F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    sums = blocked.groupBy("_block").agg(F.sum(amount).alias("_sum"))
    earlier = sums.select("_block", before("_sum", Window.orderBy("_block")).alias("_earlier"))
    within = before(amount, Window.partitionBy("_block").orderBy(position))
    return (
        blocked.withColumn(name, within)
        .join(bounded_broadcast(earlier), "_block")
        .withColumn(name, F.col(name) + F.col("_earlier"))
        .drop("_block", "_earlier")
    )
