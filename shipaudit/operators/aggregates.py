"""Aggregation helpers that stay safe when one key holds a large share of rows.

All of them are single ``groupBy`` aggregations, so Spark combines partial
results map-side before the shuffle: a hot key costs one partial row per
input partition, not one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row of each key group by ``order``; null keys group together.

    ``dropDuplicates`` would keep an arbitrary row.  Here each group keeps
    the row with the least ``order`` value via ``min_by``, which aggregates
    partially before the shuffle.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = df.groupBy(*[F.col(k) for k in keys]).agg(
        F.min_by(F.struct("*"), F.struct(*order_cols)).alias("_first")
    )
    return picked.select("_first.*")


def key_counts(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def first_by(df: DataFrame, keys: Sequence[str], order: str | Column, values: Sequence[str]) -> DataFrame:
    """For each key, ``values`` of the row with the least ``order``."""
    o = F.col(order) if isinstance(order, str) else order
    agg = F.min_by(F.struct(*[F.col(v) for v in values]), o).alias("_first")
    out = df.groupBy(*keys).agg(agg)
    return out.select(*keys, *[F.col("_first")[v].alias(v) for v in values])
