"""Join helpers: null-matching enrichment joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is ever broadcast on purpose.
BROADCAST_ROW_LIMIT = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the table is proven small, else leave it to the planner.

    Larger tables fall back to a shuffled join, which AQE may still turn into
    a broadcast when the measured size allows it.
    """
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def set_apart(rows: DataFrame, added: Iterable[str]) -> DataFrame:
    """``rows`` with every column named like one in ``added`` renamed to ``reported_<name>``."""
    taken = {name.lower() for name in added}
    return rows.withColumnsRenamed({c: f"reported_{c}" for c in rows.columns if c.lower() in taken})


def enrich(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    columns: Sequence[str | Column],
    match_null_keys: bool = True,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Left-join ``columns`` of ``right`` onto ``left`` where the keys are equal.

    Every left row appears once per matching right row, and once with nulls
    when nothing matches.  With ``match_null_keys`` a missing key matches a
    missing key, as spreadsheet-style merges do (the key is wrapped in a
    one-field struct, whose missing field compares equal); without it,
    missing keys match nothing (SQL semantics).  Keys with more than
    ``max_group_rows`` rows on either side, the missing key included, are
    spread over several tasks.
    """
    from shipaudit.operators.skew import MAX_GROUP_ROWS, SALT, hot_keys, salted_join

    key = "_enrich_key"
    wrap = (lambda c: F.struct(F.col(c).alias("k"))) if match_null_keys else (lambda c: F.col(c))
    keyed = left.withColumn(key, wrap(left_on))
    r = right.select(wrap(right_on).alias(key), *[F.col(c) if isinstance(c, str) else c for c in columns])
    count = lambda df, ours, theirs: df.select(key, F.lit(ours).alias("_rows"), F.lit(theirs).alias("_other_rows"))
    sizes = count(keyed, 1, 0).unionByName(count(r, 0, 1)).groupBy(key).agg(
        F.sum("_rows").alias("_rows"), F.sum("_other_rows").alias("_other_rows")
    )
    hot = hot_keys(sizes, key, "_rows", max_group_rows or MAX_GROUP_ROWS, "_other_rows")
    return salted_join(keyed, r, key, hot, F.struct("*"), "left", F.struct("*")).drop(key, SALT)
