"""Joins that stay balanced when one key holds a large share of the rows.

Rows of a hot key are dealt into blocks by a well-spread column of the row
(for example its global position), and the other side's rows of that key are
copied once per block.  Where the other side can hold hot keys too, its rows
are dealt into blocks as well, and each pair of blocks meets in a task of its
own.  Only keys with more than ``max_group_rows`` rows are split; there are at
most total rows / ``max_group_rows`` of them, so their list is small and is
broadcast under a size check.  Keys below the budget join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipaudit.operators.joins import bounded_broadcast
from shipaudit.session import materialize

# Rows of one key that a single task may take in a join.
MAX_GROUP_ROWS = 2_000_000

SALT = "_salt"

# Marks rows whose key is split on the other side, so that only some of their copies can match.
COPIED = "_copied"


def hot_keys(
    stats: DataFrame, key: str, size: str, max_group_rows: int = MAX_GROUP_ROWS, other_size: str | None = None
) -> DataFrame:
    """``key, _salts`` for keys whose ``size`` exceeds the budget (size-checked broadcast).

    With ``other_size``, the key's rows on the other side of the join, keys with
    too many rows there are listed too, with their ``_other_salts``.
    """
    blocks = lambda c: F.greatest(F.ceil(F.col(c) / F.lit(max_group_rows)).cast("int"), F.lit(1))
    columns = [F.col(key).alias("_hot_key"), blocks(size).alias("_salts")]
    large = F.col(size) > max_group_rows
    if other_size:
        columns.append(blocks(other_size).alias("_other_salts"))
        large |= F.col(other_size) > max_group_rows
    # Written once: the list is read by every salted side of the join.
    hot = materialize(stats.where(large).select(*columns))
    # A list known to be empty lets the optimizer drop the joins with it.
    return hot.limit(0) if hot.isEmpty() else bounded_broadcast(hot)


def _others(hot: DataFrame) -> Column:
    return F.coalesce("_other_salts", F.lit(1)) if "_other_salts" in hot.columns else F.lit(1)


def salt_rows(rows: DataFrame, hot: DataFrame, key: str, spread: Column | str) -> DataFrame:
    """Add ``_salt``: 0 for ordinary keys, the row's block for hot keys.

    A row whose key is split on the other side gets one copy per block there.
    Rows without a key match nothing and are spread over all tasks.
    """
    s = F.xxhash64(F.col(spread) if isinstance(spread, str) else spread)
    flagged = rows.join(hot, rows[key] == hot["_hot_key"], "left")
    block = F.when(F.col("_salts").isNotNull(), F.pmod(s, F.col("_salts"))).when(F.col(key).isNull(), s)
    salted = flagged.withColumn(SALT, F.coalesce(block, F.lit(0)))
    if "_other_salts" in hot.columns:
        copies = F.sequence(F.lit(0), _others(hot) - 1)
        first = F.col(SALT) * _others(hot)
        salted = salted.withColumn(COPIED, _others(hot) > 1).withColumn(
            SALT, F.explode(F.transform(copies, lambda copy: first + copy))
        )
    return salted.drop(*hot.columns)


def replicate(other: DataFrame, hot: DataFrame, key: str, spread: Column | str | None = None) -> DataFrame:
    """Add ``_salt``: one copy per salt for hot keys, salt 0 otherwise.

    With ``spread``, a row goes to its own block of the other side only.
    """
    flagged = other.join(hot, other[key] == hot["_hot_key"], "left")
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)
    if "_other_salts" in hot.columns:
        if spread is None:
            copies = F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) * _others(hot) - 1)
        else:
            own = F.pmod(F.xxhash64(F.col(spread) if isinstance(spread, str) else spread), _others(hot))
            copies = F.transform(copies, lambda block: block * _others(hot) + own)
    return flagged.withColumn(SALT, F.explode(copies)).drop(*hot.columns)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    hot: DataFrame,
    spread: Column | str,
    how: str = "inner",
    other_spread: Column | str | None = None,
) -> DataFrame:
    """Equi-join on ``key`` with hot keys spread over several tasks; same rows as a plain join.

    Give ``other_spread`` for an inner or left join whose ``hot`` list counts
    the rows of both sides; without it, ``other`` must hold one row per key.
    """
    left = rows if SALT in rows.columns else salt_rows(rows, hot, key, spread)
    right = replicate(other, hot, key, other_spread)
    if how != "left" or other_spread is None:
        return left.join(right, [key, SALT], how)
    # A key that is split on the other side has matches there, if not in every block.
    joined = left.join(right.withColumn("_found", F.lit(True)), [key, SALT], how)
    return joined.where(F.col("_found") | ~F.col(COPIED)).drop("_found", COPIED)
