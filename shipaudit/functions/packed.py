"""Expressions over comma-packed manifest cells (one token per package)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipaudit.functions.text import BACKTICK, col_, guard_token, strip

# The ten manifest columns that hold one comma-separated token per package.
PACKED_COLUMNS = [
    "tracking_number",
    "markup_cost",
    "negotiated_cost",
    "carton_weight",
    "class",
    "shipped_carrier_code",
    "carrier",
    "is_void",
    "date_shipped",
    "ship_username",
]

# Cost token that marks an unbilled package.
UNBILLED_COST = "0.00"


def split_packed(c: Column | str) -> Column:
    """Tokens of a packed cell, untrimmed; a null cell gives an empty list."""
    return F.coalesce(F.split(col_(c), ",", -1), F.array().cast("array<string>"))


def tokens_or_null(c: Column | str) -> Column:
    """Tokens of a packed cell; a null cell stays null."""
    return F.split(col_(c), ",", -1)


def is_billable_token(token: Column) -> Column:
    return strip(token) != F.lit(UNBILLED_COST)


def has_billable_token(c: Column | str) -> Column:
    """True when some token, stripped, is not exactly ``0.00``; null cells are false."""
    return F.coalesce(F.exists(tokens_or_null(c), is_billable_token), F.lit(False))


def drop_zero_costs(c: Column | str) -> Column:
    """Keep the tokens that do not strip to ``0.00``, unchanged, rejoined with commas."""
    return F.array_join(F.filter(tokens_or_null(c), is_billable_token), ",")


def last_packed_value(c: Column | str) -> Column:
    """Last token of a packed cell, unstripped; null stays null."""
    return F.try_element_at(tokens_or_null(c), F.lit(-1))


def last_guarded_token(c: Column | str) -> Column:
    """Last token, stripped, with a backtick unless it already has one."""
    return guard_token(last_packed_value(c))


def strip_guard(c: Column | str) -> Column:
    """A tracking token compared as plain text: stripped, one leading backtick removed."""
    s = strip(col_(c))
    return F.when(s.startswith(BACKTICK), F.substring(s, 2, 1 << 30)).otherwise(s)
