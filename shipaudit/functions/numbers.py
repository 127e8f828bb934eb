"""Numeric parsing, money and weight-band expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipaudit.functions.text import col_, strip

MONEY = "decimal(18,2)"

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def to_number(c: Column | str) -> Column:
    """Parse text as a double; junk, empty text, NaN and infinities become null."""
    s = strip(col_(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def zone_number(c: Column | str) -> Column:
    """Pricing zone as an integer: leading ASCII letters removed, else 0.

    ``'USPS08'`` -> 8, ``'Z11'`` -> 11, ``'5'`` -> 5, ``'LOCAL'`` or null -> 0.
    """
    rest = strip(F.regexp_replace(col_(c).cast("string"), r"^[A-Za-z]+", ""))
    return F.coalesce(F.when(rest.rlike(INTEGER_PATTERN), rest.try_cast("int")), F.lit(0))


def weight_band(pounds: Column | str) -> Column:
    """Rate-card weight band of a weight in pounds.

    Under one pound the band is whole ounces rounded up (``ceil(16x)oz``),
    otherwise whole pounds rounded up: 0 -> ``0oz``, 0.95 -> ``16oz``,
    1 -> ``1lb``, 4.2 -> ``5lb``.  Null stays null.
    """
    x = col_(pounds)
    return F.when(x < 1, F.concat(F.ceil(x * 16).cast("string"), F.lit("oz"))).when(
        x >= 1, F.concat(F.ceil(x).cast("string"), F.lit("lb"))
    )


def round_money(c: Column | str) -> Column:
    """Round half-to-even to cents as ``decimal(18,2)``."""
    return F.bround(col_(c), 2).cast(MONEY)


def dollars(c: Column | str) -> Column:
    """Value of a price text such as ``'$5.72 '``; null when it does not parse."""
    s = strip(F.regexp_replace(col_(c), r"\$", ""))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(MONEY))


def fee_match(billed: Column | str, recorded: Column | str) -> Column:
    """``'Yes'`` when both fees are present and equal to the cent, else ``'No'``."""
    return F.when(col_(billed) == col_(recorded), F.lit("Yes")).otherwise(F.lit("No"))


def fee_difference(billed: Column | str, recorded: Column | str) -> Column:
    """Recorded minus billed: negative means the carrier overbilled."""
    return round_money(col_(recorded) - col_(billed))


def recorded_text(c: Column | str) -> Column:
    """A fee as the report prints it: ``12.1``, ``0.0``, ``12.15``; null -> ``no records found``."""
    s = col_(c).cast(MONEY).cast("string")
    return F.coalesce(F.regexp_replace(s, r"(\.[0-9])0$", "$1"), F.lit("no records found"))


def decimal_sum(c: Column | str) -> Column:
    """Sum of a money column kept as ``decimal(18,2)``."""
    return F.sum(col_(c)).cast(MONEY)
