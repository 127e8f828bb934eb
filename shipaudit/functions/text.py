"""Text and identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that makes spreadsheet programs keep long numeric ids as text.
BACKTICK = "`"

# Text that a missing order reference takes once it is stringified, so that
# all lines without a reference pool into one order.
MISSING_REFERENCE = "nan"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (tabs and line breaks too, unlike ``trim``)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def reference_as_text(c: Column | str) -> Column:
    """An order reference as text; a missing one becomes ``'nan'``."""
    return F.coalesce(col_(c).cast("string"), F.lit(MISSING_REFERENCE))


def guard_identifier(c: Column | str) -> Column:
    """Prefix a backtick so spreadsheets keep the id as text; null stays null."""
    return F.concat(F.lit(BACKTICK), col_(c))


def guard_token(token: Column) -> Column:
    """Strip one token and add a backtick unless it already starts with one."""
    s = strip(token)
    return F.when(s.startswith(BACKTICK), s).otherwise(F.concat(F.lit(BACKTICK), s))


def guard_identifier_list(c: Column | str) -> Column:
    """Guard every comma token of a packed id list; idempotent, null stays null."""
    return F.array_join(F.transform(F.split(col_(c), ",", -1), guard_token), ",")


def splittable_reference(ref: Column | str, n: Column | str) -> Column:
    """True for a reference the reconciliation splits into per-line references.

    The reference must repeat (``n > 1``), be longer than six characters and
    contain neither ``-`` nor ``nan``.
    """
    r = col_(ref)
    return (
        (col_(n) > 1)
        & (F.length(r) > 6)
        & ~r.contains("-")
        & ~r.contains(MISSING_REFERENCE)
    )
