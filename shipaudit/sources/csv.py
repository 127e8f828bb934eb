"""Reading headed CSV feeds as text columns.

Feeds arrive as CSV exports from spreadsheets and shipping tools: UTF-8 with
a byte-order mark, or Latin-1; fields quoted with ``"`` and inner quotes
doubled.  Every column is read as text -- identifiers keep leading zeros and
nothing is trimmed -- and only the jobs cast the measures they use.  An
empty unquoted field is missing (null); a quoted empty field ``""`` is
empty text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

# Marker that never occurs in feed text, so that only empty *unquoted*
# fields read as null while a quoted "" stays empty text.
_NULL_MARKER = "\u0000"

# Byte-order mark that spreadsheet exports put before the first header name.
_BOM = "\ufeff"

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


class MissingColumnsError(ValueError):
    """A feed lacks columns a job requires."""


def csv_reader(spark: SparkSession, encoding: str = UTF8, multi_line: bool = False) -> DataFrameReader:
    """A reader of delivered CSV: all text, nothing trimmed, inner quotes doubled."""
    return (
        spark.read.option("inferSchema", False)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
    )


def read_csv_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    encoding: str = UTF8,
    multi_line: bool = False,
    glob: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read headed CSV files as all-text columns named by the header.

    A UTF-8 byte-order mark before the first header name is dropped.
    ``multi_line`` allows line breaks inside quoted fields but makes each
    file a single split, so leave it off for feeds without them.
    """
    reader = csv_reader(spark, encoding, multi_line).option("header", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    first = df.columns[0] if df.columns else None
    if first and first.startswith(_BOM):
        df = df.withColumnRenamed(first, first.lstrip(_BOM))
    return df


def named(name: str) -> Column:
    """The column with this very name, which may hold dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, required: Iterable[str], feed: str = "feed") -> DataFrame:
    """Check that ``df`` has every required column; other columns pass through."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{feed} lacks required columns: {', '.join(missing)}")
    return df


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named text columns (measures, dates); identifiers stay text.

    Amounts may have thousands separators and a dollar sign, dates may be
    month/day/year.  Text that does not parse becomes null instead of failing
    the job.
    """

    def parsed(name: str, kind: str) -> Column:
        plain = F.col(name).try_cast(kind)
        if dict(df.dtypes)[name] != "string":
            return plain
        if kind == "date":
            return F.coalesce(plain, F.try_to_timestamp(F.trim(name), F.lit("M/d/yyyy")).cast("date"))
        if kind == "timestamp":
            return plain
        return F.coalesce(plain, F.regexp_replace(F.trim(name), "^\\$|,(?=[0-9]{3})", "").try_cast(kind))

    return df.withColumns({c: parsed(c, t) for c, t in types.items() if c in df.columns})
