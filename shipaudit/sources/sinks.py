"""Writing reports: headed CSV folders and time-stamped runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.sources.csv import read_csv_text

# Timestamp text written to reports: ISO date and time with microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
RUN_STAMP_FORMAT = "%Y%m%d%H%M%S"


def csv_writer(df: DataFrame):
    """A CSV writer that keeps text exactly: no trimming, null as an empty field."""
    return (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
    )


def write_report(
    df: DataFrame,
    path: str,
    order_by: list[str] | None = None,
    mode: str = "overwrite",
    headers: dict[str, str] | None = None,
) -> None:
    """Write a report as a headed CSV folder, without index, missing values empty.

    With ``order_by`` the rows are range-partitioned on it, so the part files
    read in name order give the rows in report order.  ``headers`` names the
    columns to write, in order, with the header of each.
    """
    out = df.orderBy(*order_by) if order_by else df
    if headers:
        out = out.select(*[F.col(name).alias(header) for name, header in headers.items()])
    csv_writer(out).mode(mode).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back as text columns; values may hold line breaks."""
    return read_csv_text(spark, path, multi_line=True)


def run_stamp(ts) -> str:
    """Run stamp text of a ``datetime`` (local time of the run), e.g. ``20240105093000``."""
    return ts.strftime(RUN_STAMP_FORMAT)


def write_run(df: DataFrame, root: str, stamp: str, order_by: list[str] | None = None, headers: dict[str, str] | None = None) -> str:
    """Store one run of a report as ``root/run_ts=<stamp>``; returns the run folder.

    Only that folder is replaced, so earlier runs stay untouched and readable
    while a new run is written; a run appears when its write commits.
    """
    path = f"{root.rstrip('/')}/run_ts={stamp}"
    write_report(df, path, order_by=order_by, headers=headers)
    return path


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """All stored runs under ``root``; ``run_ts`` is the stamp text."""
    return read_csv_text(spark, root, multi_line=True).withColumn("run_ts", F.col("run_ts").cast("string"))


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_runs(spark, root).groupBy("run_ts").agg(F.count(F.lit(1)).alias("row_count"))
