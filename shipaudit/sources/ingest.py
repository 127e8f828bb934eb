"""Loading delivered carrier invoice files into the typed charge-line table.

Invoice files land in a folder, one headed CSV per invoice.  A load run

1. lists the files and skips those the ledger already records; a file that is
   delivered again under its name, say corrected, replaces the first one,
2. reads the new files' cells and rejects, whole, any file whose headings lack
   a required column (the ledger records why),
3. combines the accepted files by heading, casts the measures (identifiers stay
   text, so leading zeros survive) and
4. writes each file's rows into its own partition of the table with dynamic
   partition overwrite, then appends the files to the ledger.

Step 4 is idempotent per file: if a run dies after writing rows but before
the ledger append, the rerun rewrites the same partitions instead of adding
rows twice.  Listing and headers are one row per file; no data row passes
through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.operators import bounded_broadcast
from shipaudit.session import materialize
from shipaudit.sources.cells import ORIGIN, by_heading, csv_cells, headings
from shipaudit.sources.csv import cast_columns
from shipaudit.sources.versioned import read_if_exists

# Columns a charge-line file must have to be loaded.
CHARGE_REQUIRED = ["line_id", "tracking_number", "shipment_reference_number_1", "entered_weight", "net_amount"]

# Measures and dates cast on load; every other column stays text.
CHARGE_TYPES = {
    "line_id": "bigint",
    "entered_weight": "double",
    "billed_weight": "double",
    "net_amount": "decimal(18,2)",
    "invoice_date": "date",
    "transaction_date": "date",
    "received_at": "timestamp_ntz",
}

LEDGER_SCHEMA = "path string, status string, detail string, modified timestamp, loaded_at timestamp"
_PARTITION = "source_file_id"
_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass
class LoadResult:
    loaded: list[str]
    rejected: dict[str, list[str]]


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    entries = read_if_exists(spark, ledger)
    return spark.createDataFrame([], LEDGER_SCHEMA) if entries is None else entries


def list_files(spark: SparkSession, landing: str, glob: str = "*.csv") -> DataFrame:
    """Paths of the files under ``landing`` (file contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(landing)
        .select("path", F.col("modificationTime").alias("modified"))
    )


def _write_files(rows: DataFrame, table: str) -> None:
    """Replace the partitions of the files that ``rows`` come from.

    A task reads one delivered file after the other, so it keeps their partitions
    open instead of sorting all its rows by file first.
    """
    conf = rows.sparkSession.conf
    previous = conf.get(_OPEN_WRITERS)
    conf.set(_OPEN_WRITERS, "32")
    try:
        (
            rows.write.option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(_PARTITION)
            .mode("overwrite")
            .parquet(table)
        )
    finally:
        conf.set(_OPEN_WRITERS, previous)


def load_charge_files(
    spark: SparkSession,
    landing: str,
    table: str,
    ledger: str,
    required: list[str] = CHARGE_REQUIRED,
    types: dict[str, str] = CHARGE_TYPES,
) -> LoadResult:
    """Load every new charge file under ``landing`` into ``table``; record it in ``ledger``."""
    known = read_ledger(spark, ledger).select("path", "modified")
    unseen = list_files(spark, landing).join(known, ["path", "modified"], "left_anti")
    new = {r["path"]: r["modified"] for r in unseen.collect()}
    if not new:
        return LoadResult([], {})
    cells = csv_cells(spark, list(new), glob=None)
    lacking = F.array_except(F.array(*map(F.lit, required)), "headings").alias("lacking")
    files = materialize(headings(cells).select("source_file", lacking))
    # A file without any heading has no row here and lacks all columns.
    found = {unquote(r["source_file"]): r["lacking"] for r in files.collect()}
    rejected = {path: found.get(path, required) for path in new if found.get(path, required)}
    accepted = [path for path in new if path not in rejected]
    if accepted:
        complete = bounded_broadcast(files.where(F.size("lacking") == 0))
        rows = cast_columns(by_heading(cells.join(complete, "source_file", "left_semi")), types)
        _write_files(rows.withColumn(_PARTITION, F.sha1("source_file")).drop(*ORIGIN), table)
    entries = [(p, "loaded", None, new[p]) for p in accepted] + [
        (p, "rejected", "missing columns: " + ", ".join(m), new[p]) for p, m in rejected.items()
    ]
    (
        spark.createDataFrame(entries, "path string, status string, detail string, modified timestamp")
        .withColumn("loaded_at", F.current_timestamp())
        .write.mode("append")
        .parquet(ledger)
    )
    return LoadResult(accepted, rejected)


def read_charge_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded charge lines (without the per-file partition column)."""
    return spark.read.parquet(table).drop(_PARTITION)


def rejected_files(spark: SparkSession, ledger: str) -> DataFrame:
    """Files whose last delivery was rejected."""
    entries = read_ledger(spark, ledger)
    last = entries.groupBy("path").agg(F.max_by(F.struct("*"), "loaded_at").alias("entry"))
    return last.select("entry.*").where(F.col("status") == "rejected")
