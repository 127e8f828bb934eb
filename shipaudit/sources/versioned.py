"""Tables that are replaced by writing a new version beside the current one.

Readers always take the newest committed version, so the previous version
stays readable until the new one has been written in full.  Used for the
manifest master and the current-state shipment table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def read_if_exists(spark: SparkSession, root: str) -> DataFrame | None:
    """The table at ``root``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(root)
    except AnalysisException as error:
        # Anything but a table that isn't there yet must stop the job, or it would start over at version 1.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def current_version(spark: SparkSession, root: str) -> int | None:
    table = read_if_exists(spark, root)
    if table is None:
        return None
    return table.agg(F.max(VERSION)).collect()[0][0]


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of the table, or None if there is none yet."""
    table = read_if_exists(spark, root)
    if table is None:
        return None
    latest = table.agg(F.max(VERSION)).collect()[0][0]
    return table.where(F.col(VERSION) == latest).drop(VERSION)


def publish(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version`` of the table under ``root``."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{VERSION}={version}")
