"""Shared pieces of the streaming jobs: file sources and idempotent batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch_id"


def file_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``source`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``path/batch_id=<id>``, replacing that batch only.

    A batch replayed after a restart carries the same id, so it overwrites
    its own earlier attempt instead of adding rows twice.
    """
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(BATCH)
        .mode("overwrite")
        .parquet(path)
    )


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of every key in an update log written by :func:`write_batch`."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
        .select(*keys, *[F.col("_v")[c].alias(c) for c in values])
    )


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
