"""Session helpers: checkpointing and a convenience builder for local runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder the session uses, reading ``spark.checkpoint.dir``.

    On a cluster the folder must be shared by all executors (HDFS, S3, ...);
    it is taken from the session and never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a parquet table in the checkpoint folder and read it back.

    Used where later steps must see one fixed evaluation of a plan (row
    positions, shared branches) and to cut long lineages, so that a lost
    executor recomputes from the written table instead of from the scans.
    Unlike ``checkpoint()``, the plan runs once, and later readers get
    column pruning and filter pushdown on the written table.  These tables stay
    on disk until the session ends, so they are compressed more than usual.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def local_session(app_name: str = "shipaudit", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are written for.

    AQE stays on so that joins against small per-key aggregates become
    broadcasts when their measured size allows it, and so that skewed join
    partitions are split at run time.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
