"""Which orders another reconciliation run judges differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.functions import MONEY
from shipaudit.plans.reconcile import first_rows, kept_line_filter
from shipaudit.sources.tables import read_table

AS_OF = "2025-01-01 00:00:00"
OUTCOME = ["status", "billed", "recorded"]


def run_outcomes(charges: DataFrame, shipments: DataFrame) -> DataFrame:
    """``order_reference, status, billed, recorded`` of every order as the invoice names it.

    The report splits long references and numbers the parts anew in each run,
    so its parts are put together again by the reference of their lines.  Only
    first rows carry money, so lines and shipments are never paired.
    """
    lines = charges.where(kept_line_filter()).select(
        "line_id", F.coalesce("shipment_reference_number_1", F.lit("nan")).alias("order_reference")
    )
    firsts = first_rows(charges, shipments).select(
        "line_id", "billed_fee", "recorded_fee", F.when(F.col("recorded_fee").isNull(), 2).when(F.col("fee_match") == "No", 1).alias("_fault")
    )
    fault = F.max("_fault")
    return lines.join(firsts, "line_id", "left").groupBy("order_reference").agg(
        F.when(fault == 2, "unrecorded").when(fault == 1, "mismatch").otherwise("match").alias("status"),
        F.coalesce(F.sum("billed_fee"), F.lit(0)).cast(MONEY).alias("billed"),
        F.coalesce(F.sum("recorded_fee"), F.lit(0)).cast(MONEY).alias("recorded"),
    )


def changed_orders(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Orders of the later run that the earlier one lacks or that came out differently there."""
    before = earlier.select("order_reference", F.struct(*OUTCOME).alias("_before"))
    after = later.select("order_reference", F.struct(*OUTCOME).alias("_after"))
    changed = after.join(before, "order_reference", "left").where(~F.col("_after").eqNullSafe(F.col("_before")))
    return changed.select(
        "order_reference",
        *[F.col(f"{run}.{c}").alias(f"{name}_{c}") for c in OUTCOME for run, name in (("_before", "earlier"), ("_after", "later"))],
    )


def reconcile_run_changes(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Orders whose outcome changed since the run over what had arrived before ``as_of``."""
    charges, shipments = read_table(spark, root, "charge_lines"), read_table(spark, root, "shipment_records")
    before = lambda rows, arrived: rows.where(F.col(arrived).cast("timestamp_ntz") < F.lit(as_of).cast("timestamp_ntz"))
    earlier = run_outcomes(before(charges, "received_at"), before(shipments, "exported_at"))
    return changed_orders(earlier, run_outcomes(charges, shipments))
