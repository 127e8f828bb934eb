"""Expected shipping charges and anomaly scores for charge lines.

The expected charge of a package is learned from the invoice itself: within
a service and zone, the shipping charge grows about linearly with billed
weight.  The model is a least-squares line per (service, zone), drawn towards
the line of its service, and that towards the line of all packages: the fewer
rows a group has, the more.  All lines follow from five sums per (service,
zone), one map-side-combined aggregation.

Anomaly scores rank every charge line by a robust z-score against the
median and median absolute deviation of its (account, description, zone)
group, for manual review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipaudit.operators import bounded_broadcast
from shipaudit.session import materialize
from shipaudit.sources.tables import read_table

# Share of packages held out from training, chosen by tracking number.
HOLDOUT_SHARE = 0.2
HOLDOUT_SEED = 7
# How many rows of its own a group needs to count as much as the line it is drawn towards.
PRIOR_ROWS = 4.0
SUMS = ["n", "sx", "sy", "sxx", "sxy"]


def holdout(tracking: F.Column, share: float = HOLDOUT_SHARE, seed: int = HOLDOUT_SEED) -> F.Column:
    """True for packages held out of training; depends on the tracking number alone."""
    return F.pmod(F.xxhash64(F.lit(seed), tracking), F.lit(1000)) < F.lit(int(share * 1000))


def shipping_rows(charges: DataFrame) -> DataFrame:
    """Rows the model learns from: shipping lines with package, zone and billed weight."""
    return charges.where(
        (F.col("charge_category") == "SHP")
        & F.col("tracking_number").isNotNull()
        & F.col("zone").isNotNull()
        & F.col("billed_weight").isNotNull()
    ).select(
        "line_id",
        "tracking_number",
        "zone",
        "charge_description",
        F.col("billed_weight").alias("x"),
        F.col("net_amount").cast("double").alias("y"),
    )


def _line(intercept: Column, slope: Column) -> Column:
    """The least-squares line of a row of sums, drawn towards the line given."""
    mean_x, mean_y = F.col("sx") / F.col("n"), F.col("sy") / F.col("n")
    spread = F.greatest(F.col("sxx") - F.col("sx") * mean_x, F.lit(0.0))
    b = (F.col("sxy") - F.col("sx") * mean_y + PRIOR_ROWS * slope) / (spread + PRIOR_ROWS)
    level = (F.col("sy") + PRIOR_ROWS * (intercept + slope * mean_x)) / (F.col("n") + PRIOR_ROWS)
    return F.struct((level - b * mean_x).alias("a"), b.alias("b"))


def fit_charge_model(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines (structs of ``a`` and ``b``) per (service, zone), per service, and overall (a single row)."""
    x, y = F.col("x"), F.col("y")
    values = dict(zip(SUMS, [F.lit(1.0), x, y, x * x, x * y]))
    groups = materialize(
        train.groupBy("charge_description", "zone").agg(*[F.sum(value).alias(name) for name, value in values.items()])
    )
    total = [F.sum(name).alias(name) for name in SUMS]
    overall = groups.agg(*total).where("n > 0").select(_line(F.col("sy") / F.col("n"), F.lit(0.0)).alias("overall"))
    services = groups.groupBy("charge_description").agg(*total).join(F.broadcast(overall))
    services = services.select("charge_description", _line(F.col("overall.a"), F.col("overall.b")).alias("service"))
    # Services match themselves, a missing one included.
    parent = services.withColumnRenamed("charge_description", "_service")
    zones = groups.join(parent, F.col("charge_description").eqNullSafe(F.col("_service"))).select(
        "charge_description", "zone", _line(F.col("service.a"), F.col("service.b")).alias("group")
    )
    return zones, services, overall


def predict_charges(rows: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Add ``predicted``, from the most specific line there is for each row; null without any."""
    zones, services, overall = model
    line = overall.select("overall.*").first() or (None, None)
    joined = rows.join(bounded_broadcast(services), "charge_description", "left").join(
        bounded_broadcast(zones), ["charge_description", "zone"], "left"
    )
    a, b = (
        F.coalesce(F.col(f"group.{part}"), F.col(f"service.{part}"), F.lit(value).cast("double"))
        for part, value in zip("ab", line)
    )
    return joined.withColumn("predicted", a + b * F.col("x")).drop("group", "service")


def expected_charges(charges: DataFrame) -> DataFrame:
    """Held-out shipping lines with their predicted charge and residual (billed minus predicted)."""
    rows = shipping_rows(charges)
    held = holdout(F.col("tracking_number"))
    model = fit_charge_model(rows.where(~held))
    scored = predict_charges(rows.where(held), model)
    return scored.select(
        "line_id",
        F.col("predicted").cast("double").alias("predicted"),
        (F.col("y") - F.col("predicted")).cast("double").alias("residual"),
    )


def expected_package_charge(spark: SparkSession, root: str) -> DataFrame:
    return expected_charges(read_table(spark, root, "charge_lines"))


def flag_far_packages(predictions: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Predictions whose residual exceeds ``tolerance`` dollars either way."""
    return predictions.where(F.abs(F.col("residual")) > tolerance)


# Robust z-score above which a line is marked for review.
OUTLIER_SCORE = 3.5
SCORE_GROUP = ["account_number", "charge_description", "zone"]


def _join_on_group(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join per-group statistics; missing group values match each other."""
    renamed = stats.select(*[F.col(c).alias(f"_g_{c}") for c in SCORE_GROUP], *[c for c in stats.columns if c not in SCORE_GROUP])
    cond = [rows[c].eqNullSafe(renamed[f"_g_{c}"]) for c in SCORE_GROUP]
    return rows.join(renamed, cond, "left").drop(*[f"_g_{c}" for c in SCORE_GROUP])


def anomaly_scores(charges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Every charge line with a robust z-score within its (account, description, zone) group.

    score = 0.6745 * (amount - median) / MAD; groups with no spread fall back
    to one cent.  Medians come from ``percentile_approx``, which aggregates
    map-side, so a hot group is never gathered in one task.
    """
    amount = F.col("net_amount").cast("double")
    lines = charges.select("line_id", *SCORE_GROUP, "net_amount", amount.alias("_x"))
    medians = lines.groupBy(*SCORE_GROUP).agg(F.percentile_approx("_x", 0.5, accuracy).alias("_median"))
    centred = _join_on_group(lines, medians)
    spread = centred.groupBy(*SCORE_GROUP).agg(
        F.percentile_approx(F.abs(F.col("_x") - F.col("_median")), 0.5, accuracy).alias("_mad")
    )
    scored = _join_on_group(centred, spread)
    mad = F.greatest(F.coalesce(F.col("_mad"), F.lit(0.0)), F.lit(0.01))
    score = F.lit(0.6745) * (F.col("_x") - F.col("_median")) / mad
    return scored.select(
        "line_id",
        *SCORE_GROUP,
        "net_amount",
        F.col("_median").alias("group_median"),
        score.alias("score"),
        (F.abs(score) > OUTLIER_SCORE).alias("review"),
    )


def charge_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return anomaly_scores(read_table(spark, root, "charge_lines"))
