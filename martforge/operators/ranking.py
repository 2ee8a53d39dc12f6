"""Top-k feature tables and the cross-check of the two run log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IMPORTANCE_SUM_TOLERANCE = 1e-9


def top_k_features(importances: DataFrame, k: int = 30) -> DataFrame:
    """The min(k, features) most important features: rank, feature, importance.

    Ties in importance go by feature name ascending; ranks are distinct. The
    window runs over one row per feature of one model, never over data rows.
    """
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = importances.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= F.lit(int(k))).select("rank", "feature", "importance")


def audit_run_logs(history: DataFrame, importances: DataFrame) -> DataFrame:
    """Per run id in either log: in_history, importance rows, their sum and whether the run is complete."""
    runs = history.select("run_id").distinct().withColumn("in_history", F.lit(True))
    imp = importances.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("features"), F.sum("importance").alias("importance_sum")
    )
    both = runs.join(imp, "run_id", "full_outer")
    in_history = F.coalesce(F.col("in_history"), F.lit(False))
    features = F.coalesce(F.col("features"), F.lit(0)).cast("bigint")
    ok = in_history & (features >= 1) & (F.abs(F.col("importance_sum") - 1.0) <= IMPORTANCE_SUM_TOLERANCE)
    return both.select(
        "run_id", in_history.alias("in_history"), features.alias("features"), "importance_sum",
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )
