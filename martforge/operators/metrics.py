"""Regression scores and residuals.

RMSE is taken on the sales scale (labels and predictions back-transformed
with expm1) and R² on the log scale, in one aggregate pass. A constant label
scores R² 1 when every prediction is exact and 0 otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """One row, or one for each value of the columns ``by``: n, rmse (sales scale) and r2 (log scale)."""
    y, p = F.col(label), F.col(prediction)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.expm1(y) - F.expm1(p), 2)).alias("mse_sales"),
        F.avg(F.pow(y - p, 2)).alias("mse_log"),
        F.var_pop(y).alias("var_y"),
    )
    r2 = (
        F.when(F.col("var_y") > 0, F.lit(1.0) - F.col("mse_log") / F.col("var_y"))
        .when(F.col("mse_log") == 0, F.lit(1.0))
        .when(F.col("n") > 0, F.lit(0.0))
    )
    return agg.select(*by, F.col("n").cast("bigint"), F.sqrt("mse_sales").alias("rmse"), r2.alias("r2"))


def residuals(df: DataFrame, label: str = "label", prediction: str = "prediction", keys: list[str] | None = None) -> DataFrame:
    """fitted, actual and residual = actual - fitted, all on the sales scale."""
    fitted = F.expm1(F.col(prediction))
    actual = F.expm1(F.col(label))
    return df.select(*(keys or []), fitted.alias("fitted"), actual.alias("actual"), (actual - fitted).alias("residual"))


# Reference statements of the per-family baseline scores over the raw tables (DuckDB SQL).
def _family_mean_sql() -> str:
    from martforge.operators.mart import FEATURE_MART_SQL, STAGED_CTES_SQL
    return f"""WITH {STAGED_CTES_SQL}, mart AS ({FEATURE_MART_SQL}),
y AS (SELECT id, holiday_type, family, ln(1 + sales) AS label FROM mart),
p AS (SELECT y.*, avg(label) OVER (PARTITION BY family) AS prediction FROM y)"""


REGRESSION_METRICS_SQL = _family_mean_sql() + """
SELECT count(*) AS n, sqrt(avg(power((exp(label) - 1) - (exp(prediction) - 1), 2))) AS rmse,
       CASE WHEN var_pop(label) > 0 THEN 1 - avg(power(label - prediction, 2)) / var_pop(label)
            WHEN avg(power(label - prediction, 2)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM p"""

RESIDUALS_SQL = _family_mean_sql() + """
SELECT id, holiday_type, exp(prediction) - 1 AS fitted, exp(label) - 1 AS actual,
       (exp(label) - 1) - (exp(prediction) - 1) AS residual
FROM p"""
