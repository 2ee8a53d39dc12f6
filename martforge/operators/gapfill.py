"""Forward and backward filling of a dated series without adding dates.

A null value takes the value of the latest non-null row dated on or before
it; the gap fill then gives rows still null the value of the earliest
non-null row dated on or after them. Rows with a null date keep their own
value and supply no other row.

The fill is a two-level scan so that no task sees the whole series: rows are
bucketed by month, each bucket fills itself with a range-framed window, and a
per-bucket summary (one row per month) carries the last and first known values
across buckets. Range frames include rows of the same date, so a row takes a
same-day price when one exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.normalize import STAGED_OIL_SQL

_BUCKET = "__fill_bucket"


def _with_bucket(df: DataFrame, order_col: str, partition_cols: list[str]) -> DataFrame:
    return df.withColumn(_BUCKET, F.trunc(F.col(order_col), "month"))


def _bucket_summary(df: DataFrame, order_col: str, value_col: str, keys: list[str]) -> DataFrame:
    known = F.col(value_col).isNotNull()
    return df.where(F.col(order_col).isNotNull()).groupBy(*keys).agg(
        F.max_by(F.when(known, F.col(value_col)), F.when(known, F.col(order_col))).alias("__last_in"),
        F.min_by(F.when(known, F.col(value_col)), F.when(known, F.col(order_col))).alias("__first_in"),
    )


def forward_fill(df: DataFrame, order_col: str, value_col: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Fill nulls of ``value_col`` from the latest earlier-or-same-dated known value."""
    return _fill(df, order_col, value_col, partition_cols or [], backward=False)


def gap_fill(df: DataFrame, order_col: str, value_col: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Forward fill, then fill leading nulls from the earliest later-or-same-dated known value."""
    return _fill(df, order_col, value_col, partition_cols or [], backward=True)


def _fill(df: DataFrame, order_col: str, value_col: str, partition_cols: list[str], backward: bool) -> DataFrame:
    cols = df.columns
    keys = [*partition_cols, _BUCKET]
    b = _with_bucket(df, order_col, partition_cols)

    inner = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    inner_fwd = inner.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inner_bwd = Window.partitionBy(*keys).orderBy(F.col(order_col).desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    b = b.withColumn("__fwd_local", F.last(value_col, ignorenulls=True).over(inner_fwd))
    if backward:
        b = b.withColumn("__bwd_local", F.last(value_col, ignorenulls=True).over(inner_bwd))

    # One row per bucket: the carry-in from earlier buckets and from later ones.
    summary = _bucket_summary(b, order_col, value_col, keys)
    across = Window.partitionBy(*partition_cols).orderBy(F.col(_BUCKET).asc())
    summary = summary.withColumn(
        "__carry_fwd",
        F.last("__last_in", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)),
    )
    if backward:
        summary = summary.withColumn(
            "__carry_bwd",
            F.first("__first_in", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)),
        )
    carry_cols = ["__carry_fwd"] + (["__carry_bwd"] if backward else [])
    b = b.join(summary.select(*keys, *carry_cols), keys, "left")

    dated = F.col(order_col).isNotNull()
    filled = F.coalesce(F.col(value_col), F.col("__fwd_local"), F.col("__carry_fwd"))
    if backward:
        filled = F.coalesce(filled, F.col("__bwd_local"), F.col("__carry_bwd"))
    b = b.withColumn(value_col, F.when(dated, filled).otherwise(F.col(value_col)))
    return b.select(*cols)


def _fill_sql(backward: bool) -> str:
    later = (",\n                 first_value(dcoilwtico IGNORE NULLS) OVER (ORDER BY date "
             "RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)") if backward else ""
    return f"""WITH oil AS ({STAGED_OIL_SQL})
SELECT date, coalesce(dcoilwtico,
                 last_value(dcoilwtico IGNORE NULLS) OVER (ORDER BY date
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW){later}) AS dcoilwtico
FROM oil WHERE date IS NOT NULL
UNION ALL
SELECT date, dcoilwtico FROM oil WHERE date IS NULL"""


# Reference statements of the two fills over the staged price series (DuckDB SQL).
FORWARD_FILL_OIL_SQL = _fill_sql(backward=False)
GAP_FILL_OIL_SQL = _fill_sql(backward=True)
