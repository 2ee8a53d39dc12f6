"""Forecasts of daily sales from what was known at a cutoff day.

The level of a store and family builds up from the coarse to the fine: all
sales, the family, the family in the store, its weekdays and its promotions.
Every step explains what the ones before left over and is drawn towards zero
where few rows speak for it. So new stores and families have a forecast too,
and one keying error moves little. All steps run on sums per cell, which are
few however many rows the history has.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.lags import SERIES, day_values

#: Days before the cutoff that count.
HISTORY_DAYS = 182
#: Keys of each step, and the number of rows whose weight the pull towards zero has.
STEPS = ((["family"], 1.0), (SERIES, 3.0), (["family", "day_of_week"], 20.0), (["family", "promoted"], 20.0))
CELL = [*SERIES, "day_of_week", "promoted"]


def latest_day(sales: DataFrame) -> dt.date | None:
    return sales.agg(F.max("date")).first()[0]


def fit_levels(known: DataFrame) -> tuple[float, list[DataFrame]]:
    """Mean label and the effect table of each step, from rows with the ``CELL`` columns and a log-scale ``label``."""
    cells = known.groupBy(*CELL).agg(F.count("*").alias("rows"), F.sum("label").alias("left"))
    rows, total = cells.agg(F.sum("rows"), F.sum("left")).first()
    mean = total / rows if rows else 0.0
    rest, effects = cells.withColumn("left", F.col("left") - F.col("rows") * mean), []
    for number, (keys, pull) in enumerate(STEPS):
        effect = rest.groupBy(*keys).agg((F.sum("left") / (F.sum("rows") + pull)).alias(f"effect{number}"))
        effects.append(effect)
        rest = rest.join(effect, keys).withColumn("left", F.col("left") - F.col("rows") * F.col(f"effect{number}")).drop(f"effect{number}")
    return mean, effects


def predict_levels(rows: DataFrame, fitted: tuple[float, list[DataFrame]]) -> DataFrame:
    """``rows`` with ``forecast``, on the sales scale and at least 0. Effects that are unknown for a row count as zero."""
    mean, effects = fitted
    joined = reduce(lambda found, step: found.join(step[1], step[0][0], "left"), zip(STEPS, effects), rows)
    label = sum((F.coalesce(F.col(f"effect{n}"), F.lit(0.0)) for n in range(len(effects))), F.lit(float(mean)))
    return joined.select(*rows.columns, F.greatest(F.expm1(label), F.lit(0.0)).alias("forecast"))


def _cells(rows: DataFrame, promoted: F.Column) -> DataFrame:
    return rows.withColumns({"day_of_week": F.dayofweek("date"), "promoted": promoted})


def forecast_days(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Forecast each row of ``targets`` (``date``, ``store_nbr``, ``family``, ``onpromotion``) from ``sales`` alone.

    ``sales`` are the staged rows up to the cutoff. Columns of ``targets`` are
    kept; its own sales, if any, are not read.
    """
    promoted, day = F.coalesce(F.col("onpromotion") > 0, F.lit(False)), latest_day(sales)
    recent = sales.where((F.col("date") > F.date_sub(F.lit(day), HISTORY_DAYS)) & (F.col("sales") > -1) & ~F.isnan("sales"))
    known = _cells(recent.dropna(subset=SERIES), promoted).withColumn("label", F.log1p("sales"))
    return predict_levels(_cells(targets, promoted), fit_levels(known)).select(*targets.columns, "forecast")


def hierarchical_forecast(sales: DataFrame, days: int = 14) -> DataFrame:
    """Forecast the last ``days`` days for every store and family from the days before, with totals that agree.

    Returns ``level`` ('store_family', 'store', 'family' or 'all'), ``date``,
    ``store_nbr``, ``family``, ``actual`` and ``forecast``. A forecast is the
    level of a day with sales times the share of days that had any. Totals are
    sums of the forecasts below them. Days without rows have an actual of 0.
    """
    cutoff = F.date_sub(F.lit(latest_day(sales)), days)
    values = day_values(sales.where(~F.isnan("sales")))
    known, seen = values.where(F.col("date") <= cutoff), sales.where(F.col("date") <= cutoff).dropna(subset=SERIES)
    recent = known.where((F.col("date") > F.date_sub(cutoff, HISTORY_DAYS)) & (F.col("day_sales") > -1))
    never = F.lit(False)
    fitted = fit_levels(_cells(recent, never).withColumn("label", F.log1p("day_sales")))
    share = recent.groupBy(*SERIES).agg((F.count("*") / F.datediff(cutoff, F.greatest(
        F.date_sub(F.min("date"), 1), F.date_sub(cutoff, HISTORY_DAYS)))).alias("share"))
    ahead = F.explode(F.sequence(F.date_add(cutoff, 1), F.date_add(cutoff, days))).alias("date")
    series = seen.select(*SERIES).distinct().join(share, SERIES, "left").select(*SERIES, F.coalesce("share", F.lit(0.0)).alias("share"), ahead)
    sold = values.where(F.col("date") > cutoff)
    found = predict_levels(_cells(series, never), fitted).join(sold, ["date", *SERIES], "left").select(
        "date", *SERIES, F.coalesce("day_sales", F.lit(0.0)).alias("actual"), (F.col("forecast") * F.col("share")).alias("forecast"))
    sums = found.groupingSets([["date", "store_nbr", "family"], ["date", "store_nbr"], ["date", "family"], ["date"]],
                              "date", "store_nbr", "family").agg(
        F.sum("actual").alias("actual"), F.sum("forecast").alias("forecast"), F.grouping_id().alias("summed"))
    level = F.element_at(F.array(*map(F.lit, ("store_family", "store", "family", "all"))), (F.col("summed") % 4 + 1).cast("int"))
    return sums.select(level.alias("level"), "date", *SERIES, "actual", "forecast")
