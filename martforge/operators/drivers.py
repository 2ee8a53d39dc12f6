"""How far promotions and events lift sales above the usual level of the same store, family and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USUAL = ["store_nbr", "family", "day_of_week"]
FLAGS = {"national": "is_national_holiday", "regional": "is_regional_holiday", "local": "is_local_holiday"}


def sales_driver_report(mart: DataFrame) -> DataFrame:
    """One row per driver and family: ``sales_rows``, ``compared_rows`` and ``sales_ratio``.

    A row's driver is its promotion or its event, 'several' if more than one
    holds. The usual level is the mean log sales of rows without any driver;
    the ratio is the mean distance to it, as a factor. Each id counts once, and
    rows without a date, store, family or valid sales are left out.
    """
    known = mart.where(F.col("date").isNotNull() & F.col("store_nbr").isNotNull() & F.col("family").isNotNull()
                       & (F.col("sales") > -1) & ~F.isnan("sales"))
    # Copies of an id agree in date and store, by which the mart's rows already lie together after its traffic join.
    once = known.groupBy("date", "store_nbr", "id").agg(
        *[F.any_value(c).alias(c) for c in ("family", "day_of_week", "sales", "onpromotion")],
        *[F.max(c).alias(name) for name, c in FLAGS.items()])
    holds = {"promotion": F.col("onpromotion") > 0, **{name: F.col(name) for name in FLAGS}}
    number = sum(F.coalesce(flag, F.lit(False)).cast("int") for flag in holds.values())
    driver = F.when(number > 1, "several")
    for name, flag in holds.items():
        driver = driver.when(flag, name)
    logs, names = F.log1p("sales"), ["several", *holds]
    # One row of sums for each store, family and weekday carries all that the report needs.
    cells = once.withColumn("driver", driver).groupBy(*USUAL).agg(
        F.avg(F.when(F.col("driver").isNull(), logs)).alias("usual"),
        F.array(*[F.struct(F.lit(name).alias("driver"), F.count_if(F.col("driver") == name).alias("rows"),
                           F.sum(F.when(F.col("driver") == name, logs)).alias("logs")) for name in names]).alias("driven"))
    compared = cells.select("family", "usual", F.inline("driven")).where("rows > 0")
    above = F.sum(F.col("logs") - F.col("rows") * F.col("usual"))
    seen = F.coalesce(F.sum(F.when(F.col("usual").isNotNull(), F.col("rows"))), F.lit(0))
    return compared.groupBy("driver", "family").agg(
        F.sum("rows").alias("sales_rows"), seen.alias("compared_rows"), F.exp(above / F.nullif(seen, F.lit(0))).alias("sales_ratio"))


def sales_driver_sql() -> str:
    """The report over the raw tables (DuckDB SQL)."""
    from martforge.operators.mart import FEATURE_MART_SQL

    return f"""WITH once AS (
  SELECT id, any_value(store_nbr) AS store_nbr, any_value(family) AS family, any_value(day_of_week) AS day_of_week,
         ln(1 + any_value(sales)) AS y, any_value(onpromotion) > 0 AS promotion, bool_or(is_national_holiday) AS national,
         bool_or(is_regional_holiday) AS regional, bool_or(is_local_holiday) AS "local"
  FROM ({FEATURE_MART_SQL})
  WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL AND NOT isnan(sales) AND sales > -1 GROUP BY id),
named AS (SELECT *, CASE WHEN promotion::INT + national::INT + regional::INT + "local"::INT > 1 THEN 'several' WHEN promotion THEN 'promotion'
                 WHEN national THEN 'national' WHEN regional THEN 'regional' WHEN "local" THEN 'local' END AS driver FROM once),
usual AS (SELECT store_nbr, family, day_of_week, avg(y) AS level FROM named WHERE driver IS NULL GROUP BY ALL)
SELECT driver, family, count(*) AS sales_rows, count(level) AS compared_rows, exp(avg(y - level)) AS sales_ratio
FROM named LEFT JOIN usual USING (store_nbr, family, day_of_week) WHERE driver IS NOT NULL GROUP BY driver, family"""
