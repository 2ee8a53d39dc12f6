"""Normalize the five raw inputs into staged tables.

Each staging step parses the date text by the date rule and otherwise keeps
values as they are: repeated rows, nulls, case and blanks survive. Only the
sales fact changes a value, turning a missing promotion count into 0. All of
it is one projection per table, fused into the scan by code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import date_rule_sql, parse_date_strict, parse_date_text


def _date(strict: bool):
    return parse_date_strict if strict else parse_date_text


def stage_sales(raw: DataFrame, strict: bool = False) -> DataFrame:
    """id, parsed date, store_nbr, family, sales, and onpromotion with null as 0 (no clamping)."""
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        _date(strict)(F.col("date")).alias("date"),
        F.col("store_nbr").cast("int").alias("store_nbr"),
        F.col("family").cast("string").alias("family"),
        F.col("sales").cast("double").alias("sales"),
        F.coalesce(F.col("onpromotion").cast("int"), F.lit(0)).alias("onpromotion"),
    )


def stage_traffic(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parsed date, store_nbr and transactions, nulls and repeated store-days kept."""
    return raw.select(
        _date(strict)(F.col("date")).alias("date"),
        F.col("store_nbr").cast("int").alias("store_nbr"),
        F.col("transactions").cast("int").alias("transactions"),
    )


def stage_oil(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parsed date and the price, null prices kept (filled only when the mart is built)."""
    return raw.select(
        _date(strict)(F.col("date")).alias("date"),
        F.col("dcoilwtico").cast("double").alias("dcoilwtico"),
    )


def stage_stores(raw: DataFrame) -> DataFrame:
    """Store attributes typed and otherwise unchanged: no trimming, merging or deduplication."""
    return raw.select(
        F.col("store_nbr").cast("int").alias("store_nbr"),
        F.col("city").cast("string").alias("city"),
        F.col("state").cast("string").alias("state"),
        F.col("type").cast("string").alias("type"),
        F.col("cluster").cast("int").alias("cluster"),
    )


def stage_holidays(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parsed date; type, locale, locale_name, description and transferred unchanged as text."""
    return raw.select(
        _date(strict)(F.col("date")).alias("date"),
        *[F.col(c).cast("string").alias(c) for c in ("type", "locale", "locale_name", "description", "transferred")],
    )


# Reference statements of the five staging steps over the raw tables (DuckDB SQL).
STAGED_SALES_SQL = f"""SELECT CAST(id AS BIGINT) AS id, {date_rule_sql('date')} AS date, store_nbr, family, sales,
       CAST(coalesce(onpromotion, 0) AS INTEGER) AS onpromotion
FROM daily_sales"""

STAGED_TRAFFIC_SQL = f"""SELECT {date_rule_sql('date')} AS date, store_nbr, transactions FROM store_traffic"""

STAGED_OIL_SQL = f"""SELECT {date_rule_sql('date')} AS date, dcoilwtico FROM oil_prices"""

STAGED_STORES_SQL = """SELECT store_nbr, city, state, type, cluster FROM stores"""

STAGED_HOLIDAYS_SQL = f"""SELECT {date_rule_sql('date')} AS date, type, locale, locale_name, description, transferred
FROM holidays_events"""
