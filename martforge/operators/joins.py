"""The enrichment joins of the mart, each a left outer equi-join.

Null keys never match and text compares exactly. Repeated keys on the right
multiply rows, which is the documented behaviour of the daily job. No join
forces a broadcast: dimension and calendar tables are broadcast by the
planner when their measured size is under the session's threshold (and by
adaptive execution at runtime), while a large traffic table joins by shuffle,
with adaptive skew handling for hot store-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.events import (
    LOCAL_EVENT_DAYS_SQL, NATIONAL_EVENT_DAYS_SQL, REGIONAL_EVENT_DAYS_SQL, local_event_days, national_event_days,
    regional_event_days,
)
from martforge.operators.gapfill import GAP_FILL_OIL_SQL
from martforge.operators.normalize import STAGED_SALES_SQL, STAGED_STORES_SQL, STAGED_TRAFFIC_SQL


def join_store_attributes(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add city, state, type and cluster by store_nbr; unknown stores keep nulls."""
    return sales.join(stores.select("store_nbr", "city", "state", "type", "cluster"), "store_nbr", "left").select(
        *sales.columns, "city", "state", "type", "cluster"
    )


def join_store_traffic(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Repeat each store-day transaction count on the sales rows of that store and day."""
    return sales.join(traffic.select("date", "store_nbr", "transactions"), ["date", "store_nbr"], "left").select(
        *sales.columns, "transactions"
    )


def repeated_store_days(traffic: DataFrame) -> DataFrame:
    """Only the traffic rows of store-days that have several, without their counts.

    They repeat sales rows as often as the whole table does. So they replace it
    in a mart whose ``store_transactions`` nobody reads, and are few enough to be
    broadcast where the whole table has to be shuffled.
    """
    days = traffic.dropna(subset=["date", "store_nbr"]).groupBy("date", "store_nbr").agg(F.count(F.lit(1)).alias("copies"))
    copy = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))
    return days.where("copies > 1").select("date", "store_nbr", copy.alias("copy")).select(
        "date", "store_nbr", F.lit(None).cast("int").alias("transactions"))


def join_oil_price(sales: DataFrame, filled_oil: DataFrame) -> DataFrame:
    """Attach the price of the same calendar day; no nearest-date matching."""
    return sales.join(filled_oil.select("date", "dcoilwtico"), "date", "left").select(*sales.columns, "dcoilwtico")


def join_event_flags(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the national flag and type (one row per national type), then regional and local flags.

    ``rows`` must already carry ``state`` and ``city``. No defaults are applied.
    """
    out = (
        rows.join(national_event_days(holidays), "date", "left")
        .join(regional_event_days(holidays), ["date", "state"], "left")
        .join(local_event_days(holidays), ["date", "city"], "left")
    )
    return out.select(
        *rows.columns, "is_national_holiday", "holiday_type", "is_regional_holiday", "is_local_holiday"
    )


def calendar_fields(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add day_of_week (Sunday 1 to Saturday 7), month and year; a null date gives nulls."""
    d = F.col(date_col)
    return df.withColumns({"day_of_week": F.dayofweek(d), "month": F.month(d), "year": F.year(d)})


# Reference statements of the single joins over the raw tables (DuckDB SQL).
JOIN_STORE_ATTRIBUTES_SQL = f"""WITH sales AS ({STAGED_SALES_SQL}), stores_s AS ({STAGED_STORES_SQL})
SELECT s.*, st.city, st.state, st.type, st.cluster FROM sales s LEFT JOIN stores_s st ON s.store_nbr = st.store_nbr"""

JOIN_STORE_TRAFFIC_SQL = f"""WITH sales AS ({STAGED_SALES_SQL}), traffic AS ({STAGED_TRAFFIC_SQL})
SELECT s.*, t.transactions FROM sales s LEFT JOIN traffic t ON s.date = t.date AND s.store_nbr = t.store_nbr"""

JOIN_OIL_PRICE_SQL = f"""WITH sales AS ({STAGED_SALES_SQL}), oil_filled AS ({GAP_FILL_OIL_SQL})
SELECT s.*, o.dcoilwtico FROM sales s LEFT JOIN oil_filled o ON s.date = o.date"""

JOIN_EVENT_FLAGS_SQL = f"""WITH sales AS ({STAGED_SALES_SQL}), stores_s AS ({STAGED_STORES_SQL}),
national AS ({NATIONAL_EVENT_DAYS_SQL}), regional AS ({REGIONAL_EVENT_DAYS_SQL}), local_days AS ({LOCAL_EVENT_DAYS_SQL})
SELECT s.*, st.city, st.state, st.type, st.cluster, n.is_national_holiday, n.holiday_type,
       r.is_regional_holiday, l.is_local_holiday
FROM sales s LEFT JOIN stores_s st ON s.store_nbr = st.store_nbr
LEFT JOIN national n ON s.date = n.date
LEFT JOIN regional r ON s.date = r.date AND st.state = r.state
LEFT JOIN local_days l ON s.date = l.date AND st.city = l.city"""

CALENDAR_FIELDS_SQL = f"""WITH sales AS ({STAGED_SALES_SQL})
SELECT id, date, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year FROM sales"""
