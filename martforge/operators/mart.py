"""The 17-column daily sales feature mart.

One row per staged sales row, per matching stores row, per matching traffic
row, per matching filled price row and per matching national event type.
Repeated keys therefore multiply rows and the mart's key is (id,
holiday_type) rather than id. Missing traffic becomes 0, flags default to
false and a missing national type to the text 'None'; a price that the gap
fill could not supply stays null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.spread import rebalanced
from martforge.operators.events import LOCAL_EVENT_DAYS_SQL, NATIONAL_EVENT_DAYS_SQL, REGIONAL_EVENT_DAYS_SQL
from martforge.operators.gapfill import GAP_FILL_OIL_SQL, gap_fill
from martforge.operators.joins import calendar_fields, join_event_flags, join_oil_price, join_store_attributes, join_store_traffic
from martforge.operators.normalize import STAGED_SALES_SQL, STAGED_STORES_SQL, STAGED_TRAFFIC_SQL
from martforge.schemas import MART_COLUMNS


@dataclass(frozen=True)
class StagedInputs:
    """The five staged inputs of the mart."""

    sales: DataFrame
    traffic: DataFrame
    oil: DataFrame
    stores: DataFrame
    holidays: DataFrame

    def with_sales(self, sales: DataFrame) -> "StagedInputs":
        return StagedInputs(sales, self.traffic, self.oil, self.stores, self.holidays)


MART_DEFAULTS = {
    "store_transactions": 0,
    "is_national_holiday": False,
    "holiday_type": "None",
    "is_regional_holiday": False,
    "is_local_holiday": False,
}


def build_mart(staged: StagedInputs, by_month: bool = False,
               extend: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Join, derive calendar fields, apply defaults and project the 17 mart columns.

    Traffic, the one table that grows with the sales, joins first, while the
    rows that it shuffles are still narrow. ``by_month`` also groups these
    narrow rows by year and month, for tables partitioned by them; ``extend``
    adds columns to them, which follow the 17.
    """
    sales = staged.sales.select("id", "date", "store_nbr", "family", "sales", "onpromotion")
    filled_oil = gap_fill(staged.oil.select("date", "dcoilwtico"), "date", "dcoilwtico")
    rows = join_store_traffic(sales, staged.traffic)
    known = rows.columns
    if extend:
        rows = extend(rows)
    added = [c for c in rows.columns if c not in known]
    if by_month:
        months = rows.withColumns({"year": F.year("date"), "month": F.month("date")})
        rows = rebalanced(months, "year", "month").select(*rows.columns)
    rows = join_store_attributes(rows, staged.stores)
    rows = join_oil_price(rows, filled_oil)
    rows = join_event_flags(rows, staged.holidays)
    rows = calendar_fields(rows)
    mart = rows.select(
        "id", "date", "store_nbr", "family", "onpromotion", "sales",
        F.col("type").alias("store_type"),
        "cluster",
        F.col("transactions").alias("store_transactions"),
        F.col("dcoilwtico").alias("oil_price"),
        "day_of_week", "month", "year",
        "is_national_holiday", "holiday_type", "is_regional_holiday", "is_local_holiday", *added,
    )
    return mart.fillna(MART_DEFAULTS).select(*MART_COLUMNS, *added)


# Shared CTEs of the reference statements: staged inputs, filled prices and flag tables (DuckDB SQL).
STAGED_CTES_SQL = f"""sales AS ({STAGED_SALES_SQL}),
traffic AS ({STAGED_TRAFFIC_SQL}),
stores_s AS ({STAGED_STORES_SQL}),
oil_filled AS ({GAP_FILL_OIL_SQL}),
national AS ({NATIONAL_EVENT_DAYS_SQL}),
regional AS ({REGIONAL_EVENT_DAYS_SQL}),
local_days AS ({LOCAL_EVENT_DAYS_SQL})"""

# Reference statement of the mart over the raw tables (DuckDB SQL); DuckDB numbers Sunday 0, so 1 is added.
FEATURE_MART_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT s.id, s.date, s.store_nbr, s.family, s.onpromotion, s.sales, st.type AS store_type, st.cluster,
       CAST(coalesce(t.transactions, 0) AS INTEGER) AS store_transactions, o.dcoilwtico AS oil_price,
       CAST(dayofweek(s.date) + 1 AS INTEGER) AS day_of_week, CAST(month(s.date) AS INTEGER) AS month,
       CAST(year(s.date) AS INTEGER) AS year,
       coalesce(n.is_national_holiday, false) AS is_national_holiday, coalesce(n.holiday_type, 'None') AS holiday_type,
       coalesce(r.is_regional_holiday, false) AS is_regional_holiday, coalesce(l.is_local_holiday, false) AS is_local_holiday
FROM sales s
LEFT JOIN stores_s st ON s.store_nbr = st.store_nbr
LEFT JOIN traffic t ON s.date = t.date AND s.store_nbr = t.store_nbr
LEFT JOIN oil_filled o ON s.date = o.date
LEFT JOIN national n ON s.date = n.date
LEFT JOIN regional r ON s.date = r.date AND st.state = r.state
LEFT JOIN local_days l ON s.date = l.date AND st.city = l.city"""
