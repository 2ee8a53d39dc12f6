"""Event-calendar flags for the mart, one small table per scope.

``locale`` decides how ``locale_name`` is read: ignored for national events,
a state for regional ones and a city for local ones. Scopes match exactly,
so a misspelled locale is picked up by no scope. ``transferred`` and
``description`` are ignored, and every event type counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.normalize import STAGED_HOLIDAYS_SQL

NATIONAL = "National"
REGIONAL = "Regional"
LOCAL = "Local"


def national_event_days(holidays: DataFrame) -> DataFrame:
    """One row per distinct (date, type) of national events; a date with two types gives two rows."""
    return (
        holidays.where(F.col("locale") == F.lit(NATIONAL))
        .select("date", F.lit(True).alias("is_national_holiday"), F.col("type").alias("holiday_type"))
        .distinct()
    )


def regional_event_days(holidays: DataFrame) -> DataFrame:
    """One row per distinct (date, state) with at least one regional event."""
    return (
        holidays.where(F.col("locale") == F.lit(REGIONAL))
        .select("date", F.col("locale_name").alias("state"), F.lit(True).alias("is_regional_holiday"))
        .distinct()
    )


def local_event_days(holidays: DataFrame) -> DataFrame:
    """One row per distinct (date, city) with at least one local event."""
    return (
        holidays.where(F.col("locale") == F.lit(LOCAL))
        .select("date", F.col("locale_name").alias("city"), F.lit(True).alias("is_local_holiday"))
        .distinct()
    )


# Reference statements of the three flag tables over the staged calendar (DuckDB SQL).
NATIONAL_EVENT_DAYS_SQL = f"""WITH h AS ({STAGED_HOLIDAYS_SQL})
SELECT DISTINCT date, true AS is_national_holiday, type AS holiday_type FROM h WHERE locale = 'National'"""

REGIONAL_EVENT_DAYS_SQL = f"""WITH h AS ({STAGED_HOLIDAYS_SQL})
SELECT DISTINCT date, locale_name AS state, true AS is_regional_holiday FROM h WHERE locale = 'Regional'"""

LOCAL_EVENT_DAYS_SQL = f"""WITH h AS ({STAGED_HOLIDAYS_SQL})
SELECT DISTINCT date, locale_name AS city, true AS is_local_holiday FROM h WHERE locale = 'Local'"""
