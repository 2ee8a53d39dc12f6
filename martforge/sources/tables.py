"""Load the raw input tables from a folder of Parquet tables.

Each table is a Parquet folder or file named ``<name>.parquet``. Columns are
selected by the fixed schemas, so a scan reads only what the jobs need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.schemas import RAW_SCHEMAS
from martforge.sources.csvio import read_typed_csv


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; raw tables are projected to their fixed schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawInputs:
    """The five raw inputs of the daily job, as read, before any normalization."""

    sales: DataFrame
    traffic: DataFrame
    oil: DataFrame
    stores: DataFrame
    holidays: DataFrame

    def replace(self, **changes: DataFrame) -> "RawInputs":
        fields = {k: getattr(self, k) for k in ("sales", "traffic", "oil", "stores", "holidays")}
        fields.update(changes)
        return RawInputs(**fields)


def load_inputs(spark: SparkSession, folder: str) -> RawInputs:
    """Read the five raw input tables of the daily job from ``folder``."""
    return RawInputs(
        sales=load_table(spark, folder, "daily_sales"),
        traffic=load_table(spark, folder, "store_traffic"),
        oil=load_table(spark, folder, "oil_prices"),
        stores=load_table(spark, folder, "stores"),
        holidays=load_table(spark, folder, "holidays_events"),
    )


def load_csv_inputs(spark: SparkSession, sales: str, traffic: str, oil: str, stores: str, holidays: str) -> RawInputs:
    """Read the five inputs from CSV files or folders with a header line; columns bind by position."""
    paths = {"daily_sales": sales, "store_traffic": traffic, "oil_prices": oil, "stores": stores, "holidays_events": holidays}
    return RawInputs(*[read_typed_csv(spark, path, RAW_SCHEMAS[name]) for name, path in paths.items()])
