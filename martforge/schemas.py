"""Fixed schemas of the raw inputs, the staged tables and the job outputs.

Raw inputs are bound by position: dates stay text until a staging job parses
them. Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("onpromotion", T.IntegerType()),
])

RAW_TRAFFIC = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("transactions", T.IntegerType()),
])

RAW_OIL = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("dcoilwtico", T.DoubleType()),
])

RAW_STORES = T.StructType([
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

RAW_HOLIDAYS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("locale_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("transferred", T.StringType()),
])

STAGED_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("onpromotion", T.IntegerType()),
])

MART_COLUMNS = [
    "id", "date", "store_nbr", "family", "onpromotion", "sales", "store_type", "cluster",
    "store_transactions", "oil_price", "day_of_week", "month", "year", "is_national_holiday",
    "holiday_type", "is_regional_holiday", "is_local_holiday",
]

# The label and the ten predictor columns read for training, in this order.
TRAINING_COLUMNS = [
    "sales", "onpromotion", "cluster", "oil_price", "day_of_week", "month", "store_transactions",
    "is_national_holiday", "is_regional_holiday", "is_local_holiday", "family",
]

RUN_HISTORY = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("params_json", T.StringType()),
    T.StructField("n_train", T.IntegerType()),
    T.StructField("n_test", T.IntegerType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])

FEATURE_IMPORTANCE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])

RAW_SCHEMAS = {
    "daily_sales": RAW_SALES,
    "store_traffic": RAW_TRAFFIC,
    "oil_prices": RAW_OIL,
    "stores": RAW_STORES,
    "holidays_events": RAW_HOLIDAYS,
}
