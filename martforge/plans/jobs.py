"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the raw Parquet tables
and returns a DataFrame. Jobs that publish tables write them into a fresh
catalog database under the session's warehouse, so reruns never collide.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import drivers, feed, normalize, reports
from martforge.operators.encoding import (
    ENCODED_COLUMNS, DesignSpec, category_levels, check_labels, design_matrix as build_design, dummy_features, label_column,
)
from martforge.operators.ranking import audit_run_logs, top_k_features
from martforge.operators.events import local_event_days, national_event_days, regional_event_days
from martforge.operators.gapfill import forward_fill, gap_fill
from martforge.operators.joins import calendar_fields as add_calendar, join_event_flags, join_oil_price, join_store_attributes, join_store_traffic, repeated_store_days
from martforge.operators.lags import add_lag_features
from martforge.operators.mart import build_mart
from martforge.operators.metrics import regression_metrics as score, residuals as residual_rows
from martforge.operators.sampling import ROW_KEY, hash_split, holdout_split, split_sizes, training_sample as draw_sample
from martforge.operators.versions import sales_versions
from martforge.plans import explain, forecast, refresh, validation
from martforge.plans.model import load_model, predict_with, save_model, training_median
from martforge.plans.training import IMPORTANCE_TABLE, RunLog, fit_prepared, model_path, prepare_sampled, train_and_log, train_and_log_runs
from martforge.schemas import MART_COLUMNS, STAGED_SALES, TRAINING_COLUMNS
from martforge.sources import csvio, jdbc
from martforge.sources.database import DatabaseStore
from martforge.sources.store import TableStore
from martforge.sources.tables import load_inputs, load_table


def _staged(spark: SparkSession, sf_dir: str):
    return refresh.staged_frames(load_inputs(spark, sf_dir))


def _mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_mart(_staged(spark, sf_dir))


# --- staging -----------------------------------------------------------------

def _stage_and_publish(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    store = TableStore.fresh(spark)
    store.overwrite(df, table)
    return store.read(table)


def stage_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage_and_publish(spark, _staged(spark, sf_dir).sales, refresh.STAGING_TABLES["sales"])


def stage_store_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage_and_publish(spark, _staged(spark, sf_dir).traffic, refresh.STAGING_TABLES["traffic"])


def stage_oil_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage_and_publish(spark, _staged(spark, sf_dir).oil, refresh.STAGING_TABLES["oil"])


def stage_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage_and_publish(spark, _staged(spark, sf_dir).stores, refresh.STAGING_TABLES["stores"])


def stage_holidays(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage_and_publish(spark, _staged(spark, sf_dir).holidays, refresh.STAGING_TABLES["holidays"])


def csv_export_reingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the staged sales as CSV with a header and read them back by position."""
    store = TableStore.fresh(spark)
    path = f"{store.location}/sales_csv"
    csvio.write_csv(_staged(spark, sf_dir).sales, path)
    return csvio.read_typed_csv(spark, path, STAGED_SALES)


# --- gap fill, events, joins ---------------------------------------------------

def forward_fill_oil(spark: SparkSession, sf_dir: str) -> DataFrame:
    return forward_fill(_staged(spark, sf_dir).oil, "date", "dcoilwtico")


def gap_fill_oil(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gap_fill(_staged(spark, sf_dir).oil, "date", "dcoilwtico")


def national_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return national_event_days(_staged(spark, sf_dir).holidays)


def regional_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return regional_event_days(_staged(spark, sf_dir).holidays)


def local_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return local_event_days(_staged(spark, sf_dir).holidays)


def store_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _staged(spark, sf_dir)
    return join_store_attributes(s.sales, s.stores)


def store_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _staged(spark, sf_dir)
    return join_store_traffic(s.sales, s.traffic)


def oil_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _staged(spark, sf_dir)
    return join_oil_price(s.sales, gap_fill(s.oil, "date", "dcoilwtico"))


def event_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _staged(spark, sf_dir)
    return join_event_flags(join_store_attributes(s.sales, s.stores), s.holidays)


def calendar_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    return add_calendar(_staged(spark, sf_dir).sales.select("id", "date"))


# --- mart ----------------------------------------------------------------------

def feature_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the five inputs, publish the mart (rows replaced, definition kept) and read it back."""
    store = TableStore.fresh(spark)
    refresh.write_staging(store, _staged(spark, sf_dir))
    refresh.publish_mart(store, refresh.read_staging(store))
    return store.read(refresh.MART_TABLE)


def mart_partitioned_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the mart as a folder partitioned by year and month and read the whole folder back."""
    store = TableStore.fresh(spark)
    path = f"{store.location}/mart_by_month"
    build_mart(_staged(spark, sf_dir), by_month=True).write.mode("overwrite").partitionBy("year", "month").parquet(path)
    return spark.read.parquet(path).select(*MART_COLUMNS)


def mart_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _staged(spark, sf_dir)
    return reports.mart_summary(build_mart(s), s.sales, s.stores)


def mart_fanout_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _staged(spark, sf_dir)
    return reports.mart_fanout_audit(build_mart(s), s.sales, s.stores, s.traffic, s.oil, s.holidays)


def lag_feature_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the mart extended by past sales of the same store and family."""
    staged, store = _staged(spark, sf_dir), TableStore.fresh(spark)
    mart = build_mart(staged, extend=lambda rows: add_lag_features(rows, staged.sales))
    store.replace_rows(mart, "sales_lag_features_mart")
    return store.read("sales_lag_features_mart")


def sales_driver_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return drivers.sales_driver_report(_mart(spark, sf_dir))


# --- input reports ---------------------------------------------------------------

def input_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.input_profile(load_inputs(spark, sf_dir))


def duplicate_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.duplicate_key_report(load_inputs(spark, sf_dir))


def unknown_store_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.unknown_store_report(load_inputs(spark, sf_dir))


def oil_coverage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = _staged(spark, sf_dir)
    return reports.oil_coverage_report(s.sales, s.oil)


def holiday_scope_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.holiday_scope_report(load_inputs(spark, sf_dir).holidays)


def malformed_date_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.malformed_date_report(load_inputs(spark, sf_dir))


def family_variant_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.family_variant_report(load_inputs(spark, sf_dir).sales)


# --- delivery feed -----------------------------------------------------------------

def _feed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "sales_feed_lines")


def ingest_sales_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the delivery lines and publish them as the sales staging table."""
    return _stage_and_publish(spark, feed.feed_records(_feed_lines(spark, sf_dir)), refresh.STAGING_TABLES["sales"])


def ingest_sales_feed_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strict ingest: raises on the first malformed data line, publishing nothing."""
    return _stage_and_publish(spark, feed.ingest_strict(_feed_lines(spark, sf_dir)), refresh.STAGING_TABLES["sales"])


def quarantine_sales_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage_and_publish(spark, feed.quarantine(_feed_lines(spark, sf_dir)), refresh.QUARANTINE_TABLE)


def feed_lateness_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed.lateness_report(_feed_lines(spark, sf_dir))


def upsert_sales_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set malformed lines aside, merge the others into the staged history and rewrite the sales staging table."""
    store = TableStore.fresh(spark)
    lines = _feed_lines(spark, sf_dir)
    store.overwrite(feed.quarantine(lines), refresh.QUARANTINE_TABLE)
    store.overwrite(feed.feed_winners(lines), refresh.WINNERS_TABLE)
    winners = store.read(refresh.WINNERS_TABLE)
    merged = feed.merge_winners(_staged(spark, sf_dir).sales, winners)
    store.overwrite(merged.select(*feed.FEED_COLUMNS), refresh.STAGING_TABLES["sales"])
    return feed.mark_source(store.read(refresh.STAGING_TABLES["sales"]), winners)


def sales_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every version of every sales figure, replacing what an earlier run published."""
    store = TableStore.fresh(spark)
    store.replace_rows(sales_versions(_staged(spark, sf_dir).sales, _feed_lines(spark, sf_dir)), "sales_versions")
    return store.read("sales_versions")


def refresh_mart_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the mart, then rebuild only the dates touched by the merged deliveries."""
    store = TableStore.fresh(spark)
    staged = _staged(spark, sf_dir)
    store.overwrite(build_mart(staged, by_month=True), refresh.MART_TABLE, ["year", "month"], grouped=True)
    refresh.refresh_mart_dates(store, staged, _feed_lines(spark, sf_dir))
    return store.read(refresh.MART_TABLE).select(*MART_COLUMNS)


# --- model ------------------------------------------------------------------------

#: Mart columns that drawing the sample, fitting and scoring read.
MODEL_COLUMNS = [*ROW_KEY, *TRAINING_COLUMNS]


def _mart_table(spark: SparkSession, sf_dir: str, store: TableStore, columns: list[str] = MODEL_COLUMNS) -> DataFrame:
    """Every row of the mart in a table of its own, with the ``columns`` that the job reads from it.

    Without ``store_transactions`` among them, traffic only repeats rows. The
    store-days that do so are a table of their own, so its size decides whether
    the join broadcasts them.
    """
    staged = _staged(spark, sf_dir)
    if "store_transactions" not in columns:
        store.overwrite(repeated_store_days(staged.traffic), "repeated_store_days")
        staged = replace(staged, traffic=store.read("repeated_store_days"))
    store.overwrite(build_mart(staged).select(*columns), refresh.MART_TABLE)
    return store.read(refresh.MART_TABLE)


def training_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = TableStore.fresh(spark)
    return draw_sample(_mart_table(spark, sf_dir, store)).select(*TRAINING_COLUMNS)


def holdout_split_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = TableStore.fresh(spark)
    sample = draw_sample(_mart_table(spark, sf_dir, store))
    store.overwrite(sample, "training_sample")
    sizes = split_sizes(holdout_split(store.read("training_sample")))
    return sizes.select(*[F.col(c).cast("int") for c in ("n_rows", "n_train", "n_test")])


def hash_split_full_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    return split_sizes(hash_split(_mart(spark, sf_dir)))


def dummy_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = TableStore.fresh(spark)
    mart = _mart_table(spark, sf_dir, store, [*ROW_KEY, *ENCODED_COLUMNS])
    return dummy_features(mart, category_levels(mart))


def design_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = TableStore.fresh(spark)
    mart = _mart_table(spark, sf_dir, store)
    return build_design(mart, DesignSpec(levels=category_levels(mart)))


def training_median_impute(spark: SparkSession, sf_dir: str) -> DataFrame:
    return training_median(_mart(spark, sf_dir))


def _family_mean_scored(spark: SparkSession, sf_dir: str, keys: list[str]) -> DataFrame:
    """The ``keys`` and label of every mart row, with its family's mean label as prediction.

    The means are a table of their own, so its size decides whether the join broadcasts them.
    """
    store = TableStore.fresh(spark)
    mart = _mart_table(spark, sf_dir, store, [*keys, "family", "sales"])
    check_labels(mart)
    rows = mart.select(*keys, "family", label_column())
    store.overwrite(rows.groupBy("family").agg(F.avg("label").alias("prediction")), "family_means")
    means = store.read("family_means")
    return rows.join(means, rows["family"].eqNullSafe(means["family"]), "left").select(
        *[rows[c] for c in keys], rows["label"], means["prediction"])


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return score(_family_mean_scored(spark, sf_dir, keys=[]))


def residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = TableStore.fresh(spark)
    store.overwrite(residual_rows(_family_mean_scored(spark, sf_dir, ROW_KEY), keys=ROW_KEY), "residuals")
    return store.read("residuals")


@contextmanager
def _fitted(spark: SparkSession, sf_dir: str):
    """A store, the prepared sample and the baseline forest; the sample is freed on leaving."""
    store = TableStore.fresh(spark)
    prep = prepare_sampled(spark, _mart_table(spark, sf_dir, store), store)
    try:
        yield store, prep, fit_prepared(prep)
    finally:
        prep.release()


def forest_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    with _fitted(spark, sf_dir) as (store, prep, fitted):
        store.overwrite(fitted.predict(prep.test).select("label", "prediction"), "forest_predictions")
    return store.read("forest_predictions")


def explain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The effect of every predictor on the forest's prediction of each test row."""
    with _fitted(spark, sf_dir) as (store, prep, fitted):
        store.overwrite(explain.explain_predictions(fitted, prep.test, f"{store.location}/explained_trees"), "prediction_effects")
    return store.read("prediction_effects")


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    with _fitted(spark, sf_dir) as (_, _, fitted):
        return fitted.importances(spark)


def top_features(spark: SparkSession, sf_dir: str, k: int = 30) -> DataFrame:
    return top_k_features(feature_importance(spark, sf_dir), k)


def save_and_reload_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the fitted pipeline under a run id, reload it, and score the test rows with both."""
    inputs = [c for c in TRAINING_COLUMNS if c != "sales"]
    with _fitted(spark, sf_dir) as (store, prep, fitted):
        path = model_path(store, "rf_" + uuid.uuid4().hex[:8])
        save_model(fitted, path)
        before = fitted.predict(prep.test.select("label", *inputs)).withColumnRenamed("prediction", "prediction_before")
        both = predict_with(load_model(path), before).withColumnRenamed("prediction", "prediction_after")
        store.overwrite(both.select("label", "prediction_before", "prediction_after"), "reload_check")
    return store.read("reload_check")


def train_forest_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = TableStore.fresh(spark)
    run = train_and_log(spark, _mart_table(spark, sf_dir, store), store)
    return run.history_row if run else RunLog(store).history().limit(0)


def train_on_full_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = TableStore.fresh(spark)
    run = train_and_log(spark, _mart_table(spark, sf_dir, store), store, full_mart=True)
    return run.history_row if run else RunLog(store).history().limit(0)


INJECTED_RUNS = [
    ("rf_20240101_000000", dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)),
    ("rf_20240101_000001", dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc)),
]


def _two_logged_runs(spark: SparkSession, sf_dir: str) -> RunLog:
    store = TableStore.fresh(spark)
    mart = _mart_table(spark, sf_dir, store)
    train_and_log_runs(spark, mart, store, INJECTED_RUNS)
    return RunLog(store)


def run_history_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _two_logged_runs(spark, sf_dir).history()


def importance_log_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _two_logged_runs(spark, sf_dir).importances()


def run_log_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    log = _two_logged_runs(spark, sf_dir)
    return audit_run_logs(log.history(), log.importances())


def score_full_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and log a run, then score every mart row with the model saved under its run id."""
    store = TableStore.fresh(spark)
    mart = _mart_table(spark, sf_dir, store)
    run = train_and_log(spark, mart, store)
    if run is None:
        return mart.select("id", "holiday_type", F.lit(0.0).alias("prediction"), F.lit(0.0).alias("predicted_sales"))
    scored = predict_with(load_model(model_path(store, run.run_id)), mart)
    return scored.select("id", "holiday_type", "prediction", F.expm1("prediction").alias("predicted_sales"))


# --- judging models and forecasting ---------------------------------------------------

def rolling_origin_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return validation.rolling_origin_validation(
        _mart_table(spark, sf_dir, TableStore.fresh(spark), ["date", *MODEL_COLUMNS]))


def permutation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    with _fitted(spark, sf_dir) as (_, prep, fitted):
        return validation.permutation_importance(fitted, prep.test)


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = TableStore.fresh(spark)
    prep = prepare_sampled(spark, _mart_table(spark, sf_dir, store), store)
    try:
        return validation.compare_models(prep)
    finally:
        prep.release()


def scheduled_retraining(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain on the mart, merge the deliveries into it, and retrain again."""
    store, staged = TableStore.fresh(spark), _staged(spark, sf_dir)
    store.overwrite(build_mart(staged, by_month=True), refresh.MART_TABLE, ["year", "month"], grouped=True)
    found = []
    for run, (run_id, ts) in enumerate(INJECTED_RUNS, start=1):
        if run > 1:
            refresh.refresh_mart_dates(store, staged, _feed_lines(spark, sf_dir))
        found.append({"run": run, **validation.retrain(spark, store.read(refresh.MART_TABLE), store, run_id, ts)})
    return spark.createDataFrame(found, "run int, n_train bigint, n_test bigint, candidate_r2 double, in_service_r2 double, promoted boolean")


def forecast_delivered_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the delivered days after the history, beside what was delivered."""
    sales = _staged(spark, sf_dir).sales
    winners = feed.feed_winners(_feed_lines(spark, sf_dir)).where(F.col("date") > F.lit(forecast.latest_day(sales)))
    targets = winners.select("date", "store_nbr", "family", "onpromotion", F.col("sales").alias("actual"))
    return forecast.forecast_days(sales, targets).drop("onpromotion")


def hierarchical_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    return forecast.hierarchical_forecast(_staged(spark, sf_dir).sales)


# --- daily job ------------------------------------------------------------------------

def full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh.full_refresh(spark, load_inputs(spark, sf_dir), TableStore.fresh(spark))


def full_refresh_with_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh.full_refresh(spark, load_inputs(spark, sf_dir), TableStore.fresh(spark),
                                feed_lines=_feed_lines(spark, sf_dir))


def resume_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a run after its mart is written, then rerun it to the end on the same store."""
    raw = load_inputs(spark, sf_dir)
    store = TableStore.fresh(spark)
    refresh.full_refresh(spark, raw, store, stop_after="mart")
    return refresh.full_refresh(spark, raw, store)


# --- databases ------------------------------------------------------------------------

def full_refresh_database(spark: SparkSession, sf_dir: str, url: str | None = None, schema: str = "APP") -> DataFrame:
    """The daily job with all of its tables in one schema of a database; models go to a folder of the warehouse."""
    store = DatabaseStore(spark, url or _embedded_database_url(), schema, TableStore.fresh(spark).location)
    tables = refresh.full_refresh(spark, load_inputs(spark, sf_dir), store)
    return tables.where(F.col("table_name") != IMPORTANCE_TABLE)


def staging_database_roundtrip(spark: SparkSession, sf_dir: str, url: str | None = None, partitions: int = 4) -> DataFrame:
    """Write the staged sales over JDBC (drop and recreate), then read them back in id ranges."""
    url = url or _embedded_database_url()
    staged = _staged(spark, sf_dir).sales
    jdbc.write_replacing_table(staged, url, "train_staging")
    back = jdbc.read_table_in_ranges(spark, url, "train_staging", "id", partitions)
    return jdbc.restore_column_types(back, staged)


def publish_mart_database(spark: SparkSession, sf_dir: str, url: str | None = None, partitions: int = 4) -> DataFrame:
    """Replace the rows of the mart table over JDBC, keeping its definition, and read it back in id ranges."""
    url = url or _embedded_database_url()
    mart = _mart(spark, sf_dir)
    jdbc.write_replacing_rows(mart, url, "sales_features_mart")
    back = jdbc.read_table_in_ranges(spark, url, "sales_features_mart", "id", partitions)
    return jdbc.restore_column_types(back, mart)


def _embedded_database_url() -> str:
    """An in-process database for jobs run without a database server."""
    return f"jdbc:derby:memory:martforge_{uuid.uuid4().hex[:12]};create=true"
