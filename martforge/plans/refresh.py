"""The daily refresh: stage, publish the mart, train and log, drop staging.

All tables of a run live in one store: a catalog database or a relational one.

Each run rebuilds everything from the raw inputs, so late rows are picked up
by the next run. Staging and mart writes overwrite, never append, so a rerun
after an interrupted run reaches the same end state; staging is dropped only
after every other step succeeded.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.spread import rebalanced, rebalanced_if_few
from martforge.operators import normalize
from martforge.operators.feed import FEED_COLUMNS, quarantine, replace_touched_dates, touched_dates, upsert
from martforge.operators.mart import StagedInputs, build_mart
from martforge.plans.training import HISTORY_TABLE, IMPORTANCE_TABLE, train_and_log
from martforge.sources.database import DatabaseStore
from martforge.sources.store import TableStore
from martforge.sources.tables import RawInputs, load_csv_inputs

STAGING_TABLES = {
    "stores": "stores_staging",
    "oil": "oil_staging",
    "traffic": "transactions_staging",
    "holidays": "holidays_events_staging",
    "sales": "train_staging",
}
MART_TABLE = "sales_features_mart"
QUARANTINE_TABLE = "feed_quarantine"
WINNERS_TABLE = "feed_winners"
MERGED_TABLE = "train_staging_merged"
REFRESHED_TABLE = "sales_features_mart_refreshed"
STEPS = ("staging", "mart", "model", "importances")


def staged_frames(raw: RawInputs) -> StagedInputs:
    """The five normalized inputs as lazy frames."""
    return StagedInputs(
        sales=normalize.stage_sales(raw.sales),
        traffic=normalize.stage_traffic(raw.traffic),
        oil=normalize.stage_oil(raw.oil),
        stores=normalize.stage_stores(raw.stores),
        holidays=normalize.stage_holidays(raw.holidays),
    )


def write_staging(store: TableStore | DatabaseStore, staged: StagedInputs) -> None:
    """Write the five staging tables side by side, replacing earlier ones.

    An input that comes in too few pieces to keep the cluster busy, such as one
    compressed CSV file, is spread out first.
    """
    def write(attr: str) -> None:
        store.overwrite(rebalanced_if_few(getattr(staged, attr)), STAGING_TABLES[attr])

    with ThreadPoolExecutor(len(STAGING_TABLES)) as pool:
        list(pool.map(write, STAGING_TABLES))


def read_staging(store: TableStore | DatabaseStore) -> StagedInputs:
    return StagedInputs(**{attr: store.read(table) for attr, table in STAGING_TABLES.items()})


def publish_mart(store: TableStore | DatabaseStore, staged: StagedInputs) -> None:
    """Replace the mart's rows, keeping the table's definition."""
    store.replace_rows(build_mart(staged), MART_TABLE)


def refresh_mart_dates(store: TableStore, staged: StagedInputs, feed_lines: DataFrame) -> None:
    """Merge deliveries into the sales history and rebuild the mart days they touch, in the published mart itself.

    The mart is partitioned by year and month. Only months with a touched day
    are written again; the files of all others stay as they are.
    """
    store.overwrite(upsert(staged.sales, feed_lines), MERGED_TABLE)
    merged = store.read(MERGED_TABLE)
    months = touched_dates(merged).select(F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    affected = store.read(MART_TABLE).join(F.broadcast(months), ["year", "month"], "left_semi")
    store.overwrite(rebalanced(replace_touched_dates(affected, merged, staged), "year", "month"), REFRESHED_TABLE)
    store.replace_partitions(REFRESHED_TABLE, MART_TABLE)
    store.drop(REFRESHED_TABLE)


def mart_from_csv(spark: SparkSession, files: dict[str, str], store: TableStore) -> DataFrame:
    """Stage the five source CSV files, named as for ``load_csv_inputs``, and publish the mart."""
    write_staging(store, staged_frames(load_csv_inputs(spark, **files)))
    publish_mart(store, read_staging(store))
    return store.read(MART_TABLE)


def cleanup_staging(store: TableStore | DatabaseStore) -> None:
    for table in STAGING_TABLES.values():
        store.drop(table)


def full_refresh(spark: SparkSession, raw: RawInputs, store: TableStore | DatabaseStore,
                 feed_lines: DataFrame | None = None, run_id: str | None = None, run_ts: dt.datetime | None = None,
                 stop_after: str | None = None, **train_options) -> DataFrame:
    """Run the daily job and return one row per existing output table with its row count.

    With ``feed_lines``, malformed delivery lines go to the quarantine table
    and the well-formed ones are merged into the sales staging table first.
    ``stop_after`` ends the run after the named step, as an interrupted run.
    Delivered records may lack a sales value (an empty field is not a fault),
    so with a feed the model trains on the rows that have one unless the caller
    sets ``missing_sales``.
    """
    staged = staged_frames(raw)
    if feed_lines is not None:
        store.overwrite(quarantine(feed_lines), QUARANTINE_TABLE)
        staged = staged.with_sales(upsert(staged.sales, feed_lines).select(*FEED_COLUMNS))
    write_staging(store, staged)
    if stop_after != "staging":
        publish_mart(store, read_staging(store))
    if feed_lines is not None:
        train_options.setdefault("missing_sales", "exclude")
    if stop_after not in ("staging", "mart"):
        train_and_log(spark, store.read(MART_TABLE), store, run_id=run_id, run_ts=run_ts,
                      stop_after=stop_after, **train_options)
    if stop_after is None:
        cleanup_staging(store)
    tables = [MART_TABLE, HISTORY_TABLE, IMPORTANCE_TABLE, *STAGING_TABLES.values()]
    if feed_lines is not None:
        tables.insert(3, QUARANTINE_TABLE)
    return store.row_counts(tables)
