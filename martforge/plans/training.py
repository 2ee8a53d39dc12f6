"""Train, score, save and log the forest baseline.

The job samples the mart, splits the sample, derives the encoding from the
sample and the price fill from its train side, fits the forest, scores the
test side, keeps the residuals, and logs the run. Log writes are ordered so
that a history row marks a complete run: the model is saved first, then the
importances are appended, and the history row comes last. A run id that either
log already holds is refused before anything is written, so what a stopped run
left behind never mixes with a later one.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.encoding import check_labels, label_column
from martforge.operators.metrics import regression_metrics, residuals
from martforge.operators.sampling import ROW_KEY, SAMPLE_SIZE, SEED, hash_split, holdout_split, training_sample
from martforge.plans.model import (
    MAX_DEPTH, MODEL_NAME, NUM_TREES, FittedForest, design_spec, fit_forest, save_model,
)
from martforge.schemas import FEATURE_IMPORTANCE, RUN_HISTORY, TRAINING_COLUMNS
from martforge.sources.store import TableStore

HISTORY_TABLE = "model_run_history"
IMPORTANCE_TABLE = "model_feature_importance"
SAMPLE_TABLE = "training_sample"
RESIDUALS_TABLE = "test_residuals"
#: Rows that one task of a fit works on. More tasks would each send the statistics of all tree nodes.
ROWS_PER_PARTITION = 200_000


class DuplicateRunError(ValueError):
    """Raised when a run id is already in one of the run logs."""


def run_id_for(ts: dt.datetime) -> str:
    """'rf_' followed by the UTC start time as YYYYMMDD_HHMMSS."""
    return "rf_" + ts.astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def spread_for_fit(df: DataFrame, rows: int) -> DataFrame:
    """Put training rows into a few partitions, by their number alone, in a repeatable order.

    Hash partitioning on the row key plus a sort by every column inside each
    partition keeps bootstrap draws repeatable across reruns and clusters: rows
    that still tie are equal.
    """
    rest = sorted(set(df.columns) - set(ROW_KEY))
    return df.repartition(max(1, math.ceil(rows / ROWS_PER_PARTITION)), *ROW_KEY).sortWithinPartitions(*ROW_KEY, *rest)


@dataclass
class PreparedTraining:
    sample: DataFrame
    train: DataFrame
    test: DataFrame
    n_train: int
    n_test: int
    kept: DataFrame

    def release(self) -> None:
        """Free the cached rows; frames made from them are computed again when read."""
        self.kept.unpersist()


def prepare_split(split: DataFrame, sample: DataFrame | None = None) -> PreparedTraining:
    """Keep marked rows (``is_test``) ready for fitting; levels come from ``sample``, or from the train side without one."""
    used = dict.fromkeys([*ROW_KEY, *TRAINING_COLUMNS])
    split = split.select(*used, "is_test", label_column().alias("label"))
    n_test, rows = split.agg(F.count_if("is_test"), F.count("*")).first()
    split = spread_for_fit(split, rows).cache()
    train = split.where(~F.col("is_test"))
    return PreparedTraining(train if sample is None else sample, train, split.where("is_test"), rows - n_test, n_test, split)


def prepare_sampled(spark: SparkSession, mart: DataFrame, store: TableStore, n: int = SAMPLE_SIZE,
                    seed: int = SEED) -> PreparedTraining:
    """Draw and keep the sample as a table, then split it exactly. Bad sales anywhere in the mart raise, drawn or not."""
    check_labels(mart)
    store.overwrite(training_sample(mart, n, seed), SAMPLE_TABLE)
    sample = store.read(SAMPLE_TABLE)
    return prepare_split(holdout_split(sample, seed=seed), sample)


def prepare_full(spark: SparkSession, mart: DataFrame, seed: int = SEED) -> PreparedTraining:
    """Split the whole mart by per-row draw; levels and fill then come from the train side."""
    check_labels(mart)
    return prepare_split(hash_split(mart, seed=seed))


def fit_prepared(prep: PreparedTraining, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                 seed: int = SEED) -> FittedForest:
    spec = design_spec(prep.sample, prep.train)
    return fit_forest(prep.train, spec, num_trees, max_depth, seed)


class RunLog:
    """The two append-only run log tables of a store."""

    def __init__(self, store: TableStore):
        self.store = store

    def ensure(self) -> None:
        self.store.ensure(HISTORY_TABLE, RUN_HISTORY)
        self.store.ensure(IMPORTANCE_TABLE, FEATURE_IMPORTANCE)

    def has_run(self, run_id: str) -> bool:
        """Whether either log holds the id; a run that stopped halfway leaves importances only."""
        return any(self.store.exists(t) and not self.store.read(t).where(F.col("run_id") == run_id).isEmpty()
                   for t in (HISTORY_TABLE, IMPORTANCE_TABLE))

    def history(self) -> DataFrame:
        return self.store.read(HISTORY_TABLE)

    def importances(self) -> DataFrame:
        return self.store.read(IMPORTANCE_TABLE)

    def append_importances(self, run_id: str, importances: DataFrame) -> None:
        self.store.append(importances.select(F.lit(run_id).alias("run_id"), "feature", "importance"), IMPORTANCE_TABLE)

    def append_history(self, row: DataFrame) -> None:
        self.store.append(row, HISTORY_TABLE)


def model_path(store: TableStore, run_id: str) -> str:
    return f"{store.location}/models/{run_id}"


@dataclass
class TrainingRun:
    run_id: str
    history_row: DataFrame
    fitted: FittedForest
    predictions: DataFrame
    n_train: int
    n_test: int
    n_excluded: int


def train_and_log(spark: SparkSession, mart: DataFrame, store: TableStore, run_id: str | None = None,
                  run_ts: dt.datetime | None = None, **options) -> TrainingRun | None:
    """Train the baseline on ``mart`` and log the run; ``None`` when the mart is empty or the run was stopped.

    Options are those of ``train_and_log_runs``.
    """
    ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    runs = train_and_log_runs(spark, mart, store, [(run_id or run_id_for(ts), ts)], **options)
    return runs[0] if runs else None


def train_and_log_runs(spark: SparkSession, mart: DataFrame, store: TableStore, runs: list[tuple[str, dt.datetime]],
                       full_mart: bool = False, n: int = SAMPLE_SIZE, seed: int = SEED, num_trees: int = NUM_TREES,
                       max_depth: int = MAX_DEPTH, stop_after: str | None = None,
                       missing_sales: str = "fail") -> list[TrainingRun]:
    """Train and log one forest for each run id and start time in ``runs``.

    The sample is prepared once. Forests are fitted and saved at the same time,
    as one leaves cores idle while it is saved; the logs are written one run
    after the other. ``stop_after`` ('model' or 'importances') ends each run
    after that write, as an interruption would: no history row.
    ``missing_sales`` decides about rows without a sales value, which delivered
    records may lack: 'fail' raises naming their count, 'exclude' trains on the
    other rows and reports the count in the result and the log. Other sales
    without a finite log label always raise.
    """
    if missing_sales not in ("fail", "exclude"):
        raise ValueError(f"missing_sales must be 'fail' or 'exclude', not {missing_sales!r}")
    excluded = 0
    if missing_sales == "exclude":
        excluded = mart.where(F.col("sales").isNull()).count()
        mart = mart.where(F.col("sales").isNotNull())
        if excluded:
            logging.getLogger(__name__).warning("%d mart rows without sales are left out of training", excluded)
    if mart.isEmpty():
        return []
    log = RunLog(store)
    log.ensure()
    for place, (run_id, _) in enumerate(runs):
        if log.has_run(run_id) or run_id in [r for r, _ in runs[:place]]:
            raise DuplicateRunError(f"run id {run_id} is already in the run logs")

    prep = prepare_full(spark, mart, seed) if full_mart else prepare_sampled(spark, mart, store, n, seed)
    try:
        params = json.dumps({"n_estimators": num_trees, "max_depth": max_depth, "n_jobs": -1, "random_state": seed})

        def fit_and_save(run: tuple[str, dt.datetime]) -> FittedForest:
            fitted = fit_prepared(prep, num_trees, max_depth, seed)
            save_model(fitted, model_path(store, run[0]))
            return fitted

        with ThreadPoolExecutor(len(runs)) as pool:
            forests = list(pool.map(fit_and_save, runs))
        if stop_after == "model":
            return []
        done = [_score_and_log(spark, store, log, prep, fitted, run_id, ts, params, stop_after, excluded)
                for fitted, (run_id, ts) in zip(forests, runs)]
    finally:
        prep.release()
    return [run for run in done if run]


def _score_and_log(spark: SparkSession, store: TableStore, log: RunLog, prep: PreparedTraining, fitted: FittedForest,
                   run_id: str, ts: dt.datetime, params: str, stop_after: str | None, excluded: int) -> TrainingRun | None:
    preds = fitted.predict(prep.test).select("id", "holiday_type", "label", "prediction").cache()
    store.overwrite(residuals(preds, keys=["id", "holiday_type"]), RESIDUALS_TABLE)
    scores = regression_metrics(preds).first()
    preds.unpersist()

    log.append_importances(run_id, fitted.importances(spark))
    if stop_after == "importances":
        return None
    row = spark.createDataFrame(
        [(run_id, ts, MODEL_NAME, params, prep.n_train, prep.n_test, float(scores["rmse"]), float(scores["r2"]))], RUN_HISTORY)
    log.append_history(row)
    history_row = log.history().where(F.col("run_id") == run_id)
    return TrainingRun(run_id, history_row, fitted, preds, prep.n_train, prep.n_test, excluded)
