"""Sampling, encoding, metrics, the forest pipeline and run logs on small inputs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from martforge.operators.encoding import DesignSpec, InvalidLabelError, category_levels, design_matrix, dummy_features
from martforge.operators.metrics import regression_metrics, residuals
from martforge.operators.ranking import audit_run_logs, top_k_features
from martforge.operators.sampling import hash_split, holdout_split, split_sizes, training_sample
from martforge.plans.model import load_model, predict_with, training_median
from martforge.plans.refresh import MART_TABLE, STAGING_TABLES, full_refresh, staged_frames
from martforge.plans.training import DuplicateRunError, RunLog, model_path, train_and_log
from martforge.operators.mart import build_mart
from martforge.sources.store import TableStore
from martforge.sources.tables import load_inputs
from tests.compare import assert_same_rows

SMALL = {"num_trees": 5, "max_depth": 5}


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return build_mart(staged_frames(load_inputs(spark, f"{data_dir}/sf0.001"))).cache()


def test_level_order_and_names(spark):
    df = spark.createDataFrame([(1, None, 1, 1, "A", 0.0), (2, None, 10, 2, "B/C, D", 0.0), (3, None, 2, 3, "E.F", 0.0),
                                (4, None, None, 1, "A", 0.0)],
                               "id bigint, holiday_type string, cluster int, day_of_week int, family string, sales double")
    df = df.withColumn("month", F.lit(1))
    levels = category_levels(df)
    assert levels["cluster"] == [1, 2, 10]
    spec = DesignSpec(levels=levels)
    assert [n for n in spec.names if n.startswith(("cluster", "family", "month"))] == [
        "cluster_2", "cluster_10", "family_B/C, D", "family_E.F"]
    named = {r.id: r.cluster_feature for r in dummy_features(df, levels).collect()}
    assert named == {1: None, 2: "cluster_10", 3: "cluster_2", 4: None}


def test_label_check_names_the_count(spark):
    df = spark.createDataFrame([(1, "x", -1.0), (2, "x", float("nan")), (3, "x", 1.0)], "id bigint, holiday_type string, sales double")
    with pytest.raises(InvalidLabelError, match="2 rows"):
        design_matrix(df, DesignSpec(levels={}))


def test_metric_and_residual_fixture(spark):
    df = spark.createDataFrame([(0.0, 0.0), (math.log(2), math.log(2)), (math.log(4), math.log(2))], "label double, prediction double")
    m = regression_metrics(df).first()
    assert m.n == 3 and abs(m.rmse - math.sqrt(4 / 3)) < 1e-9 and abs(m.r2 - 0.5) < 1e-9
    res = sorted((round(r.fitted, 9), round(r.residual, 9)) for r in residuals(df).collect())
    assert res == [(0.0, 0.0), (1.0, 0.0), (1.0, 2.0)]
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "label double, prediction double")
    assert regression_metrics(const).first().r2 == 0.0


def test_top_k_ties_by_name(spark):
    imp = spark.createDataFrame([(f"f{i}", w) for i, w in enumerate([0.3, 0.1, 0.1, 0.2, 0.05, 0.15, 0.1])],
                                "feature string, importance double")
    out = [tuple(r) for r in top_k_features(imp, 30).collect()]
    assert [r[0] for r in out] == list(range(1, 8))
    assert [r[1] for r in out] == ["f0", "f3", "f5", "f1", "f2", "f6", "f4"]


def test_sample_and_split_sizes(spark, mart):
    total = mart.count()
    s = training_sample(mart, n=1000).cache()
    assert s.count() == 1000
    again = training_sample(mart.repartition(3), n=1000)
    assert sorted(map(tuple, s.drop("draw").collect()), key=repr) == sorted(map(tuple, again.drop("draw").collect()), key=repr)
    small = training_sample(mart, n=11)
    sizes = split_sizes(holdout_split(small)).first()
    assert (sizes.n_rows, sizes.n_train, sizes.n_test) == (11, 8, 3)
    h = split_sizes(hash_split(mart)).first()
    assert h.n_rows == total and h.n_train + h.n_test == total
    assert abs(h.n_test - 0.2 * total) <= 4 * math.sqrt(0.16 * total) + 1 + total * 0.01


def test_copies_of_a_row_are_drawn_one_by_one(spark, mart):
    others = mart.dropDuplicates(["id"]).orderBy("id").limit(1001).cache()
    first = others.agg(F.min("id")).first()[0]
    copies = others.where(F.col("id") == first).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(1000)))).drop("copy")
    sample = training_sample(copies.unionByName(others.where(F.col("id") != first)), n=1000).cache()
    drawn = sample.where(F.col("id") == first).count()
    assert sample.count() == 1000 and 400 < drawn < 600
    held_out = holdout_split(sample).where(F.col("is_test") & (F.col("id") == first)).count()
    assert 0.1 * drawn < held_out < 0.3 * drawn


def test_full_mart_training_and_scoring(spark, mart):
    store = TableStore.fresh(spark, "t")
    run = train_and_log(spark, mart, store, full_mart=True, **SMALL)
    assert run.n_train + run.n_test == mart.count() and run.predictions.count() == run.n_test
    scored = predict_with(load_model(model_path(store, run.run_id)), mart)
    assert scored.where(F.col("prediction").isNotNull() & ~F.isnan("prediction")).count() == mart.count()


def test_median_within_rank_error(spark, mart):
    row = training_median(mart).first()
    prices = sorted(r.oil_price for r in mart.where("oil_price IS NOT NULL").select("oil_price").collect())
    k = len(prices)
    ranks = [i + 1 for i, p in enumerate(prices) if p == row.fill_value]
    assert ranks and min(abs(r - k / 2) for r in ranks) <= 0.001 * k + 1


def test_training_run_logs_and_reload(spark, mart):
    store = TableStore.fresh(spark, "t")
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    run = train_and_log(spark, mart, store, run_id="rf_20240101_000000", run_ts=ts, n=2000, **SMALL)
    row = run.history_row.first()
    assert (row.n_train, row.n_test) == (1600, 400) and row.rmse >= 0 and math.isfinite(row.r2)
    imp = run.fitted.importances(spark)
    assert imp.count() == run.fitted.spec.size
    assert abs(imp.agg(F.sum("importance")).first()[0] - 1.0) < 1e-9
    with pytest.raises(DuplicateRunError):
        train_and_log(spark, mart, store, run_id="rf_20240101_000000", run_ts=ts, n=2000, **SMALL)
    log = RunLog(store)
    assert log.history().count() == 1
    audit = audit_run_logs(log.history(), log.importances()).collect()
    assert len(audit) == 1 and audit[0].ok
    reloaded = load_model(model_path(store, run.run_id))
    test = run.predictions.select("id", "holiday_type")
    a = run.fitted.model.transform(mart).select("id", "holiday_type", "prediction")
    b = predict_with(reloaded, mart).select("id", "holiday_type", "prediction")
    assert_same_rows(a.collect(), b.collect(), "reload")
    assert test.count() == 400


def test_empty_mart_skips_training(spark, mart):
    store = TableStore.fresh(spark, "t")
    assert train_and_log(spark, mart.limit(0), store, **SMALL) is None
    assert not store.exists("model_run_history")


def test_full_refresh_and_resume(spark, data_dir):
    raw = load_inputs(spark, f"{data_dir}/sf0.001")
    expected_mart = build_mart(staged_frames(raw)).count()
    store = TableStore.fresh(spark, "t")
    full_refresh(spark, raw, store, stop_after="model", n=500, **SMALL)
    assert all(store.exists(t) for t in STAGING_TABLES.values())
    assert store.read("model_run_history").count() == 0
    out = {r.table_name: r.rows for r in full_refresh(spark, raw, store, n=500, **SMALL).collect()}
    assert out[MART_TABLE] == expected_mart
    assert out["model_run_history"] == 1
    assert not any(t in out for t in STAGING_TABLES.values())
    out2 = {r.table_name: r.rows for r in full_refresh(spark, raw, store, run_id="rf_second", n=500, **SMALL).collect()}
    assert out2[MART_TABLE] == expected_mart and out2["model_run_history"] == 2
