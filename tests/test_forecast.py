"""Past-sales features, sales versions and forecasts: nothing from the future, nothing lost."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from martforge.operators.metrics import regression_metrics
from martforge.plans.forecast import forecast_days, hierarchical_forecast
from martforge.plans.refresh import staged_frames
from martforge.schemas import STAGED_SALES
from martforge.sources.tables import load_inputs
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return staged_frames(load_inputs(spark, f"{data_dir}/sf0.001")).sales.cache()


def test_forecast_of_later_days(spark, sales):
    cutoff = dt.date(2022, 11, 30)
    known, later = sales.where(F.col("date") <= F.lit(cutoff)), sales.where(F.col("date") > F.lit(cutoff)).dropna(subset=["family", "store_nbr"])
    # Made up for the test: a store and a family without history.
    new = spark.createDataFrame([(-1, dt.date(2022, 12, 5), 999_999, "UNKNOWN", 1.0, 3)], STAGED_SALES)
    targets = later.unionByName(new)
    found = forecast_days(known, targets).cache()
    assert found.count() == targets.count() and found.where("forecast IS NULL OR isnan(forecast) OR forecast < 0").isEmpty()
    scored = found.select(F.log1p("sales").alias("label"), F.log1p("forecast").alias("prediction"))
    assert regression_metrics(scored).first().r2 > 0.2
    changed = forecast_days(known, targets.withColumn("sales", F.lit(0.0)))
    assert_same_rows(changed.drop("sales").collect(), found.drop("sales").collect(), "changed actuals")


def test_totals_agree(spark, sales):
    rows = hierarchical_forecast(sales).collect()
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    series = [r for r in rows if r.level == "store_family"]
    for level, key in (("store", lambda r: r.store_nbr), ("family", lambda r: r.family), ("all", lambda r: None)):
        for column in ("forecast", "actual"):
            sums: dict = {}
            for r in series:
                sums[r.date, key(r)] = sums.get((r.date, key(r)), 0.0) + r[column]
            found = {(r.date, key(r)): r[column] for r in rows if r.level == level}
            assert found.keys() == sums.keys() and all(math.isclose(found[k], sums[k], rel_tol=1e-6, abs_tol=1e-9) for k in sums)
    families = [r for r in rows if r.level == "family"]
    assert sum(abs(r.actual - r.forecast) for r in families) < sum(abs(r.actual) for r in families)
    last = sales.agg(F.max("date")).first()[0]
    changed = sales.withColumn("sales", F.when(F.datediff(F.lit(last), "date") < 14, 0.0).otherwise(F.col("sales")))
    key = ["level", "date", "store_nbr", "family", "forecast"]
    assert_same_rows(hierarchical_forecast(changed).select(*key).collect(), [tuple(r[k] for k in key) for r in rows], "changed actuals")
