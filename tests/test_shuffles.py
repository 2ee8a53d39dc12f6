"""How little the mart, the merge and the lag columns send between tasks, read off their query plans."""

import datetime as dt
import re
from dataclasses import replace
from types import SimpleNamespace
from martforge.operators.drivers import sales_driver_report
from martforge.operators.joins import repeated_store_days
from martforge.operators.mart import StagedInputs, build_mart
from martforge.plans import jobs
from martforge.plans.forecast import hierarchical_forecast
from martforge.plans.model import aggregation_memory_mb
from martforge.plans.refresh import staged_frames
from martforge.sources.store import TableStore
from martforge.sources.tables import load_inputs

SALES = "id bigint, date date, store_nbr int, family string, sales double, onpromotion int"


def _joins(df):
    """Depth and text of every join, the outermost first."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [(line.index("Join "), line.split("Join ")[1]) for line in plan.splitlines() if "Join " in line]


def _no_inputs(spark):
    return StagedInputs(
        sales=spark.createDataFrame([], SALES),
        traffic=spark.createDataFrame([], "date date, store_nbr int, transactions int"),
        oil=spark.createDataFrame([], "date date, dcoilwtico double"),
        stores=spark.createDataFrame([], "store_nbr int, city string, state string, type string, cluster int"),
        holidays=spark.createDataFrame([], "date date, type string, locale string, locale_name string"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_traffic_joins_before_the_rows_grow_wide(spark):
    staged = _no_inputs(spark)
    by_store = [(depth, "date#" in text) for depth, text in _joins(build_mart(staged)) if "store_nbr#" in text]
    assert [with_date for _, with_date in sorted(by_store)] == [False, True]


def test_tasks_of_one_executor_share_the_memory_for_split_statistics():
    conf = {"spark.executor.memory": "10g", "spark.executor.cores": "4"}
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(getConf=lambda: conf, defaultParallelism=12))
    assert aggregation_memory_mb(cluster, tasks_at_once=50) == 640
    assert aggregation_memory_mb(cluster, tasks_at_once=1) == 2560


def test_driver_report_groups_the_mart_once_where_its_rows_lie(spark):
    plan = _plan(sales_driver_report(build_mart(_no_inputs(spark))))
    assert "hashpartitioning(id#" not in plan
    assert len(re.findall(r"hashpartitioning\(store_nbr#\d+, family#", plan)) == 1


def test_jobs_keep_only_the_mart_columns_that_they_read(spark, data_dir, monkeypatch):
    written, overwrite = {}, TableStore.overwrite

    def noted(store, df, table, *args, **options):
        written[table] = df.columns
        overwrite(store, df, table, *args, **options)

    monkeypatch.setattr(TableStore, "overwrite", noted)
    jobs.dummy_encode(spark, f"{data_dir}/sf0.001")
    assert written["sales_features_mart"] == ["id", "holiday_type", "cluster", "day_of_week", "month", "family"]
    jobs.regression_metrics(spark, f"{data_dir}/sf0.001")
    assert written["sales_features_mart"] == ["family", "sales"]


def test_repeated_store_days_stand_for_traffic_whose_counts_are_not_read(spark):
    # Made-up traffic: one count, two equal ones, three different ones, and rows without a day or store.
    traffic = spark.sql("""SELECT * FROM VALUES (DATE'2023-01-01', 1, 10), (DATE'2023-01-02', 1, 5), (DATE'2023-01-02', 1, 5),
        (DATE'2023-01-03', 1, 1), (DATE'2023-01-03', 1, 2), (DATE'2023-01-03', 1, NULL), (NULL, 1, 3), (NULL, 1, 3)
        AS t(date, store_nbr, transactions)""")
    sales = spark.sql("""SELECT id, date, 1 AS store_nbr, 'A' AS family, 1D AS sales, 0 AS onpromotion FROM VALUES
        (1L, DATE'2023-01-01'), (2L, DATE'2023-01-02'), (3L, DATE'2023-01-03'), (4L, DATE'2023-01-04'), (5L, NULL) AS t(id, date)""")
    few = repeated_store_days(traffic)
    staged = replace(_no_inputs(spark), sales=sales)
    want, found = [sorted(r.id for r in build_mart(replace(staged, traffic=t)).collect()) for t in (traffic, few)]
    assert few.count() == 5 and found == want == [1, 2, 2, 3, 3, 3, 4, 5]


def test_scoring_family_means_does_not_deal_the_sales_out(spark, data_dir, monkeypatch):
    written, overwrite = {}, TableStore.overwrite

    def noted(store, df, table, *args, **options):
        written[table] = df.count()
        overwrite(store, df, table, *args, **options)

    monkeypatch.setattr(TableStore, "overwrite", noted)
    rows = jobs.residuals(spark, f"{data_dir}/sf0.01").count()
    assert rows == build_mart(staged_frames(load_inputs(spark, f"{data_dir}/sf0.01"))).count()
    assert written["repeated_store_days"] < load_inputs(spark, f"{data_dir}/sf0.01").traffic.count() / 10


def test_forecast_adds_up_sales_of_recent_days_only(spark):
    # Made-up sales: one a day of one series.
    sales = spark.createDataFrame([(i, dt.date(2023, 1, 1) + dt.timedelta(i), 1, "A", 1.0, 0) for i in range(40)], SALES)
    plan = hierarchical_forecast(sales)._jdf.queryExecution().optimizedPlan().toString()
    summed = [line for line in plan.splitlines() if "Filter " in line and "isnan(sales#" in line]
    assert summed and all(re.search(r"date#\d+ > ", line) for line in summed)
