"""Field splitting, repeated deliveries, the partitioned mart refresh and the run logs after an interruption."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from martforge.functions.dates import parse_date_text
from martforge.operators.mart import build_mart
from martforge.plans import refresh
from martforge.plans.training import DuplicateRunError, RunLog, train_and_log, train_and_log_runs
from martforge.sources.csvio import write_csv
from martforge.sources.store import TableStore
from martforge.sources.tables import load_inputs, load_table
from martforge.streaming.feed_stream import FEED_LINE_SCHEMA, FeedStreamTables, run_feed_stream, stream_records
from tests.compare import assert_same_rows

SMALL = {"num_trees": 3, "max_depth": 3, "n": 1000}
LONG = "x," * 100_000


def test_date_with_a_line_break_is_none(spark):
    texts = spark.createDataFrame([("2021-01-05\n",), ("2021-01-05",), ("2021-01-05 x\n",)], "t string")
    assert [r[0] for r in texts.select(parse_date_text("t")).collect()] == [None, dt.date(2021, 1, 5), dt.date(2021, 1, 5)]


def test_file_landing_twice_counts_once(spark):
    store = TableStore.fresh(spark, "t")
    rows = [("sales_2023-01-02.csv", dt.datetime(2023, 1, 3), 1, "id,date,store_nbr,family,sales,onpromotion"),
            ("sales_2023-01-02.csv", dt.datetime(2023, 1, 3), 2, "1,2023-01-02,1,FOOD,2.5,0")]
    lines = spark.createDataFrame(rows, "file_name string, received_at timestamp, line_number int, line string")
    lines = lines.select(*[F.col(f.name).cast(f.dataType) for f in FEED_LINE_SCHEMA])
    for copy in "ab":
        lines.write.parquet(f"{store.location}/landing/{copy}")
    tables = FeedStreamTables(f"{store.location}/stream")
    run_feed_stream(spark, f"{store.location}/landing/*", tables).awaitTermination()
    assert stream_records(spark, tables).count() == 1


def test_stopped_run_keeps_its_id_and_parameters_are_logged(spark, data_dir):
    mart = build_mart(refresh.staged_frames(load_inputs(spark, f"{data_dir}/sf0.001"))).cache()
    store, ts = TableStore.fresh(spark, "t"), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert train_and_log(spark, mart, store, run_id="stopped", run_ts=ts, stop_after="importances", **SMALL) is None
    with pytest.raises(DuplicateRunError):
        train_and_log(spark, mart, store, run_id="stopped", run_ts=ts, **SMALL)
    runs = train_and_log_runs(spark, mart, store, [("one", ts), ("two", ts)], **SMALL)
    assert [r.run_id for r in runs] == ["one", "two"] and RunLog(store).history().count() == 2
    params = json.loads(runs[0].history_row.first().params_json)
    assert (params["n_estimators"], params["max_depth"]) == (3, 3)
    with pytest.raises(DuplicateRunError):
        train_and_log_runs(spark, mart, store, [("three", ts), ("two", ts)], **SMALL)


def test_only_missing_sales_are_left_out(spark, data_dir):
    mart = build_mart(refresh.staged_frames(load_inputs(spark, f"{data_dir}/sf0.001"))).cache()
    missing = mart.withColumn("sales", F.when(F.col("id") % 10 != 0, F.col("sales")))
    run = train_and_log(spark, missing, TableStore.fresh(spark, "t"), missing_sales="exclude", **SMALL)
    assert run.n_excluded == missing.where("sales IS NULL").count() > 0
    with pytest.raises(ValueError):
        train_and_log(spark, mart.withColumn("sales", F.lit(-2.0)), TableStore.fresh(spark, "t"), missing_sales="exclude", **SMALL)


def test_one_bad_value_fails_whether_drawn_or_not(spark, data_dir):
    mart = build_mart(refresh.staged_frames(load_inputs(spark, f"{data_dir}/sf0.001"))).cache()
    first = mart.agg(F.min("id")).first()[0]
    bad = mart.withColumn("sales", F.when(F.col("id") == first, -2.0).otherwise(F.col("sales")))
    with pytest.raises(ValueError, match="1 rows"):
        train_and_log(spark, bad, TableStore.fresh(spark, "t"), missing_sales="exclude", **{**SMALL, "n": 10})


def test_mart_from_csv_equals_mart_from_tables(spark, data_dir):
    raw, store = load_inputs(spark, f"{data_dir}/odd"), TableStore.fresh(spark, "t")
    files = {name: f"{store.location}/files/{name}" for name in ("sales", "traffic", "oil", "stores", "holidays")}
    for name, path in files.items():
        write_csv(getattr(raw, name), path)
    got = refresh.mart_from_csv(spark, files, store)
    assert_same_rows(got.collect(), build_mart(refresh.staged_frames(raw)).collect(), "mart from CSV")


def test_text_with_a_line_break_is_refused(spark):
    with pytest.raises(Exception, match="line break in column t"):
        write_csv(spark.createDataFrame([("a\nb",)], "t string"), f"{TableStore.fresh(spark, 't').location}/x")
