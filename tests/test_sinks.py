"""CSV, JDBC and catalog sinks keep every row."""

import uuid

import pytest
from pyspark.sql import functions as F
from martforge.plans.refresh import STAGING_TABLES, full_refresh, staged_frames
from martforge.schemas import STAGED_SALES
from martforge.sources import csvio
from martforge.sources.store import TableStore
from martforge.sources.tables import load_inputs
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def staged(spark, data_dir):
    return staged_frames(load_inputs(spark, f"{data_dir}/odd"))


def test_csv_round_trip_keeps_text_and_nulls(spark, staged, tmp_path):
    extra = spark.createDataFrame(
        # Made up for the test: awkward family texts and values.
        [(1, None, 1, ' padded, "quoted" ', float("nan"), 0), (2, None, None, "", -5.0, 3), (3, None, 2, None, None, 0),
         (4, None, 2, "Épicerie\tfine", 1e-300, 0)],
        STAGED_SALES)
    df = staged.sales.unionByName(extra)
    path = str(tmp_path / "csv")
    csvio.write_csv(df, path)
    assert_same_rows(csvio.read_typed_csv(spark, path, STAGED_SALES).collect(), df.collect(), "csv")


def test_large_month_gets_several_files(spark):
    rows = spark.range(200_000).withColumn("month", F.when(F.col("id") % 100 > 0, 1).otherwise(2)).withColumn("x", F.rand(1))
    store, setting = TableStore.fresh(spark, "t"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "200000")
    try:
        store.overwrite(rows, "by_month", ["month"])
    finally:
        spark.conf.unset(setting)
    files = store.read("by_month").select("month", F.input_file_name().alias("file")).distinct().groupBy("month").count()
    found = {r["month"]: r["count"] for r in files.collect()}
    assert found[1] > 3 and found[2] == 1


def test_csv_files_are_compressed_and_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(csvio, "ROWS_PER_FILE", 40)
    df, path = spark.range(100).coalesce(1), f"{TableStore.fresh(spark, 't').location}/numbers"
    csvio.write_csv(df, path)
    back = csvio.read_typed_csv(spark, path, df.schema)
    files = back.inputFiles()
    assert len(files) == 3 and all(f.endswith(".csv.gz") for f in files)
    assert sorted(r.id for r in back.collect()) == list(range(100))
