"""Structured Streaming ingestion of delivery files.

Delivered files land in a folder as Parquet files of their lines
(file_name, received_at, line_number, line). A file stream picks up new
files; each micro-batch parses its lines, writes the records, the quarantined
lines and, when staged dimension tables are given, the enriched mart rows.

Exactly-once results come from three durable pieces: the stream checkpoint
records which landing files were read; every output is written into a
partition named by the batch id with dynamic partition overwrite, so a
replayed batch replaces its own partial output instead of adding to it; and a
table of taken file names makes a file that arrives again under the same name
contribute nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martforge.operators.feed import FEED_COLUMNS, parse_data_lines
from martforge.operators.mart import StagedInputs, build_mart
from martforge.schemas import MART_COLUMNS

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


@dataclass(frozen=True)
class FeedStreamTables:
    """Output folders of the stream, each partitioned by batch id."""

    root: str

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def mart_rows(self) -> str:
        return f"{self.root}/mart_rows"

    @property
    def files(self) -> str:
        return f"{self.root}/files"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def read(self, spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
        try:
            return spark.read.parquet(path).select(*columns)
        except Exception as exc:  # no batch has written this output yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _process_batch(spark: SparkSession, tables: FeedStreamTables, staged: StagedInputs | None):
    def process(batch: DataFrame, batch_id: int) -> None:
        taken = tables.read(spark, tables.files, ["file_name", "batch_id"])
        lines = batch
        if taken is not None:
            earlier = taken.where(F.col("batch_id") < F.lit(int(batch_id))).select("file_name").distinct()
            lines = lines.join(earlier, "file_name", "left_anti")
        # Within one batch a name delivered twice counts once: keep its first arrival, and each line of that once.
        first = lines.groupBy("file_name").agg(F.min("received_at").alias("__first"))
        lines = lines.join(first, "file_name").where(F.col("received_at") == F.col("__first"))
        lines = lines.groupBy("file_name", "received_at", "line_number").agg(F.min("line").alias("line"))
        lines = lines.persist()
        parsed = parse_data_lines(lines)
        _write_batch(parsed.select(*FEED_COLUMNS), tables.records, batch_id)
        _write_batch(parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason"),
                     tables.quarantine, batch_id)
        if staged is not None:
            _write_batch(build_mart(staged.with_sales(parsed.select(*FEED_COLUMNS))), tables.mart_rows, batch_id)
        _write_batch(lines.select("file_name").distinct(), tables.files, batch_id)
        lines.unpersist()

    return process


def run_feed_stream(spark: SparkSession, landing_dir: str, tables: FeedStreamTables,
                    staged: StagedInputs | None = None, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Start the delivery stream over ``landing_dir``.

    With ``available_now`` the stream takes every file present and stops;
    otherwise it polls at ``processing_time``. Restarting with the same
    ``tables`` resumes from the checkpoint.
    """
    source = spark.readStream.schema(FEED_LINE_SCHEMA).parquet(landing_dir)
    writer = (
        source.writeStream.foreachBatch(_process_batch(spark, tables, staged))
        .option("checkpointLocation", tables.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def stream_records(spark: SparkSession, tables: FeedStreamTables) -> DataFrame:
    out = tables.read(spark, tables.records, FEED_COLUMNS)
    return out if out is not None else spark.createDataFrame([], "id bigint, date date, store_nbr int, family string, sales double, onpromotion int")


def stream_quarantine(spark: SparkSession, tables: FeedStreamTables) -> DataFrame:
    out = tables.read(spark, tables.quarantine, ["file_name", "line_number", "line", "reason"])
    return out if out is not None else spark.createDataFrame([], "file_name string, line_number int, line string, reason string")


def stream_mart_rows(spark: SparkSession, tables: FeedStreamTables) -> DataFrame:
    out = tables.read(spark, tables.mart_rows, MART_COLUMNS)
    if out is None:
        raise ValueError("the stream has not produced mart rows yet")
    return out
