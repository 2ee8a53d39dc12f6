"""Helpers that the operators of this package share: durable intermediate tables and global running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors reach: ``spark.checkpoint.dir``.

    A local session may leave it unset and gets a folder in the warehouse. On a
    cluster the warehouse can be a folder of one machine, so there it must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors reach")
    return (root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints").rstrip("/")


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``df`` with running sums over one global order, without sorting everything in one task.

    The rows are cut into ranges of the order; each range adds the totals of
    the ranges before it to its own running sums. Rows that tie in the order
    get the same sum, which includes all of them. ``totals`` maps new column
    names to the values to add up. The result is kept in the shared folder.
    """
    spread = df.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id())
    spread = durable(spread.select("*", *[v.alias(f"{k}_value") for k, v in totals.items()]))
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy("range_no").agg(*[F.sum(f"{k}_value").alias(k) for k in totals]).select(
        "range_no", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"{k}_start") for k in totals])
    within = Window.partitionBy("range_no").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return spread.join(F.broadcast(starts), "range_no").select(
        *df.columns, *[(F.sum(f"{k}_value").over(within) + F.col(f"{k}_start")).alias(k) for k in totals])
