"""Spread rows over tasks and files: over idle cores, or into parts of a good size whatever the keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fill_cores(df: DataFrame) -> DataFrame:
    """``df`` dealt over all cores if it comes in fewer partitions, as a small file or one that cannot be split does.

    For steps that cost far more than moving the rows. Larger inputs stay as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def rebalanced(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` grouped by ``columns`` into parts of about the advisory partition size.

    Adaptive execution splits a large group over several tasks, so one large
    month gives several files, and joins small ones.
    """
    return df.hint("rebalance", *columns)


def rebalanced_if_few(df: DataFrame) -> DataFrame:
    """``df``, rebalanced if it comes in fewer partitions than there are cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else rebalanced(df)
