"""Every delivered version of a sales figure, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.feed import FEED_COLUMNS, MERGE_KEY, well_formed_records


def sales_versions(history: DataFrame, lines: DataFrame) -> DataFrame:
    """History rows and delivered versions with ``source``, ``valid_from`` and ``valid_to``.

    A key has one version for each arrival time: the record with the largest
    file name, then the highest line number. It holds until the key's next
    version. History rows hold from the start (null) until the first one. What
    is valid at a time is what merging the files received by then would give.
    Records with a null key part are no versions; such history rows stay valid.
    """
    records = well_formed_records(lines).dropna(subset=MERGE_KEY)
    latest = F.max_by(F.struct(*FEED_COLUMNS), F.struct("file_name", "line_number")).alias("record")
    versions = records.groupBy(*MERGE_KEY, "received_at").agg(latest).select("record.*", F.col("received_at").alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy(*MERGE_KEY).orderBy("valid_from"))
    first = versions.groupBy(*MERGE_KEY).agg(F.min("valid_from").alias("valid_to"))
    kept = history.select(*FEED_COLUMNS).join(first, MERGE_KEY, "left").select(
        *FEED_COLUMNS, F.lit("history").alias("source"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return kept.unionByName(versions.select(*FEED_COLUMNS, F.lit("feed").alias("source"), "valid_from", following.alias("valid_to")))


def valid_at(versions: DataFrame, time: F.Column) -> DataFrame:
    """The sales rows known at a past moment."""
    started, ended = F.col("valid_from").isNull() | (F.col("valid_from") <= time), F.col("valid_to") <= time
    return versions.where(started & ~F.coalesce(ended, F.lit(False))).select(*FEED_COLUMNS, "source")
