"""Named tables of one job in one catalog database.

Staging tables, the mart and the run logs live as catalog tables under the
session's warehouse, so a cluster's metastore and shared storage hold them.
Overwrite drops and recreates a table; ``replace_rows`` keeps the table's
definition and replaces only its rows; ``append`` never rewrites rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martforge.functions.spread import rebalanced

class TableStore:
    """Catalog tables in one database, created when the store opens."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "martforge") -> "TableStore":
        """A store in a new, empty database of its own."""
        return cls(spark, f"{prefix}_{uuid.uuid4().hex[:12]}")

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    @property
    def location(self) -> str:
        """Storage folder of the database; models are saved under it."""
        return self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
                  grouped: bool = False) -> None:
        """Drop and recreate ``table`` with the rows of ``df``.

        In a partitioned table every partition gets files of about equal size,
        few for a small one and several for a large one. ``grouped`` rows
        already come together by partition and are not moved again.
        """
        if partition_by and not grouped:
            df = rebalanced(df, *partition_by)
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(table))

    def replace_rows(self, df: DataFrame, table: str) -> None:
        """Replace all rows of ``table`` but keep its definition; create it when absent."""
        if self.exists(table):
            cols = self.read(table).columns
            df.select(*cols).write.insertInto(self.qualified(table), overwrite=True)
        else:
            self.overwrite(df, table)

    def replace_partitions(self, source: str, table: str) -> None:
        """Replace the partitions of ``table`` that the table ``source`` has rows for and leave all others as they are.

        Runs in a session of its own, whose settings other threads do not see.
        """
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        rows = session.table(self.qualified(source)).select(*self.read(table).columns)
        rows.write.insertInto(self.qualified(table), overwrite=True)
        self.spark.catalog.refreshTable(self.qualified(table))

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows; an absent table is created from the frame."""
        if self.exists(table):
            cols = self.read(table).columns
            df.select(*cols).write.insertInto(self.qualified(table), overwrite=False)
        else:
            df.write.mode("append").format("parquet").saveAsTable(self.qualified(table))

    def ensure(self, table: str, schema: T.StructType) -> None:
        """Create an empty ``table`` with ``schema`` when absent."""
        if not self.exists(table):
            self.spark.createDataFrame([], schema).write.format("parquet").saveAsTable(self.qualified(table))

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def row_counts(self, tables: list[str]) -> DataFrame:
        """One row per existing table among ``tables``: table_name and rows."""
        rows = [(t, int(self.read(t).count())) for t in tables if self.exists(t)]
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")
