"""Typed CSV scans and exports.

Files carry a header line and bind to a fixed schema by position. Quoting uses
double quotes with doubled inner quotes. Blanks around fields are kept on both
read and write, so text survives a round trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of one written file.
ROWS_PER_FILE = 1_000_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Read CSV files with a header, binding columns to ``schema`` by position.

    Lenient mode turns bad numbers, empty fields and missing fields into
    nulls; strict mode fails on the first malformed record. An unquoted empty
    field is null while a quoted empty field ``""`` is empty text (the null
    marker is set to a character that never occurs). Records are single-line,
    so large files split across tasks.
    """
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("multiLine", "false")
        .option("enforceSchema", "true")
        .csv(path)
    )


def _one_line(name: str) -> Column:
    c = F.col(name)
    error = F.raise_error(F.lit(f"text with a line break in column {name} cannot be written as one CSV line"))
    return F.when(c.rlike("[\r\n]"), error.cast("string")).otherwise(c).alias(name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as compressed CSV files with a header, replacing the folder.

    A compressed file is read by one task, so files hold a bounded number of rows.

    Null is written as an empty field and empty text as ``""``, so both read
    back as they were; NaN is written as ``NaN``. A record is one line, so text
    with a line break fails the job.
    """
    (
        df.select(*[_one_line(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema])
        .write.mode("overwrite")
        .options(**_COMMON)
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("compression", "gzip")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )
