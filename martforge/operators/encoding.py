"""Dummy encoding and the model's ordered feature vector.

Levels of each encoded column are its distinct non-null values sorted in the
column's own type (2 before 10; text by code point). The smallest level is
dropped and every other level L gives an indicator ``<column>_<L>``. A null
or unseen value has every indicator at 0. Feature order is fixed: the three
numeric predictors, the three event flags, then the indicators of cluster,
day of week, month and family. Every feature is a Spark SQL expression, so the
same text builds a column here and a saved ``SQLTransformer`` in the model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENCODED_COLUMNS = ["cluster", "day_of_week", "month", "family"]
NUMERIC_FEATURES = ["onpromotion", "oil_price", "store_transactions"]
FLAG_FEATURES = ["is_national_holiday", "is_regional_holiday", "is_local_holiday"]


def category_levels(df: DataFrame, columns: list[str] = ENCODED_COLUMNS) -> dict[str, list]:
    """Sorted distinct non-null levels per column, in one distributed aggregate.

    Only the level lists reach the driver; their size is the number of
    categories, not of rows.
    """
    row = df.agg(*[F.sort_array(F.collect_set(F.col(c))).alias(c) for c in columns]).first()
    return {c: list(row[c] or []) for c in columns}


def level_text(level) -> str:
    if isinstance(level, bool):
        return str(level).lower()
    if isinstance(level, float) and level.is_integer():
        return str(int(level))
    return str(level)


def indicator_name(column: str, level) -> str:
    return f"{column}_{level_text(level)}"


def sql_literal(value) -> str:
    """A Spark SQL literal for an int, float or text level."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return repr(value) + "D"
    return str(int(value))


@dataclass
class DesignSpec:
    """Levels and fill value that define the feature vector."""

    levels: dict[str, list]
    oil_fill: float | None = None
    names: list[str] = field(default_factory=list)
    expressions: list[str] = field(default_factory=list)

    def __post_init__(self):
        names, exprs = [], []
        for c in NUMERIC_FEATURES:
            e = f"CAST(`{c}` AS DOUBLE)"
            if c == "oil_price" and self.oil_fill is not None:
                e = f"coalesce({e}, {sql_literal(float(self.oil_fill))})"
            names.append(c)
            exprs.append(e)
        for c in FLAG_FEATURES:
            names.append(c)
            exprs.append(f"CASE WHEN `{c}` THEN 1.0D ELSE 0.0D END")
        for c in ENCODED_COLUMNS:
            for level in self.levels.get(c, [])[1:]:
                names.append(indicator_name(c, level))
                exprs.append(f"CASE WHEN `{c}` = {sql_literal(level)} THEN 1.0D ELSE 0.0D END")
        self.names, self.expressions = names, exprs

    @property
    def size(self) -> int:
        return len(self.names)


def dummy_features(df: DataFrame, levels: dict[str, list]) -> DataFrame:
    """Per row and encoded column, the name of the indicator that is 1 (null for null or the dropped level)."""
    out = []
    for c in ENCODED_COLUMNS:
        kept = levels.get(c, [])[1:]
        if not kept:
            out.append(F.lit(None).cast("string").alias(f"{c}_feature"))
            continue
        value = F.col(c)
        expr = F.when(value.isin(*kept), F.concat(F.lit(f"{c}_"), value.cast("string")))
        out.append(expr.alias(f"{c}_feature"))
    return df.select("id", "holiday_type", *out)


class InvalidLabelError(ValueError):
    """Raised when sales cannot be turned into a finite log label."""


def check_labels(df: DataFrame) -> None:
    """Fail, naming the count, when any sales is null, NaN or at most -1."""
    s = F.col("sales")
    bad = df.agg(F.count_if(s.isNull() | F.isnan(s) | (s <= -1)).alias("n")).first()["n"]
    if bad:
        raise InvalidLabelError(f"{bad} rows have a null, NaN or <= -1 sales value; log1p label is undefined")


def label_column() -> F.Column:
    return F.log1p(F.col("sales")).alias("label")


def design_matrix(df: DataFrame, spec: DesignSpec) -> DataFrame:
    """id, holiday_type, label and the ordered feature list (a null price stays null)."""
    check_labels(df)
    features = F.array(*[F.expr(e) for e in spec.expressions])
    return df.select(
        "id", "holiday_type", label_column(), features.alias("features"),
        F.lit(spec.size).cast("int").alias("n_features"),
    )
