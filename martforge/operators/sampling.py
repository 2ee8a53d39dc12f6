"""Repeatable sampling and train/test splits.

Every row gets a seeded uniform draw from its own values, so results do not
depend on partitioning and reruns repeat. In the sample, rows that are equal in
every column are numbered, so each copy has a draw of its own; the whole-table
split draws by (id, holiday_type) alone and keeps copies on one side. The fixed-size sample keeps
the m rows with the smallest draws. Which ones these are is settled on two
hashes per row alone: equal rows are counted by them, a threshold on the draw
leaves slightly more than m candidates, and only then are the chosen rows
themselves looked up in the mart, which is never shuffled as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.draws import uniform_draw
from martforge.schemas import TRAINING_COLUMNS

SAMPLE_SIZE = 80000
TEST_FRACTION = 0.2
SEED = 42
ROW_KEY = ["id", "holiday_type"]
#: Copies of a row that are made from one counted row at once.
COPIES_AT_ONCE = 1 << 16
#: Sample size up to which its draws (some 50 bytes a row) are sent to every task.
BROADCAST_ROWS = 1_000_000


def split_draw(seed: int = SEED, *more: str) -> F.Column:
    return uniform_draw(seed, "split", *ROW_KEY, *more)


def row_hashes(columns: list[str]) -> list[F.Column]:
    """Two 64-bit hashes ``h1`` and ``h2`` of a row's values and of where it has nulls, which hashing skips."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(salt), nulls, *columns).alias(f"h{salt}") for salt in (1, 2)]


def numbered_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``occurrence``, a number that tells rows apart that are equal in every column.

    Equal rows are counted before the shuffle and spread out again after it, a
    bounded number at a time.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies"))
    first = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__copies"), F.lit(COPIES_AT_ONCE).cast("bigint")))
    last = F.least(F.col("__copies"), F.col("__first") + COPIES_AT_ONCE - 1)
    return counted.withColumn("__first", first).select(
        *rows.columns, F.explode(F.sequence(F.col("__first"), last)).alias("occurrence"))


def training_sample(mart: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """``min(n, rows)`` mart rows drawn uniformly without replacement.

    Returns the row key, the draw and the label and ten predictors. The mart is
    read three times: to count it, to draw by the hashes of its rows, and to
    look up the rows drawn. Only these are shuffled, and equal ones once. The
    draws, at most ``n`` small rows, stay cached.
    """
    cols = [*ROW_KEY, *TRAINING_COLUMNS]
    total = mart.count()
    m = min(int(n), total)
    drawn = numbered_copies(mart.select(*row_hashes(cols))).select(
        "h1", "h2", uniform_draw(seed, "sample", "h1", "h2", "occurrence").alias("draw"))
    threshold = (m + 6.0 * math.sqrt(m) + 16.0) / max(total, 1)
    while True:
        chosen = drawn.where(F.col("draw") < F.lit(threshold)).orderBy("draw", "h1", "h2").limit(m).cache()
        if threshold >= 1.0 or chosen.count() == m:
            break
        chosen.unpersist()
        threshold *= 1.5
    draws = chosen.groupBy("h1", "h2").agg(F.collect_list("draw").alias("draws"))
    if m <= BROADCAST_ROWS:
        draws = F.broadcast(draws)
    found = mart.select(*cols, *row_hashes(cols)).join(draws.select("h1", "h2"), ["h1", "h2"], "left_semi").distinct()
    return found.join(draws, ["h1", "h2"]).select(*cols, F.explode("draws").alias("draw"))


def holdout_split(sample: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Mark exactly ``ceil(test_fraction * m)`` sample rows as test, chosen uniformly.

    Rows are ranked by a second seeded draw, made from their key and first draw; the ranking runs over the bounded
    sample (at most the sample size), never over a whole table.
    """
    m = sample.count()
    k = math.ceil(test_fraction * m)
    order = [split_draw(seed, "draw").asc(), F.col("draw").asc(), *[F.col(c).asc_nulls_first() for c in sample.columns if c != "draw"]]
    ranked = sample.withColumn("__rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.withColumn("is_test", F.col("__rank") <= F.lit(k)).drop("__rank")


def hash_split(mart: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Mark every mart row as test with probability ``test_fraction`` by a per-row draw."""
    return mart.withColumn("is_test", split_draw(seed) < F.lit(float(test_fraction)))


def split_sizes(split: DataFrame) -> DataFrame:
    """One row: n_rows, n_train and n_test."""
    return split.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_if(F.col("is_test")).alias("n_test"),
    )
