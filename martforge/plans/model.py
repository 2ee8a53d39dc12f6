"""The random-forest baseline as a saved MLlib pipeline.

The forest is fitted as several smaller ones side by side. Deep trees make
fitting a matter of summing split statistics for very many nodes, and every
partition of rows sends its own copy of them, so more partitions do not help;
more forests at once do. The saved pipeline holds everything scoring needs: a
``SQLTransformer`` with the training median for null prices and one indicator
expression per kept level (unseen levels score all zeros), a
``VectorAssembler`` in feature order, the forests, and the mean over all trees.
Internal column names are safe identifiers; the reported names follow the
encoding rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.spread import fill_cores
from martforge.operators.encoding import DesignSpec, category_levels

NUM_TREES = 200
MAX_DEPTH = 16
SEED = 42
#: Forests that the trees are shared out to.
FORESTS = 8
MODEL_NAME = "RandomForestRegressor"
MEDIAN_RELATIVE_ERROR = 0.001


def training_median(df: DataFrame, column: str = "oil_price") -> DataFrame:
    """One row: feature, non_null_rows, null_rows and an approximate median (0.0 when all null)."""
    c = F.col(column)
    return df.agg(
        F.lit(column).alias("feature"),
        F.count(c).cast("bigint").alias("non_null_rows"),
        F.count_if(c.isNull()).cast("bigint").alias("null_rows"),
        F.coalesce(
            F.percentile_approx(c.cast("double"), 0.5, int(1 / MEDIAN_RELATIVE_ERROR)), F.lit(0.0)
        ).alias("fill_value"),
    )


def feature_names_column(i: int) -> str:
    return f"f{i:04d}"


def _memory_mb(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(int(text) / (1024 * 1024))


def aggregation_memory_mb(spark: SparkSession, tasks_at_once: int) -> int:
    """Memory for one task's split statistics: a quarter of an executor, shared by its tasks, within [256, 4096] MB.

    Every task of a fit holds statistics of its own, so an executor holds as
    many as it has cores, or all ``tasks_at_once`` if these are fewer. More memory lets one pass over the data grow more tree nodes, which cuts
    the number of passes for deep trees.
    """
    conf = spark.sparkContext.getConf()
    mem = conf.get("spark.executor.memory", None) or conf.get("spark.driver.memory", "1g")
    cores = int(conf.get("spark.executor.cores", None) or spark.sparkContext.defaultParallelism)
    return max(256, min(4096, _memory_mb(mem) // 4 // max(1, min(cores, tasks_at_once))))


def encoding_stages(spec: DesignSpec) -> list:
    """Stages that turn raw predictor columns into the ``features`` vector."""
    cols = [feature_names_column(i) for i in range(spec.size)]
    select = ", ".join(f"{e} AS {n}" for e, n in zip(spec.expressions, cols))
    encode = SQLTransformer(statement=f"SELECT *, {select} FROM __THIS__")
    return [encode, VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="error")]


def forest_sizes(num_trees: int) -> list[int]:
    """Trees of each forest; their number does not depend on the cluster, so reruns agree anywhere."""
    groups = min(FORESTS, num_trees)
    return [num_trees // groups + (i < num_trees % groups) for i in range(groups)]


def mean_of_forests(sizes: list[int], spec: DesignSpec) -> SQLTransformer:
    """Stage that averages all trees into ``prediction`` and drops the columns that scoring added on the way."""
    parts = [f"part{i}" for i in range(len(sizes))]
    total = " + ".join(f"{n}D * {p}" for n, p in zip(sizes, parts))
    added = ", ".join(["features", *parts, *[feature_names_column(i) for i in range(spec.size)]])
    return SQLTransformer(statement=f"SELECT * EXCEPT ({added}), ({total}) / {sum(sizes)}D AS prediction FROM __THIS__")


@dataclass
class FittedForest:
    model: PipelineModel
    spec: DesignSpec

    @property
    def forests(self) -> list[RandomForestRegressionModel]:
        return [stage for stage in self.model.stages if isinstance(stage, RandomForestRegressionModel)]

    def predict(self, df: DataFrame, leaf_columns: Sequence[str] = ()) -> DataFrame:
        """Append the log-scale prediction and, if one column per forest is named, the leaf reached in each of its trees."""
        return self.model.transform(fill_cores(df), {f.leafCol: c for f, c in zip(self.forests, leaf_columns)})

    def importances(self, spark: SparkSession) -> DataFrame:
        """One row per feature in design order: feature and its share of the trees' impurity decrease."""
        weights = np.zeros(self.spec.size)
        for forest in self.forests:
            found = forest.featureImportances.toArray()
            weights[:len(found)] += forest.getNumTrees * found
        weights /= weights.sum() or 1.0
        rows = [(n, float(w)) for n, w in zip(self.spec.names, weights)]
        return spark.createDataFrame(rows, "feature string, importance double")


def design_spec(sample: DataFrame, train: DataFrame) -> DesignSpec:
    """Levels from the whole sample; the price fill from the train side only."""
    levels = category_levels(sample)
    fill = training_median(train).first()["fill_value"]
    return DesignSpec(levels=levels, oil_fill=float(fill))


def fit_forest(train: DataFrame, spec: DesignSpec, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
               seed: int = SEED) -> FittedForest:
    """Fit the pipeline on rows carrying ``label`` and the raw predictor columns.

    ``train`` should have few partitions (see ``spread_for_fit``). As many
    forests are fitted at once as the cores have room for.
    """
    spark, sizes = train.sparkSession, forest_sizes(num_trees)
    encode = PipelineModel(stages=encoding_stages(spec))
    rows = encode.transform(train).select("label", "features")
    partitions = rows.rdd.getNumPartitions()
    at_once = max(1, min(len(sizes), spark.sparkContext.defaultParallelism // partitions))
    memory_mb = aggregation_memory_mb(spark, at_once * partitions)

    def fit(place: int) -> RandomForestRegressionModel:
        return RandomForestRegressor(
            featuresCol="features",
            labelCol="label",
            predictionCol=f"part{place}",
            numTrees=sizes[place],
            maxDepth=max_depth,
            featureSubsetStrategy="all",
            subsamplingRate=1.0,
            bootstrap=True,
            seed=seed + place,
            maxBins=32,
            minInstancesPerNode=1,
            maxMemoryInMB=memory_mb,
            cacheNodeIds=True,
            checkpointInterval=10,
        ).fit(rows)

    with ThreadPoolExecutor(at_once) as pool:
        forests = list(pool.map(fit, range(len(sizes))))
    return FittedForest(PipelineModel(stages=[*encode.stages, *forests, mean_of_forests(sizes, spec)]), spec)


def fit_boosted_trees(train: DataFrame, spec: DesignSpec, rounds: int = 60, max_depth: int = 6, seed: int = SEED) -> PipelineModel:
    """Gradient-boosted trees on the same features and rows as the forest."""
    encode = PipelineModel(stages=encoding_stages(spec))
    trees = GBTRegressor(featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=rounds, maxDepth=max_depth,
                         stepSize=0.15, seed=seed, cacheNodeIds=True)
    return PipelineModel(stages=[*encode.stages, trees.fit(encode.transform(train).select("label", "features"))])


def save_model(fitted: FittedForest, path: str) -> None:
    fitted.model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict_with(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score rows with a loaded pipeline, keeping the input columns and the prediction."""
    return model.transform(fill_cores(df)).select(*df.columns, "prediction")
