"""Why the forest predicts what it does: how much each predictor raised or lowered a prediction.

A node's value is the mean label of the rows that reached it in fitting. On a
row's way down a tree, every split moves the value from one node's to the
next, and that step belongs to the predictor that the split asks for. The steps
to a leaf are the same for all rows that end there, so they are added up once
per leaf; rows are then joined with the leaves that they fall into.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.encoding import ENCODED_COLUMNS, FLAG_FEATURES, NUMERIC_FEATURES, DesignSpec
from martforge.plans.model import FittedForest
from martforge.schemas import TRAINING_COLUMNS

PREDICTORS = [c for c in TRAINING_COLUMNS if c != "sales"]
EFFECTS = [f"{c}_effect" for c in PREDICTORS]


def feature_predictors(spec: DesignSpec) -> list[str]:
    """The predictor behind each feature, in design order: an indicator belongs to the column it encodes."""
    return [*NUMERIC_FEATURES, *FLAG_FEATURES, *[c for c in ENCODED_COLUMNS for _ in spec.levels.get(c, [])[1:]]]


def tree_nodes(fitted: FittedForest, folder: str) -> DataFrame:
    """Write the forests to ``folder`` and return their nodes.

    One row per node: ``tree``, counted through all forests, ``id`` in
    depth-first order from 0, ``value``, ``left`` and ``right`` (-1 for a leaf)
    and ``feature``, the place of the feature that it splits by.
    """
    def save(place: int) -> str:
        path = f"{folder}/forest_{place}"
        fitted.forests[place].write().save(path)
        return path

    forests = fitted.forests
    with ThreadPoolExecutor(len(forests)) as pool:
        paths = list(pool.map(save, range(len(forests))))
    spark, nodes, before = SparkSession.active(), None, 0
    for path, forest in zip(paths, forests):
        node = F.col("nodeData")
        found = spark.read.parquet(f"{path}/data").select(
            (F.col("treeID") + before).alias("tree"), node["id"].alias("id"), node["prediction"].alias("value"),
            node["leftChild"].alias("left"), node["rightChild"].alias("right"), node["split"]["featureIndex"].alias("feature"))
        nodes, before = found if nodes is None else nodes.unionByName(found), before + forest.getNumTrees
    return nodes


def leaf_effects(nodes: DataFrame, predictors: list[str]) -> DataFrame:
    """``tree``, ``leaf``, counted from the left, and the effect of each predictor on the way to it.

    ``predictors`` names the one behind each feature. A task holds one tree, whose size its depth bounds.
    """
    owner_of = np.array([PREDICTORS.index(p) for p in predictors])

    def add_up(tree: pd.DataFrame) -> pd.DataFrame:
        tree = tree.sort_values("id")
        value, left, right, feature = (tree[c].to_numpy() for c in ("value", "left", "right", "feature"))
        effects = np.zeros((len(tree), len(PREDICTORS)))
        level = np.array([0])
        while len(level := level[left[level] >= 0]):
            for children in (left[level], right[level]):
                effects[children] = effects[level]
                effects[children, owner_of[feature[level]]] += value[children] - value[level]
            level = np.concatenate([left[level], right[level]])
        found = pd.DataFrame(effects[left < 0], columns=EFFECTS)
        found.insert(0, "leaf", np.arange(len(found)))
        found.insert(0, "tree", tree["tree"].iloc[0])
        return found

    return nodes.groupBy("tree").applyInPandas(add_up, ", ".join(["tree int", "leaf int", *[f"{c} double" for c in EFFECTS]]))


def explain_predictions(fitted: FittedForest, rows: DataFrame, folder: str) -> DataFrame:
    """Split the prediction of every row into a base value, the same for all rows, and one effect per predictor.

    Returns ``label``, ``prediction``, ``base_value`` and the effects on the log
    scale; base value and effects add up to the prediction. A predictor that no
    tree uses has effect 0. Repeated rows are explained one by one. The trees
    are written to ``folder``, which executors must reach and which must not
    hold any yet.
    """
    nodes = tree_nodes(fitted, folder)
    base, trees = nodes.where("id = 0").agg(F.avg("value"), F.count("*")).first()
    leaves = [f"leaves{i}" for i in range(len(fitted.forests))]
    scored = fitted.predict(rows.select("label", *PREDICTORS), leaves).withColumn("row", F.monotonically_increasing_id())
    fallen = scored.select("row", "label", "prediction", F.posexplode(F.concat(*map(vector_to_array, leaves))).alias("tree", "leaf"))
    effects = leaf_effects(nodes, feature_predictors(fitted.spec))
    return (fallen.withColumn("leaf", F.col("leaf").cast("int")).join(effects, ["tree", "leaf"])
            .groupBy("row", "label", "prediction").agg(*[(F.sum(c) / trees).alias(c) for c in EFFECTS])
            .select("label", "prediction", F.lit(base).alias("base_value"), *EFFECTS))
