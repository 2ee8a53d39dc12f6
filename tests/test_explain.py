"""Effects of predictors on single predictions, against a walk down every tree."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.operators.mart import build_mart
from martforge.plans.explain import EFFECTS, PREDICTORS, explain_predictions, feature_predictors
from martforge.plans.model import encoding_stages
from martforge.plans.refresh import staged_frames
from martforge.plans.training import fit_prepared, prepare_sampled
from martforge.sources.store import TableStore
from martforge.sources.tables import load_inputs


@pytest.fixture(scope="module")
def explained(spark, data_dir):
    """A small forest on a mart whose month never changes, its test rows, some of them twice, and their explanations."""
    store = TableStore.fresh(spark, "t")
    store.overwrite(build_mart(staged_frames(load_inputs(spark, f"{data_dir}/sf0.001"))).withColumn("month", F.lit(5)), "mart")
    prep = prepare_sampled(spark, store.read("mart"), store, 2000)
    fitted = fit_prepared(prep, num_trees=11, max_depth=6)
    test = prep.test.unionByName(prep.test.limit(20))
    return fitted, test, explain_predictions(fitted, test, f"{store.location}/trees").collect()


def test_effects_add_up_to_the_prediction(explained):
    fitted, test, rows = explained
    assert len(rows) == 420 and len({r.base_value for r in rows}) == 1
    assert sorted((r.label, r.prediction) for r in rows) == sorted(map(tuple, fitted.predict(test).select("label", "prediction").collect()))
    for r in rows:
        assert math.isclose(r.base_value + sum(r[c] for c in EFFECTS), r.prediction, abs_tol=1e-9)
    assert all(r.month_effect == 0 for r in rows) and any(r.family_effect for r in rows)


def test_effects_equal_those_of_a_walk_down_every_tree(explained):
    fitted, test, rows = explained
    encode, assemble = encoding_stages(fitted.spec)
    given = assemble.transform(encode.transform(test)).select("label", "features").collect()
    owners, trees = feature_predictors(fitted.spec), [t for f in fitted.forests for t in f.trees]
    assert len(trees) == 11 and len(owners) == fitted.spec.size

    def walk(features):
        effects = dict.fromkeys(PREDICTORS, 0.0)
        for tree in trees:
            node = tree._call_java("rootNode")
            while node.subtreeDepth():
                split = node.split()
                below = node.leftChild() if features[split.featureIndex()] <= split.threshold() else node.rightChild()
                effects[owners[split.featureIndex()]] += (below.prediction() - node.prediction()) / len(trees)
                node = below
        return [effects[p] for p in PREDICTORS]

    expected = sorted([r.label, *walk(r.features)] for r in given[:60] + given[-20:])
    found = np.array([[r.label, *[r[c] for c in EFFECTS]] for r in rows])
    for row in expected:
        assert np.abs(found - row).max(axis=1).min() < 1e-9
