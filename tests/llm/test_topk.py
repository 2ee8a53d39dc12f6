import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm.topk import best_matches, top_matches, whole_components

SCHEMA = "vec_id bigint, embedding array<float>, score string, block int"


@pytest.mark.parametrize("spread", [1, 300])
def test_equals_full_scores(spark, spread):
    draw = np.random.default_rng(spread)
    vectors = draw.standard_normal((700, 12)).round(1 if spread == 1 else 6).astype(np.float32)
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, "x", 1), (1020, [None] * 12, "x", 1), (1040, [float("nan")] * 12, "x", 1), (1060, [float("inf")] * 12, "x", 1)]
    table = spark.createDataFrame(rows + odd, SCHEMA).select("vec_id", whole_components(F.col("embedding")).alias("components"), "score", "block")
    whole = np.floor(64 * vectors.astype(np.float64)).astype(np.int64)
    expected = []
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)).tolist() if i != q][:20]
        expected += [(q, rank, i, int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, top_matches(table, F.col("vec_id") % 20 == 0).collect())) == expected


def test_fewer_vectors_than_asked(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (1, [3, 4]), (None, [5, 6])], "vec_id bigint, components array<bigint>")
    assert [tuple(r) for r in top_matches(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert top_matches(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_equal_vectors_need_little_memory():
    vectors, ids = np.ones((8192, 16)), np.random.default_rng(1).permutation(8192)
    tracemalloc.start()
    found, rows, scores = best_matches(vectors, ids, vectors[:512], ids[:512], 20)
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held < 400_000_000 and set(scores) == {16.0}
    for q in (0, 300):
        assert ids[rows[found == q]].tolist() == [i for i in range(21) if i != ids[q]][:20]
