import numpy as np
import pytest

from martforge.llm.whitening import whiten_vectors

SCHEMA = "vec_id bigint, embedding array<float>, x int, weight bigint"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 5, 5) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitened_values(spark, weigh_copies):
    draw = np.random.default_rng(4)
    made = (draw.standard_normal((200, 6)) @ draw.standard_normal((6, 6)) * 0.1).astype(np.float32)
    made = np.concatenate([made, np.repeat(made[:1], 50, axis=0)])
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    rows = whiten_vectors(table(spark, [*made.tolist(), *odd]), weigh_copies=weigh_copies).collect()
    x = np.floor(made.astype(np.float64) * 256).astype(int)
    fit = x if weigh_copies else np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    variances = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert len(rows) == 4 * len(made) and {r.n for r in rows} == {len(fit)}
    white = np.zeros((len(made), 4))
    for r in rows:
        white[r.vec_id, r.component - 1] = r.whitened
        assert int(r.deviation) == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(axis=0)))
        assert abs(r.explained - variances[r.component - 1] / np.trace(covariance)) < 1e-9 and r.identity_error < 1e-9
    directions = np.linalg.lstsq(x - fit.mean(axis=0), white * np.sqrt(variances[:4]), rcond=None)[0]
    assert np.allclose(covariance @ directions, directions * variances[:4]) and np.allclose(np.linalg.norm(directions, axis=0), 1)


def test_vectors_without_variance_short_and_large_ones(spark):
    assert whiten_vectors(table(spark, [[0.5, 0.5]] * 3)).collect() == []
    assert whiten_vectors(table(spark, [[]])).collect() == []
    assert whiten_vectors(table(spark, [[0.5]]).limit(0)).collect() == []
    found = {r.vec_id: r for r in whiten_vectors(table(spark, [[3e38, 0.0], [], [-3e38]])).collect()}
    assert len(found) == 3 and found[0].component == 1 and abs(found[0].whitened + found[2].whitened) < 1e-9
