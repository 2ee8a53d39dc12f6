import numpy as np

from martforge.llm import vector_dedup
from martforge.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, links int, root bigint"


def plain_links(vectors, labels):
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    roots = np.arange(len(vectors))
    for _ in vectors:
        roots = np.array([min(roots[i], *roots[near[i]]) if near[i].any() else roots[i] for i in range(len(roots))])
    return near.sum(axis=1), roots


def made_vectors(copies=40):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((60, 64))
    near = np.concatenate([centres[:20] + 0.15 * draw.standard_normal((20, 64)) for _ in range(6)])
    vectors = np.concatenate([centres, near, np.repeat(centres[:1], copies, axis=0)]).astype(np.float32)
    return vectors, np.concatenate([np.arange(60) % 4, np.tile(np.arange(20) % 4, 6), np.zeros(copies, dtype=int)])


def test_links_and_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CHUNK", 16)
    vectors, labels = made_vectors()
    n = len(vectors)
    rows = [(i, v.tolist(), int(label), 1, 1) for i, (v, label) in enumerate(zip(vectors, labels))]
    same = vectors[0].tolist()
    odd = [(n, None, 0, 1, 1), (n + 1, same, None, 1, 1), (n + 2, [0.0] * 64, 0, 1, 1), (n + 3, [None, *same[1:]], 0, 1, 1),
           (n + 4, [float("nan"), *same[1:]], 0, 1, 1), (n + 5, [float("inf"), *same[1:]], 0, 1, 1)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    links, roots = plain_links(vectors, labels)
    got = np.array([found[i].n_links for i in range(n)])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum()
    assert np.mean([found[i].component_id == roots[i] for i in range(n)]) >= 0.95
    assert all(found[i].kept == (found[i].component_id == i) for i in range(n))
    assert [tuple(found[i])[1:] for i in range(n, n + 6)] == [(0, i, True) for i in range(n, n + 6)]


def test_no_usable_vectors(spark):
    rows = spark.createDataFrame([(1, None, 0, 1, 1)], SCHEMA)
    assert [tuple(r) for r in near_duplicate_vectors(rows).collect()] == [(1, 0, 1, True)]
    assert near_duplicate_vectors(rows.limit(0)).collect() == []
