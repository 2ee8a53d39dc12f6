import hashlib

import numpy as np

from martforge.llm.clustering import cluster_vectors, describe_clusters

SCHEMA = "vec_id bigint, embedding array<float>, cluster int, distance bigint"


def plain_clusters(ids, vectors, clusters, rounds):
    x = np.floor(vectors.astype(np.float64) * 64).astype(int)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = x[first]
    for turn in range(rounds + 1):
        far = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = far.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([x[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c
                                  for k, c in enumerate(centroids)])
    return nearest, far.min(axis=1), centroids


def test_clusters_match_plain_ones(spark):
    draw = np.random.default_rng(3)
    vectors = np.concatenate([draw.normal(0, 0.2, (300, 64)), np.repeat(draw.normal(0, 0.2, (1, 64)), 100, axis=0)]).astype(np.float32)
    same = vectors[0].tolist()
    odd = [(1000, None), (1001, same[:-1]), (1002, [None, *same[1:]]), (1003, [float("nan"), *same[1:]]), (1004, [float("inf"), *same[1:]]), (1005, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame([(*r, 5, 5) for r in rows], SCHEMA).repartition(3)
    found = {r.vec_id: r for r in describe_clusters(*cluster_vectors(table)).collect()}
    nearest, far, centroids = plain_clusters(range(400), vectors, 16, 3)
    assert sorted(found) == list(range(400))
    assert [found[i].cluster for i in range(400)] == nearest.tolist() and [found[i].distance for i in range(400)] == far.tolist()
    for i in (0, 350):
        k = nearest[i]
        assert found[i].cluster_inertia == far[nearest == k].sum() and found[i].inertia == far.sum()
        assert found[i].centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()


def test_few_repeated_large_and_no_vectors(spark):
    rows = [(1, [3e38] * 64), (1, [3e38] * 64), (2, [-3e38] * 64)]
    table = spark.createDataFrame([(*r, 5, 5) for r in rows], SCHEMA)
    found = sorted(tuple(r)[:3] for r in describe_clusters(*cluster_vectors(table)).collect())
    assert [r[2] for r in found] == [0, 0, 0] and found[0] == found[1] and found[0][1] != found[2][1]
    assert describe_clusters(*cluster_vectors(table.limit(0))).collect() == []
