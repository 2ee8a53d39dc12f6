"""Centroid clustering of whole-number vectors, with distances looked up instead of computed.

Vectors hold few different numbers. So each round tabulates the squared
difference between every number that occurs in a dimension and every centroid;
the distance of a vector is then a sum of table rows. Whole numbers throughout
make results exact and the same on any cluster.

Vectors are packed once into blocks that list the occurring numbers and refer
to them. Tasks return sums per centroid only, so a round brings a number of
values to the driver that depends on the centroids, not on the vectors.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.shared import durable

#: Components are held within this size, which keeps squared distances within 64 bits.
LARGEST = 1 << 24


def pack_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurring numbers, the dimension each belongs to, and for every component its place among them."""
    codes, numbers, dimensions, used = np.empty(vectors.shape, dtype=np.int64), [], [], 0
    for d in range(vectors.shape[1]):
        found, place = np.unique(vectors[:, d], return_inverse=True)
        codes[:, d] = place + used
        numbers.append(found)
        dimensions.append(np.full(len(found), d))
        used += len(found)
    return np.concatenate(numbers), np.concatenate(dimensions), codes.astype(np.uint16 if used <= 1 << 16 else np.uint32)


def distances(numbers: np.ndarray, dimensions: np.ndarray, codes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every packed vector to every centroid."""
    table = (numbers[:, None] - centroids.T[dimensions]) ** 2
    total = np.zeros((len(codes), len(centroids)), dtype=np.int64)
    for column in codes.T:
        total += table[column]
    return total


def _blocks(dimensions: int, scale: int):
    def pack(batches):
        for batch in batches:
            if not len(batch):
                continue
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
            whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)
            numbers, owner, codes = pack_vectors(whole)
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
            yield pa.record_batch([ids, pa.array([numbers.astype("<i4").tobytes()]), pa.array([owner.astype("<u4").tobytes()]),
                                   pa.array([codes.tobytes()]), pa.array([codes.itemsize], pa.int32())],
                                  ["ids", "numbers", "owner", "codes", "width"])

    return pack


def _unpacked(batch: pa.RecordBatch, dimensions: int):
    """Ids and packed vectors of each block in a batch."""
    for ids, numbers, owner, codes, width in zip(*batch.columns):
        yield (ids.values, np.frombuffer(numbers.as_py(), dtype="<i4").astype(np.int64), np.frombuffer(owner.as_py(), dtype="<u4"),
               np.frombuffer(codes.as_py(), dtype=f"<u{width.as_py()}").reshape(-1, dimensions))


def _cluster_sums(centroids: np.ndarray):
    """Task that adds up its vectors by nearest centroid: one row for each, with the count before the sums."""

    def add(batches):
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            for _, numbers, owner, codes in _unpacked(batch, centroids.shape[1]):
                nearest = distances(numbers, owner, codes, centroids).argmin(axis=1)
                for cluster in np.unique(nearest):
                    members = numbers[codes[nearest == cluster]]
                    sums[cluster] += np.concatenate([[len(members)], members.sum(axis=0)])
        yield pa.record_batch([pa.array(range(len(sums)), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    return add


def _assigned(centroids: np.ndarray):
    def assign(batches):
        for batch in batches:
            for ids, numbers, owner, codes in _unpacked(batch, centroids.shape[1]):
                found = distances(numbers, owner, codes, centroids)
                yield pa.record_batch([ids, pa.array(found.argmin(axis=1), pa.int32()), pa.array(found.min(axis=1), pa.int64())],
                                      ["vec_id", "cluster", "distance"])

    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to its nearest centroid; returns the assignment and the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; components are multiplied by
    ``scale`` and rounded down. The assignment has ``vec_id``, ``cluster`` and
    ``distance`` (squared). The vectors whose seeded id hashes lowest start as
    centroids; each round moves every centroid to the rounded-down mean of its
    vectors, and one without vectors stays. Ties go to the smaller number.

    Vectors that are null, hold null or non-finite components or have another
    length than ``dimensions`` are left out. Repeated rows count each time. With
    fewer vectors than ``clusters``, each starts a cluster; with none, the
    result is empty. Rows without an id are assigned but start no cluster
    before others.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & ~bad)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    blocks = durable(usable.mapInArrow(_blocks(dimensions, scale), f"ids array<{id_type}>, numbers binary, owner binary, codes binary, width int"))

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(draw.asc_nulls_last(), "embedding").limit(clusters).select("embedding").collect()
    whole = np.floor(np.array([r[0] for r in first], dtype=np.float64).reshape(-1, dimensions) * scale)
    centroids = np.clip(whole, -LARGEST, LARGEST).astype(np.int64)
    if not len(centroids):
        return vectors.limit(0).select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids

    for _ in range(rounds):
        parts = blocks.mapInArrow(_cluster_sums(centroids), "cluster int, sums array<bigint>")
        totals = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")))
        sums = np.zeros((len(centroids), dimensions + 1), dtype=object)
        for cluster, place, total in totals.collect():
            sums[cluster, place] = int(total)
        filled = sums[:, 0] > 0
        centroids[filled] = (sums[filled, 1:] // sums[filled, :1]).astype(np.int64)
    return blocks.mapInArrow(_assigned(centroids), f"vec_id {id_type}, cluster int, distance bigint"), centroids


def describe_clusters(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with the summed distances of its cluster and of all vectors, and a digest of the centroid."""
    assigned = durable(assigned)
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    digests = assigned.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    known = sums.join(digests, "cluster").withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    # One row for each cluster.
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
