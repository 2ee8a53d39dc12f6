"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned that turns vectors into binary codes which keep angles
and use every bit about equally. Each code is cut into substrings, one table
per substring; vectors that agree on any substring are compared with their
original components. A pair that meets in several tables counts in the first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.shared import durable

#: Vectors to learn the rotation from; every vector is indexed and compared.
TRAINING_VECTORS = 20_000
TABLES = 8
#: Vectors that a task compares at once; a larger bucket is cut into chunks that meet pairwise.
CHUNK = 2048


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 50, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Centre of ``sample`` and the projection whose signs are its binary codes.

    Principal axes first; then the rotation and the codes are fitted to each
    other in turn, which spreads the variance over all bits.
    """
    centre = sample.mean(axis=0)
    axes = np.linalg.svd(np.cov((sample - centre).T, bias=True))[0][:, :bits]
    reduced = (sample - centre) @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return centre, axes @ rotation


def compare_bucket(vectors: np.ndarray, codes: np.ndarray, copies: np.ndarray, chunks: np.ndarray, table: int,
                   chunk_pair: tuple[int, int], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Direct links of each vector in one bucket, copies counted, and the first vector it is connected to here.

    ``codes`` has one column per table. Pairs that agree in an earlier table are left to that table.
    """
    near = vectors @ vectors.T >= threshold
    np.fill_diagonal(near, False)
    if chunk_pair[0] != chunk_pair[1]:
        near &= chunks[:, None] != chunks
    a, b = np.nonzero(near)
    new = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
    a, b = a[new], b[new]
    links = np.bincount(a, weights=copies[b], minlength=len(vectors)).astype(np.int64)
    root = np.arange(len(vectors))
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        root = root[root]
        if (root == before).all():
            return links, root


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, tables: int = TABLES) -> DataFrame:
    """Links between vectors of one label whose cosine reaches ``threshold``, and the groups they form.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per
    row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is its
    own). No pair below the threshold is linked; a few above it may be missed.
    Vectors that are null or all zero, that hold null or non-finite components,
    or that have no label or id link with nothing. Shorter vectors count as
    filled up with zeros. Equal vectors are compared once, whatever their number.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    marked = vectors.select("vec_id", "embedding", "label", usable.alias("usable"))
    distinct = durable(marked.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    length = distinct.agg(F.max(F.size("embedding"))).first()[0]
    if length is None:
        return marked.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    def unit_rows(column: pa.Array) -> np.ndarray:
        found = np.zeros((len(column), length))
        for row, values in zip(found, column):
            row[:len(values)] = values.values.to_numpy()
        found /= np.abs(found).max(axis=1, keepdims=True)
        return found / np.linalg.norm(found, axis=1, keepdims=True)

    drawn = distinct.orderBy(F.xxhash64("first_id"), "first_id").select("embedding").limit(TRAINING_VECTORS).toArrow()
    centre, projection = learn_rotation(unit_rows(drawn.column(0).combine_chunks()), bits=min(length, 8 * tables))

    def encode(batches):
        for batch in batches:
            unit = unit_rows(batch.column(1))
            bits = np.zeros((len(unit), 8 * tables), dtype=bool)
            bits[:, :projection.shape[1]] = (unit - centre) @ projection >= 0
            codes = np.packbits(bits.reshape(-1, 8, tables).transpose(0, 2, 1), axis=2)[:, :, 0]
            yield pa.record_batch([batch.column(0), batch.column(2), batch.column(3), pa.array([u.tobytes() for u in unit], pa.binary()),
                                   pa.array([c.tobytes() for c in codes], pa.binary())], ["label", "first_id", "copies", "unit", "codes"])

    label_type, id_type = (vectors.schema[c].dataType.simpleString() for c in ("label", "vec_id"))
    coded = distinct.mapInArrow(encode, f"label {label_type}, first_id {id_type}, copies bigint, unit binary, codes binary")
    places = coded.select("*", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table_no")).withColumn(
        "part", F.expr("substring(codes, table_no + 1, 1)"))
    bucket = ["label", "table_no", "part"]
    sizes = places.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1")
    chunks = F.ceil(F.col("members") / CHUNK).cast("int")
    dealt = places.join(sizes, bucket).withColumn("chunks", chunks).withColumn(
        "chunk", F.pmod(F.xxhash64("first_id"), "chunks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        *bucket, F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
        "chunk", "first_id", "copies", "unit", "codes")

    def compare(key, group):
        group = group.combine_chunks()
        stacked = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), dtype=kind).reshape(len(group), -1)
        links, root = compare_bucket(stacked("unit", np.float64), stacked("codes", np.uint8), group.column("copies").to_numpy(),
                                     group.column("chunk").to_numpy(), key[1].as_py(), (key[3].as_py(), key[4].as_py()), threshold)
        linked = np.nonzero(links)[0]
        ids = group.column("first_id")
        return pa.table([ids.take(pa.array(linked)), ids.take(pa.array(root[linked])), pa.array(links[linked])], ["id", "root", "links"])

    found = durable(dealt.groupBy(*bucket, "low", "high").applyInArrow(compare, f"id {id_type}, root {id_type}, links bigint"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = distinct.select("label", "embedding", "first_id", "copies").join(links, F.col("first_id") == F.col("id"), "left").join(
        roots, F.col("first_id") == F.col("node"), "left").select(
        F.col("label").alias("group_label"), F.col("embedding").alias("group_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "first_id").alias("root"))
    same = F.col("usable") & (F.col("label") == F.col("group_label")) & (F.col("embedding") == F.col("group_embedding"))
    component = F.coalesce("root", "vec_id")
    return marked.join(groups, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
