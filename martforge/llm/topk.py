"""Exact top-k search by inner product, with sorted lists and score bounds instead of full scores.

Every component of the vectors is a list sorted by magnitude, largest first.
The lists are read in step. What has been read of a vector counts exactly; what
has not cannot exceed the magnitude last read from its list, which bounds the
vector's score from both sides. Reading stops when the lower bounds of the best
k leave few others that could still qualify; those get their final scores.

Vectors and queries are dealt into blocks, and a task joins one block of each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.shared import durable

VECTOR_BLOCK = 8192
QUERY_BLOCK = 512
#: Shares of the lists after which the bounds are compared.
DEPTHS = (0.5, 0.75, 0.9, 1.0)


def best_matches(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """Positions in ``queries`` and ``vectors`` of each query's best ``k`` and their scores, ties to the smaller id.

    A query does not match the vector that has its own id.
    """
    by_id = np.argsort(ids, kind="stable")
    vectors, ids = vectors[by_id], ids[by_id]
    size = np.abs(vectors)
    lists = -np.sort(-size, axis=0)
    weight = np.abs(queries).T
    known = np.zeros((len(vectors), len(queries)))
    read, kept = np.zeros(vectors.shape, dtype=bool), min(k + 1, len(vectors))
    for depth in DEPTHS:
        last = lists[min(len(vectors), math.ceil(depth * len(vectors))) - 1]
        fresh = (size >= last) & ~read
        known += np.where(fresh, vectors, 0) @ queries.T
        read |= fresh
        unread = np.where(read, 0, last) @ weight
        bar = np.partition(known - unread, len(vectors) - kept, axis=0)[len(vectors) - kept]
        still_open = known + unread >= bar
        if read.all():
            # Scores are final. Of vectors that tie for the last places, those with the smallest ids suffice.
            still_open &= (known > bar) | (np.cumsum(known == bar, axis=0, dtype=np.int32) <= kept)
        open_rows, open_queries = np.nonzero(still_open)
        if len(open_rows) <= 8 * kept * len(queries):
            break
    other = ids[open_rows] != query_ids[open_queries]
    open_rows, open_queries = open_rows[other], open_queries[other]
    scores = np.einsum("ij,ij->i", vectors[open_rows], queries[open_queries])
    order = np.lexsort((ids[open_rows], -scores, open_queries))
    open_rows, open_queries, scores = open_rows[order], open_queries[order], scores[order]
    place = np.arange(len(order)) - np.searchsorted(open_queries, open_queries)
    best = place < k
    return open_queries[best], by_id[open_rows[best]], scores[best]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best matches of every query among all vectors.

    ``vectors`` has a numeric ``vec_id`` and ``components``, an array of whole
    numbers, small enough that scores stay exact in double precision. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Rows whose id is
    null or whose components are null or hold a null take no part; rows that
    repeat an id count once; only vectors of one length are compared. Fewer than
    ``k`` other vectors give as many rows.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("components").isNotNull()
                           & ~F.exists("components", lambda x: x.isNull()) & (F.size("components") > 0))
    usable = durable(usable.groupBy("vec_id").agg(F.min("components").alias("components")))
    searching = usable.where(is_query)
    blocks = max(1, math.ceil(usable.count() / VECTOR_BLOCK))
    query_blocks = max(1, math.ceil(searching.count() / QUERY_BLOCK))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["length", "block", "query_block"]
    dealt = usable.select("vec_id", "components", F.size("components").alias("length"), own(blocks).alias("block"),
                          every(query_blocks).alias("query_block"))
    asked = searching.select("vec_id", "components", F.size("components").alias("length"), own(query_blocks).alias("query_block"),
                             every(blocks).alias("block"))

    def search(left, right):
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not len(left) or not len(right):
            return schema.empty_table()
        ids, query_ids = (t.column("vec_id").to_numpy().astype(np.int64) for t in (left, right))
        found, rows, scores = best_matches(_matrix(left.column("components")), ids, _matrix(right.column("components")), query_ids, k)
        return pa.table([query_ids[found], ids[rows], scores.astype(np.int64)], schema=schema)

    found = dealt.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_components(embedding: Column, scale: int = 64) -> Column:
    """Components scaled and rounded down to whole numbers; null for a vector that holds a null or a non-finite one."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(embedding, bad), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))
