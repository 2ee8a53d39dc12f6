"""Whitening of embeddings: components without correlation and with variance one.

Embeddings repeat, so identical ones are grouped first. Sums and covariance are
taken over the distinct vectors, each weighted by its number of copies or by
one; each is whitened once and the result joined back to all copies. Vectors
are whole numbers after scaling, so the sums are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.shared import durable

#: Scaled components are held within this size, which keeps sums exact.
LARGEST = 1 << 24


@dataclass
class Whitener:
    """What a fit leaves: weight and sums of the fit list, and its components by falling variance, one per column."""

    weight: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    trace: float

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates of scaled vectors."""
        mean = self.sums.astype(np.float64) / self.weight
        return (vectors - mean) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Squared distance to the mean, times the squared weight: whole numbers of any size."""
        squares = (vectors * vectors).sum(axis=1).tolist()
        largest = int(np.abs(vectors).max(initial=0)) * max(map(abs, self.sums.tolist()), default=0) * vectors.shape[1]
        mixed = ((vectors if largest < 1 << 62 else vectors.astype(object)) @ (
            self.sums.astype(np.int64) if largest < 1 << 62 else self.sums)).tolist()
        own = sum(s * s for s in self.sums.tolist())
        return [self.weight * (self.weight * q - 2 * m) + own for q, m in zip(squares, mixed)]


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    found = np.zeros((len(column), dimensions), dtype=np.int64)
    lengths = np.diff(column.offsets.to_numpy())
    found[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy()
    return found


def _summed(distinct: DataFrame, add, dimensions: int, kind: str) -> dict[int, list]:
    """Rows of numbers that tasks make from their vectors and weights, added up by row number."""

    def run(batches):
        rows = None
        for batch in batches:
            part = add(_matrix(batch.column(0), dimensions), batch.column(1).to_numpy())
            rows = part if rows is None else rows + part
        if rows is not None:
            yield pa.record_batch([pa.array(range(len(rows)), pa.int32()), pa.array(rows.tolist())], ["place", "numbers"])

    parts = distinct.select("x", "weight").mapInArrow(run, f"place int, numbers array<{'bigint' if kind == 'exact' else 'double'}>")
    number = F.col("col").cast("decimal(38,0)") if kind == "exact" else F.col("col")
    found: dict[int, list] = {}
    for place, pos, total in parts.select("place", F.posexplode("numbers")).groupBy("place", "pos").agg(F.sum(number)).collect():
        found.setdefault(place, [0] * (dimensions + 1))[pos] = total
    return found


def fit_whitener(distinct: DataFrame, components: int) -> Whitener | None:
    """Fit to a table of distinct vectors ``x`` with their ``weight``; null if there are none or all are equal.

    The driver gets one number for each pair of dimensions. Components without
    variance are left out.
    """
    dimensions = distinct.agg(F.max(F.size("x"))).first()[0]
    if not dimensions:
        return None
    totals = _summed(distinct, lambda x, w: np.concatenate([[w.sum()], w @ x])[None, :], dimensions, "exact")[0]
    weight, sums = int(totals[0]), np.array([int(t) for t in totals[1:]], dtype=object)
    mean = sums.astype(np.float64) / weight

    def centred_products(x, w):
        centred = x - mean
        return centred.T @ (centred * w[:, None])

    products = _summed(distinct, centred_products, dimensions, "rounded")
    covariance = np.array([products[d][:dimensions] for d in range(dimensions)]) / weight
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > variances[-1] * dimensions * np.finfo(float).eps]
    return Whitener(weight, sums, variances[order], axes[:, order], float(np.trace(covariance))) if len(order) else None


def whiten_vectors(vectors: DataFrame, components: int = 4, scale: int = 256, weigh_copies: bool = False) -> DataFrame:
    """Whitened coordinates of every vector, for the ``components`` directions of largest variance.

    ``vectors`` has ``vec_id`` and ``embedding``; components are multiplied by
    ``scale`` and rounded down. The fit weighs each distinct vector by one, or by
    its copies with ``weigh_copies``. Returns a row for each row and direction:
    ``vec_id``, ``component`` from 1, ``n`` (weight of the fit list),
    ``deviation`` (squared distance to the mean times ``n`` squared, exact),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``,
    the largest difference between the whitened covariance and the identity.

    Vectors that are null or hold null or non-finite components are left out;
    shorter ones count as filled up with zeros. Directions without variance
    have no rows, so a table of equal vectors, or an empty one, gives none.
    """
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(
        c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    rows = vectors.where(F.col("embedding").isNotNull() & ~bad).select("vec_id", whole.alias("x"))
    key = [F.xxhash64(F.lit(salt), F.size("x"), "x").alias(f"h{salt}") for salt in (1, 2)]
    counted = rows.groupBy("x").agg(F.count("*").alias("copies"))
    distinct = durable(counted.select("x", (F.col("copies") if weigh_copies else F.lit(1).cast("bigint")).alias("weight")))
    fitted = fit_whitener(distinct, components)
    if fitted is None:
        return vectors.limit(0).select("vec_id", F.lit(1).alias("component"), F.lit(0).cast("bigint").alias("n"),
                                       F.lit(0).cast("decimal(38,0)").alias("deviation"),
                                       *[F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error")])

    def whiten(batches):
        for batch in batches:
            x = _matrix(batch.column(0), len(fitted.sums))
            yield pa.record_batch([batch.column(1), batch.column(2), batch.column(3), pa.array([str(d) for d in fitted.deviations(x)], pa.string()),
                                   pa.array(fitted.transform(x).tolist(), pa.list_(pa.float64()))], ["h1", "h2", "weight", "deviation", "coordinates"])

    white = durable(distinct.select("x", *key, "weight").mapInArrow(
        whiten, "h1 bigint, h2 bigint, weight bigint, deviation string, coordinates array<double>"))
    error = identity_error(white, len(fitted.variances))
    explained = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.variances])
    found = rows.select("vec_id", *key).join(white, ["h1", "h2"]).select(
        "vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("coordinates").alias("place", "whitened"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.weight).cast("bigint").alias("n"), "deviation",
                        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def identity_error(white: DataFrame, components: int) -> float:
    """Largest absolute difference between the covariance of ``coordinates`` and the identity, rows weighted by ``weight``."""
    at, weight = lambda i: F.get("coordinates", F.lit(i)), F.col("weight")
    share = weight / F.lit(float(white.agg(F.sum("weight")).first()[0]))
    means = white.agg(*[F.sum(share * at(i)) for i in range(components)]).first()
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = white.agg(*[F.sum(share * (at(i) - means[i]) * (at(j) - means[j])) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
