"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Each
passage becomes a vector of byte-pair frequencies, a small network encodes it,
gated attention decides how much it counts, and the weighted mean of the
encoded passages gives the document's score. So a junk passage can settle the
score of a long text, and the network learns from labels which passages do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 1024
FEATURES = 512
#: Text whose passages are counted at once, a whole number of passages.
PIECE_BYTES = 1024 * PASSAGE_BYTES
#: Labelled documents to learn from; more add little.
TRAINING_DOCUMENTS = 4000
#: Longer documents are scored like all others but not learned from, which bounds what the driver gets.
TRAINING_CHARS = 200_000


def passage_features(text: bytes) -> np.ndarray:
    """One row per passage: square roots of the shares of hashed byte pairs. An empty text is one empty passage."""
    data, rows = np.frombuffer(text, dtype=np.uint8), []
    for start in range(0, max(1, len(data)), PIECE_BYTES):
        part = data[start:start + PIECE_BYTES]
        before = np.concatenate([data[max(0, start - 1):start], part[:-1]]).astype(np.int64)
        count, pairs = max(1, -(-len(part) // PASSAGE_BYTES)), part.astype(np.int64)
        pairs[len(part) - len(before):] += before * 257
        slots = (pairs * 40503 >> 7) % FEATURES + np.arange(len(part)) // PASSAGE_BYTES * FEATURES
        found = np.bincount(slots, minlength=count * FEATURES).reshape(count, FEATURES).astype(np.float32)
        rows.append(np.sqrt(found / np.maximum(found.sum(axis=1, keepdims=True), 1)))
    return np.concatenate(rows)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights: passage encoder, attention with its gate, and the classifier of the weighted representation."""

    encoder: np.ndarray
    attention: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int, hidden: int = 32, gates: int = 16) -> AttentionModel:
        draw = np.random.default_rng(seed)
        weights = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        return cls(weights(FEATURES, hidden) * 8, weights(hidden, gates), weights(hidden, gates), weights(gates),
                   weights(hidden), np.zeros(1, dtype=np.float32))

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Scores of documents whose passages begin at ``starts``, and what the gradient needs."""
        owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(passages)]))
        encoded = np.tanh(passages @ self.encoder)
        seen, opened = np.tanh(encoded @ self.attention), _sigmoid(encoded @ self.gate)
        logits = (seen * opened) @ self.relevance
        weights = np.exp(logits - np.maximum.reduceat(logits, starts)[owner])
        weights /= np.add.reduceat(weights, starts)[owner]
        pooled = np.add.reduceat(weights[:, None] * encoded, starts)
        return _sigmoid(pooled @ self.classifier + self.bias), (owner, encoded, seen, opened, weights, pooled)

    def gradient(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy, in the order of the weights."""
        scores, (owner, encoded, seen, opened, weights, pooled) = self.forward(passages, starts)
        error = (scores - labels) / len(labels)
        on_pooled = (error[:, None] * self.classifier)[owner]
        on_weights = (encoded * on_pooled).sum(axis=1)
        on_logits = weights * (on_weights - np.add.reduceat(weights * on_weights, starts)[owner])
        on_gated = on_logits[:, None] * self.relevance
        on_seen, on_opened = on_gated * opened * (1 - seen**2), on_gated * seen * opened * (1 - opened)
        on_encoded = weights[:, None] * on_pooled + on_seen @ self.attention.T + on_opened @ self.gate.T
        return [passages.T @ (on_encoded * (1 - encoded**2)), encoded.T @ on_seen, encoded.T @ on_opened,
                (seen * opened).T @ on_logits, pooled.T @ error, error.sum(keepdims=True)]


def fit_bags(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 20, batch: int = 64, rate: float = 0.005,
             seed: int = 7) -> AttentionModel:
    """Fit the network to bags of passages with Adam; the same input gives the same model."""
    model, draw = AttentionModel.fresh(seed), np.random.default_rng(seed)
    weights = [model.encoder, model.attention, model.gate, model.relevance, model.classifier, model.bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = draw.permutation(len(bags))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            step += 1
            starts = np.cumsum([0, *[len(bags[i]) for i in chosen[:-1]]])
            slopes = model.gradient(np.concatenate([bags[i] for i in chosen]).astype(np.float32), starts, labels[chosen])
            for weight, slope, mean, square in zip(weights, slopes, first, second):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Learn from labelled documents that are not held out, at most ``training_documents`` of them.

    The sample is drawn by a hash of the id, so reruns agree. Labels that are
    null are passed over; of several labels of an id the larger counts, and of
    several texts the first in order. Texts of more than ``TRAINING_CHARS``
    characters are left out. Without any label the model is untrained.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    drawn = usable.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").alias("quality")).orderBy(
        F.xxhash64("labelled_id"), "labelled_id").limit(training_documents)

    def encode(batches):
        for batch in batches:
            found = [passage_features(t or b"") for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0).cast(pa.string()), batch.column(1).cast(pa.int32()),
                                   pa.array([x.astype(np.float16).tobytes() for x in found], pa.binary())],
                                  ["id", "quality", "passages"])

    short = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= TRAINING_CHARS)
    texts = short.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id")).groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    rows = sorted(texts.mapInArrow(encode, "id string, quality int, passages binary").collect())
    if not rows:
        return AttentionModel.fresh(seed=7)
    bags = [np.frombuffer(r.passages, dtype=np.float16).reshape(-1, FEATURES) for r in rows]
    return fit_bags(bags, np.array([r.quality for r in rows], dtype=np.float32))


def _scores(texts: pa.Array, model: AttentionModel) -> np.ndarray:
    found = np.empty(len(texts))
    for i, text in enumerate(texts):
        passages = passage_features((text.as_py() or "").encode())
        found[i] = model.forward(passages, np.array([0]))[0][0]
    return found


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with the column ``score`` alone added to its id: ``doc_id`` and ``score`` from 0 to 1.

    Every row gets a score from its whole text and from nothing else; null
    texts score as empty ones.
    """

    def score(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_scores(batch.column(1), model), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good_documents(docs: DataFrame, model: AttentionModel, threshold: float = 0.5) -> DataFrame:
    """Rows of ``docs`` that score at least ``threshold``, columns unchanged. Each row is judged by its own text."""
    place = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), model) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
