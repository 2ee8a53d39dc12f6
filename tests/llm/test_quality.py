import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from martforge.llm import quality
from tests.llm.rows import ODD_TEXTS, documents, sentence


def made_documents(spark):
    """Good texts are sentences; poor ones hold a run of symbols somewhere, in long texts far from the start."""
    draw, texts, labels = random.Random(4), [], []
    for i in range(500):
        text = sentence(draw, draw.randrange(30, 600))
        if i % 3 == 0:
            cut = draw.randrange(len(text))
            text = text[:cut] + "".join(draw.choice("#$%&*|~^") for _ in range(900)) + text[cut:]
        texts.append(text)
        labels.append((i, int(i % 3 != 0)))
    return documents(spark, texts), spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id bigint, quality int")


def test_held_out_documents_are_judged_right(spark):
    docs, labels = made_documents(spark)
    model = quality.train_quality_model(docs, labels)
    scored = quality.score_quality(docs, model).join(labels.where("quality IS NOT NULL"), "doc_id").where(quality.is_held_out(F.col("doc_id")))
    rows = scored.collect()
    assert len(rows) > 100
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.95
    kept = quality.keep_good_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in quality.score_quality(docs, model).where("score >= 0.5").collect()}


def test_gradient_matches_differences():
    draw = np.random.default_rng(2)
    model = quality.AttentionModel.fresh(seed=1, hidden=4, gates=3)
    for name, weight in vars(model).items():
        setattr(model, name, weight.astype(np.float64))
    passages, starts, labels = draw.random((7, quality.FEATURES)) / 20, np.array([0, 1, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        scores = model.forward(passages, starts)[0]
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for weight, slope in zip(vars(model).values(), model.gradient(passages, starts, labels)):
        at = tuple(draw.integers(n) for n in weight.shape)
        weight[at] += 1e-5
        above = loss()
        weight[at] -= 2e-5
        assert abs((above - loss()) / 2e-5 - slope[at]) < 1e-6
        weight[at] += 1e-5


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    model = quality.train_quality_model(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    scores = [r.score for r in quality.score_quality(docs, model).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(docs.limit(0), model).collect() == []


def test_features_of_long_texts_are_counted_in_pieces(monkeypatch):
    text = sentence(random.Random(8), 3000).encode()
    whole = quality.passage_features(text)
    monkeypatch.setattr(quality, "PIECE_BYTES", 2 * quality.PASSAGE_BYTES)
    assert (quality.passage_features(text) == whole).all() and quality.passage_features(b"").shape == (1, quality.FEATURES)
    monkeypatch.undo()
    tracemalloc.start()
    quality.passage_features(text * 1200)
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) * 1200 > 20_000_000 and held < 200_000_000


def test_repeated_ids_give_one_example_each(spark):
    docs = documents(spark, ["good text", "bad text"] * 3).withColumn("doc_id", F.col("doc_id") % 2 + 2)
    labels = spark.createDataFrame([(2, 1), (2, 1), (3, 0), (3, 1)], "doc_id bigint, quality int")
    first, second = (quality.train_quality_model(d, labels) for d in (docs, docs.repartition(5)))
    assert (first.encoder == second.encoder).all()
