import random

import corpus_pipeline
from martforge.llm.shared import shared_folder
from tests.llm.rows import documents, sentence


def test_stages_keep_their_promises(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert 0 < kept.select("doc_id").distinct().count() <= docs.count()
        docs = kept
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_copies_and_poor_texts_go(spark):
    draw = random.Random(11)
    good = [sentence(draw, 300) for _ in range(60)]
    #: Symbols stand for a poor text that the test makes up.
    poor = ["".join(draw.choice("#$%&*|~^") for _ in range(1500)) for _ in range(60)]
    docs = documents(spark, good + poor + good[:10])
    folder = f"{shared_folder(spark)}/labels-of-test"
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id bigint, quality int").write.mode("overwrite").parquet(
        f"{folder}/labels.parquet")
    kept = corpus_pipeline.drop_copies(spark, corpus_pipeline.keep_good(spark, docs, folder), folder)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
