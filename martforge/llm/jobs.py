"""Ready-to-run jobs over a folder of input tables, one for each operator of this package."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import (
    bpe, chat, clustering, lm_scoring, mixing, personal_data, quality, simhash, token_counts, topk, vector_dedup, warc, whitening,
)
from martforge.llm.shared import shared_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = bpe.load_ranks(bpe.rank_file())
    encoded = bpe.encode_documents(read(spark, folder, "documents"), ranks)
    return bpe.round_trip_digests(encoded, ranks)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources."""
    return mixing.mixed_sizes(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the held-out ones marked."""
    docs = read(spark, folder, "documents")
    scores = quality.score_quality(docs, quality.train_quality_model(docs, read(spark, folder, "labels")))
    return scores.select("doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared folder, read them back, and describe what they hold."""
    archives = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    index = warc.write_archives(read(spark, folder, "pages"), archives)
    return warc.archived_payloads(warc.read_archives(index, archives))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece token count of every document."""
    pieces = list(bpe.load_ranks(bpe.rank_file()))
    return token_counts.token_counts(read(spark, folder, "documents"), pieces, [p for p in pieces if p[:1] != b" "])


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = read(spark, folder, "embeddings").select("vec_id", topk.whole_components(F.col("embedding")).alias("components"))
    return topk.top_matches(vectors, F.col("vec_id") % 20 == 0, k=20)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors."""
    return vector_dedup.near_duplicate_vectors(read(spark, folder, "embeddings"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Render conversations and describe them as read back from the rendered text."""
    return chat.summarize_rendered(chat.render_conversations(chat.message_events(conversations)), in_order=True)


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy difference of every document against the ones labelled as good."""
    good = read(spark, folder, "labels").where("quality = 1")
    return lm_scoring.cross_entropy_difference(read(spark, folder, "documents"), good)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, with its distance and the figures of the cluster."""
    return clustering.describe_clusters(*clustering.cluster_vectors(read(spark, folder, "embeddings")))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by fixed patterns and by a tagger that learns from their finds."""
    docs = read(spark, folder, "documents")
    return personal_data.describe_spans(personal_data.find_personal_data(docs, personal_data.train_tagger(docs)))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates along the four directions of largest variance, decorrelated and scaled to variance one."""
    found = whitening.whiten_vectors(read(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))
