"""Runnable jobs: each takes ``(spark, folder)`` of landed tables and returns its result."""

from pyspark.sql import DataFrame, SparkSession

from postwave.llm import (
    ball_tree, byte_bpe, centroids, jaccard, language, mixing, personal_data, phrases, posting_lists, repeats, simhash, warc,
)
from postwave.sources.tables import read_table


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with digests of ids and text."""
    return byte_bpe.token_digests(read_table(spark, folder, "documents"), byte_bpe.read_ranks())


def mixing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in the mixture of all sources."""
    return mixing.schedule(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.language_report(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.span_report(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.group_report(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report each one's record as read back."""
    return warc.archive_report(read_table(spark, folder, "pages"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Exact top five inner products of every fiftieth vector."""
    return ball_tree.whole_number_neighbours(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate five nearest vectors by cosine of every fiftieth vector."""
    return posting_lists.nearest_neighbours(read_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages that stand earlier in the corpus."""
    return repeats.removal_report(read_table(spark, folder, "documents"))


def bound_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most strongly bound phrases of each language."""
    return phrases.top_phrases(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents with nearly the same four-word shingles that each document belongs to."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector after three rounds, with its distance to the centroid."""
    return centroids.cluster_report(read_table(spark, folder, "embeddings"))
