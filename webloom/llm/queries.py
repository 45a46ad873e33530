"""The training-data operators applied to whole tables.

Each query takes ``(spark, root)``, where ``root`` holds the
``<table>.parquet`` inputs, and returns one row per row of its table unless
its operator says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.llm.class_model import fit_class_model, score_texts
from webloom.llm.language import identify_languages
from webloom.llm.near_vectors import near_duplicate_vectors
from webloom.llm.packing import pack_examples
from webloom.llm.phrases import mine_phrases
from webloom.llm.quality import score_quality
from webloom.llm.repeats import drop_repeats
from webloom.llm.sharding import place_documents
from webloom.llm.shingle_join import join_similar_texts
from webloom.llm.templates import find_contaminated
from webloom.llm.training import held_out
from webloom.llm.url_filter import judge_urls

SHARDS = 40


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(_table(spark, root, "pages"))


def placed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document into one of forty shards by its id."""
    return place_documents(_table(spark, root, "documents"), SHARDS)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or with other values; one row per pair."""
    return find_contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens; one row per piece, without its ids."""
    return pack_examples(_table(spark, root, "documents")).drop("ids")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents with similar five-word shingles."""
    return join_similar_texts(_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return drop_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is by word classes learned from four fifths of all documents."""
    docs = _table(spark, root, "documents")
    away = held_out(F.col("doc_id"), fold=1)
    scores = score_texts(docs, fit_class_model(docs.where(~away)))
    return scores.withColumn("held_out", away)


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, root, "documents"))
