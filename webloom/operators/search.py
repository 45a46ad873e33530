"""A word index of pages, and searches that read only their own words from it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.functions import WORD_PATTERN, lower_simple
from webloom.operators.counts import page_words

# How soon more occurrences of a word stop to matter, and how much long pages are marked down (Okapi BM25).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def write_index(corpus: DataFrame, path: str) -> None:
    """Write the index of ``corpus`` (``name``, ``html``) below ``path``, replacing an earlier one.

    ``postings`` holds each word with its pages, counts and page lengths, in
    order of the words, so that a search skips all other row groups; ``size``
    holds the number of pages and of words.
    """
    counts = page_words(corpus)
    lengths = counts.groupBy("name").agg(F.sum("n").alias("page_words"))
    (counts.join(lengths, "name").repartitionByRange("word", "name").sortWithinPartitions("word", "name")
     .write.mode("overwrite").parquet(os.path.join(path, "postings")))
    pages = corpus.agg(F.count(F.lit(1)).alias("pages"))
    words = lengths.agg(F.coalesce(F.sum("page_words"), F.lit(0)).alias("words"))
    pages.crossJoin(words).write.mode("overwrite").parquet(os.path.join(path, "size"))


def search_index(spark: SparkSession, path: str, searches: list[str], k: int = 10) -> DataFrame:
    """``(search, rank, name, score)``: the ``k`` pages of the index at ``path`` that match each text best.

    A page's score grows with the search words it holds, the rarer the more,
    and shrinks with its length. Repeated words of a search count once. Ties
    after 9 decimals go by name; pages without a search word are left out.
    """
    size = spark.read.parquet(os.path.join(path, "size")).first()
    texts = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string")
    asked = texts.select("search", F.explode(F.array_distinct(
        F.regexp_extract_all(lower_simple(F.col("search")), F.lit(WORD_PATTERN), 0))).alias("word"))
    words = [row.word for row in asked.select("word").distinct().collect()]
    postings = spark.read.parquet(os.path.join(path, "postings")).where(F.col("word").isin(words))
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("p"))
    rarity = F.ln(1 + (size.pages - F.col("p") + 0.5) / (F.col("p") + 0.5))
    length = F.col("page_words") / (size.words / max(size.pages, 1) or 1.0)
    weight = F.col("n") * (SATURATION + 1) / (F.col("n") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length))
    scores = (postings.join(F.broadcast(asked), "word").join(spread, "word").groupBy("search", "name")
              .agg(F.sum(rarity * weight).alias("score")))
    best = Window.partitionBy("search").orderBy(F.desc(F.round("score", 9)), "name")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("search", "rank", "name", "score")
