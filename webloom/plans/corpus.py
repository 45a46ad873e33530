"""Corpus-count queries: links and word bigrams counted line by line."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.functions import strip_markup
from webloom.operators import counts as c
from webloom.operators.search import search_index, write_index
from webloom.session import ensure_checkpoint_dir, work_dir
from webloom.sources.corpus import scan_corpus as _scan_corpus
from webloom.sources.corpus import scan_lines as _scan_lines
from webloom.sources.sinks import read_text_pairs, write_text
from webloom.sources.tables import read_table

PREFIX = "graph/"
# Searches of the search job: accents, digits, ideographs and Cyrillic letters.
SEARCHES = ("ŽOU", "x2 KLÄ 2027", "東風 grü", "жарин re-use")
RESULTS = ("outgoing_links", "incoming_links", "top_bigrams")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return _scan_lines(_scan_corpus(read_table(spark, root, "site_objects"), PREFIX))


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every page, numbered from 1."""
    return _lines(spark, root)


def link_target_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each link target, found line by line."""
    return c.link_target_counts(_lines(spark, root))


def top_incoming_links(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent link targets."""
    return c.top_incoming_links(_lines(spark, root))


def top_outgoing_links(spark: SparkSession, root: str) -> DataFrame:
    """The 'outgoing' top five, which counts by target like the incoming one."""
    return c.top_outgoing_links(_lines(spark, root))


def top_linking_pages(spark: SparkSession, root: str) -> DataFrame:
    """The five pages holding the most link occurrences."""
    return c.top_outgoing_links(_lines(spark, root), by="source")


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased word tokens of every line."""
    return c.tokenize(_lines(spark, root))


def line_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent word pairs within each line."""
    return c.bigrams(c.tokenize(_lines(spark, root)))


def bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every bigram."""
    return c.bigram_counts(c.tokenize(_lines(spark, root)))


def top_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent bigrams."""
    return c.top_bigrams(c.tokenize(_lines(spark, root)))


def _text_lines(spark: SparkSession, root: str) -> DataFrame:
    corpus = _scan_corpus(read_table(spark, root, "site_objects"), PREFIX)
    return _scan_lines(corpus.select("name", strip_markup(F.col("html")).alias("html")))


def top_bigrams_without_markup(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent bigrams of the page text once markup is removed.

    The plain ranking counts tag and attribute names, which crowd out the
    words of the pages; here tags, comments, script and style blocks and
    character references are blanked first, then lines are tokenised and
    counted exactly as in the plain ranking.
    """
    return c.top_bigrams(c.tokenize(_text_lines(spark, root)))


def page_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that best set each page apart from the rest of the site."""
    return c.page_keywords(_scan_corpus(read_table(spark, root, "site_objects"), PREFIX))


def page_search_job(spark: SparkSession, root: str, out: str | None = None, searches: tuple[str, ...] = SEARCHES) -> DataFrame:
    """Write a word index of all pages, and return the ten pages that match each search text best."""
    out = os.path.join(out or work_dir(spark, "page_search_job"), "index")
    write_index(_scan_corpus(read_table(spark, root, "site_objects"), PREFIX), out)
    return search_index(spark, out, list(searches))


def ranked_results(lines: DataFrame, k: int = 5) -> dict[str, DataFrame]:
    """The three ranked results as ``(rank, key, n)`` frames, from one pass over the lines.

    Outgoing links are counted by target, as incoming ones are.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    top = c.top_links_and_bigrams(lines, k).checkpoint()
    links, bigrams = (top.where(F.col("kind") == kind).drop("kind") for kind in ("link", "bigram"))
    return dict(zip(RESULTS, (links, links, bigrams), strict=True))


def write_ranked(results: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each result as ``key<TAB>n`` lines in its own folder; return ``(result, rank, key, n)``.

    Each folder is replaced. The returned rows are the folders read back,
    with each entry's rank attached.
    """
    frames = []
    for name, ranked in results.items():
        path = os.path.join(out, name)
        write_text(ranked, path, "key", "n")
        back = read_text_pairs(ranked.sparkSession, path)
        frames.append(back.join(ranked, ["key", "n"]).select(
            F.lit(name).alias("result"), F.col("rank").cast("int"), "key", F.col("n").cast("long")))
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df


def _ranked_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    return write_ranked(ranked_results(_lines(spark, root)), out)


def write_ranked_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the three top-five results as text folders and return the entries."""
    return _ranked_job(spark, root, out or work_dir(spark, "write_ranked_text"))


def corpus_counts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole count job: read the pages as lines, rank link targets and bigrams, write text."""
    return _ranked_job(spark, root, out or work_dir(spark, "corpus_counts_job"))
