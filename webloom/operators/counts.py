"""Corpus counts: link targets and pages per line, word tokens and bigrams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webloom.functions import HREF_PATTERN, WORD_PATTERN, lower_simple
from webloom.operators.ranking import top_k

# Markup with its end: comments, scripts and styles, other tags, character references.
CLOSED_MARKUP = (r"(?s)<!--.*?-->", r"(?is)<(script|style).*?</\1\s*>", r"<[^>]*>", r"&#?[A-Za-z0-9]+;")


def line_links(lines: DataFrame) -> DataFrame:
    """``(name, href)`` for every link found within a single line."""
    hrefs = F.regexp_extract_all(F.col("line"), F.lit(HREF_PATTERN), 1)
    return lines.select("name", F.explode(hrefs).alias("href"))


def link_target_counts(lines: DataFrame) -> DataFrame:
    """``(href, n)``: occurrences of every link target over all lines.

    Partial counts are combined map-side, so a handful of very popular
    targets costs one small row per partition in the shuffle.
    """
    return line_links(lines).groupBy("href").agg(F.count(F.lit(1)).alias("n"))


def links_per_page(lines: DataFrame) -> DataFrame:
    """``(name, n)``: link occurrences per linking page."""
    return line_links(lines).groupBy("name").agg(F.count(F.lit(1)).alias("n"))


def top_incoming_links(lines: DataFrame, k: int = 5) -> DataFrame:
    """``(rank, href, n)``: the k most frequent link targets, ties by href."""
    counts = link_target_counts(lines)
    return top_k(counts, k, [F.desc("n"), F.asc("href")]).select("rank", "href", "n")


def top_outgoing_links(lines: DataFrame, k: int = 5, by: str = "target") -> DataFrame:
    """The 'outgoing' top k: by link target (as the original job counts) or by page.

    ``by='target'`` gives ``(rank, href, n)`` exactly as ``top_incoming_links``;
    ``by='source'`` gives ``(rank, name, n)``, the pages with most links.
    """
    if by == "target":
        return top_incoming_links(lines, k)
    if by == "source":
        counts = links_per_page(lines)
        return top_k(counts, k, [F.desc("n"), F.asc("name")]).select("rank", "name", "n")
    raise ValueError(f"by must be 'target' or 'source', not {by!r}")


def tokenize(lines: DataFrame) -> DataFrame:
    """``(name, line_no, words)``: lower-cased runs of letters, numbers and '_'."""
    words = F.regexp_extract_all(lower_simple(F.col("line")), F.lit(WORD_PATTERN), 0)
    return lines.select("name", "line_no", words.alias("words"))


def _word_pairs() -> Column:
    w = F.col("words")
    m = F.greatest(F.size(w) - 1, F.lit(0))
    return F.zip_with(F.slice(w, 1, m), F.slice(w, 2, m), lambda a, b: F.concat(a, F.lit(" "), b))


def bigrams(tokens: DataFrame) -> DataFrame:
    """``(name, line_no, position, bigram)`` for adjacent words of one line."""
    return tokens.select("name", "line_no", F.posexplode(_word_pairs()).alias("pos", "bigram")).select(
        "name", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "bigram")


def bigram_counts(tokens: DataFrame) -> DataFrame:
    """``(bigram, n)`` over the whole corpus."""
    return bigrams(tokens).groupBy("bigram").agg(F.count(F.lit(1)).alias("n"))


def top_bigrams(tokens: DataFrame, k: int = 5) -> DataFrame:
    """``(rank, bigram, n)``: the k most frequent bigrams, ties by bigram."""
    return top_k(bigram_counts(tokens), k, [F.desc("n"), F.asc("bigram")]).select("rank", "bigram", "n")


def top_links_and_bigrams(lines: DataFrame, k: int = 5) -> DataFrame:
    """``(kind, rank, key, n)``: the k most frequent link targets and bigrams, from one pass over the lines.

    ``kind`` is ``link`` or ``bigram``; ties go by key.
    """
    links = F.regexp_extract_all(F.col("line"), F.lit(HREF_PATTERN), 1)
    words = F.regexp_extract_all(lower_simple(F.col("line")), F.lit(WORD_PATTERN), 0)

    def tagged(kind: str, keys: Column) -> Column:
        return F.transform(keys, lambda key: F.struct(F.lit(kind).alias("kind"), key.alias("key")))

    found = lines.select(links.alias("links"), words.alias("words")).select(
        F.explode(F.concat(tagged("link", F.col("links")), tagged("bigram", _word_pairs()))).alias("_found"))
    counts = found.groupBy("_found.kind", "_found.key").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("kind").orderBy(F.desc("n"), "key")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("kind", "rank", "key", "n")


def page_words(corpus: DataFrame) -> DataFrame:
    """``(name, word, n)``: how often each page's text holds each word. Markup that is never closed counts as text."""
    text = F.col("html")
    for markup in CLOSED_MARKUP:
        text = F.regexp_replace(text, markup, " ")
    words = corpus.select("name", text.alias("_text")).select(
        "name", F.explode(F.regexp_extract_all(lower_simple(F.col("_text")), F.lit(WORD_PATTERN), 0)).alias("word"))
    return words.groupBy("name", "word").agg(F.count(F.lit(1)).alias("n"))


def page_keywords(corpus: DataFrame, k: int = 10) -> DataFrame:
    """``(name, rank, word, n, pages, weight)``: the k words that set each page apart from the others.

    ``weight`` is ``n * ln(all pages / pages with the word)``; words are ranked
    by it to 9 decimals, ties by word.
    """
    per_page = page_words(corpus)
    spread = per_page.groupBy("word").agg(F.count(F.lit(1)).alias("pages"))
    weighted = per_page.join(spread, "word").withColumn("weight", F.col("n") * F.ln(F.lit(corpus.count()) / F.col("pages")))
    order = Window.partitionBy("name").orderBy(F.desc(F.round("weight", 9)), "word")
    return weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "name", "rank", "word", "n", "pages", "weight")
