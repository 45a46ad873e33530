"""URL filter: host and path rules, and boosted trees for what no rule decides.

The trees see only the wording of a URL: its length, depth, digit share,
character entropy, parameter count and how often URLs under the same suffix
were blocked. They are trained from labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
# A rule is its verdict and a host with a path prefix.
RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
# Distinct labelled URLs that the trees are fitted on at most, drawn evenly by hash.
TRAINING_URLS = 20_000
FEATURES = ["url_length", "depth", "digit_share", "entropy", "parameters", "hyphens", "host_labels",
            "suffix_blocked", "suffix_urls"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of ``url``; both empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule fits its host and all subdomains when the path starts with the
    rule's path. Of equally long rules the first one listed wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(reversed(rules), key=lambda r: len(r[1])):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _wording(urls: DataFrame) -> DataFrame:
    """Add the features that a URL's own text gives, and its suffix."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.length(url)
    count = lambda chars: length - F.length(F.translate(url, chars, ""))
    share = lambda char: (length - F.length(F.replace(url, char))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, char: F.when(char == "", total).otherwise(total - share(char) * F.log2(share(char))))
    host, _ = url_parts(url)
    return urls.withColumns({
        "url_length": length.cast("double"),
        "depth": count("/").cast("double"),
        "digit_share": F.when(length > 0, count(string.digits) / length).otherwise(0.0),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": count("=").cast("double"),
        "hyphens": count("-").cast("double"),
        "host_labels": (F.length(host) - F.length(F.translate(host, ".", ""))).cast("double"),
        "suffix": _suffix(host),
    })


class UrlModel:
    """Boosted trees over URL wording, with the suffix table they were fitted with."""

    def __init__(self, trees: GBTClassificationModel | None, suffixes: DataFrame, constant: float):
        self.trees, self.suffixes, self.constant = trees, suffixes, constant

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score`` (0 to 1) to rows with a ``url``."""
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.constant))
        scored = self.trees.transform(_vectors(_wording(urls), self.suffixes))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("block_score"))


def _vectors(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    known = urls.join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_urls": 0.0})
    return VectorAssembler(inputCols=FEATURES, outputCol="tree_features").transform(known)


def fit_url_model(labelled: DataFrame, max_urls: int = TRAINING_URLS, seed: int = 7) -> UrlModel:
    """Fit boosted trees on ``labelled`` rows (``url``, ``blocked`` 0 or 1).

    How often each suffix is blocked is counted over all distinct URLs. The
    trees are fitted on at most ``max_urls`` of them, drawn by hash. Without
    labels, or with one label only, the model gives that label always (0
    without any).
    """
    spark = labelled.sparkSession
    distinct = (labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull())
                .groupBy("url").agg(F.max("blocked").cast("double").alias("blocked")))
    suffixes = stored(distinct.groupBy(_suffix(url_parts(F.col("url"))[0]).alias("suffix")).agg(
        ((F.sum("blocked") + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("suffix_urls")), "url-suffixes")
    sample = distinct.orderBy(F.xxhash64("url"), "url").limit(max_urls)
    sample = spark.createDataFrame(sample.collect(), "url string, blocked double").coalesce(2)
    classes = [row.blocked for row in sample.select("blocked").distinct().collect()]
    if len(classes) < 2:
        return UrlModel(None, suffixes, classes[0] if classes else 0.0)
    trees = GBTClassifier(featuresCol="tree_features", labelCol="blocked", maxIter=15, maxDepth=4,
                          stepSize=0.2, seed=seed)
    return UrlModel(trees.fit(_vectors(_wording(sample), suffixes)), suffixes, 0.0)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, labelled: DataFrame | None = None,
               key: str = "page_id", url: str = "url", threshold: float = 0.5) -> DataFrame:
    """Allow or block every page by its URL.

    The longest fitting rule decides; the trees decide the rest. ``labelled``
    holds the URLs they learn from (``url``, ``blocked``); without it, the
    pages that a rule decides are the labels. Returns ``key``, ``host``,
    ``path``, ``rule`` (null where none fits), ``verdict`` and ``block_score``.
    A null URL has an empty host and path and is scored as an empty URL;
    repeated rows are all returned; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "rule_verdict": verdict})
    if labelled is None:
        labelled = ruled.where(F.col("rule").isNotNull()).select(
            "url", (F.col("rule_verdict") == BLOCK).cast("int").alias("blocked"))
    scored = fit_url_model(labelled).score(ruled)
    by_score = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.select(F.col("key").alias(key), "host", "path", "rule",
                         F.coalesce("rule_verdict", by_score).alias("verdict"), "block_score")
