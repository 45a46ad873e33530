"""Phrases whose words occur together more often than chance, by sampling and one or two full counts.

A sample of the texts proposes words and word pairs that may be frequent. A
full count then covers these and their border: every phrase whose parts were all
proposed. If a part was frequent though the sample missed it, one more count
covers all phrases that it may add. So every frequent phrase has its exact count,
however the sample falls, and rare phrases are mostly never counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webloom.llm.filters import make_filter, within
from webloom.llm.shingles import LOWER
from webloom.llm.storage import stored
from webloom.llm.textbytes import text_slices
from webloom.llm.words import byte_set, chain, find_words, hash_words

# No phrase goes across one of these: . , ; : ! ? and line ends.
BREAKS = byte_set(*b".,;:!?", *range(10, 14))
SPACE = BREAKS | byte_set(32, 9)
# Share of the texts that proposes phrases. It decides speed only.
SAMPLE = 0.2
# Bits of a filter (16 MB). It lets some rare phrases through if very many are kept, but never misses one.
FILTER_BITS = 27
SLICE_BYTES = 4_000_000
COUNTS = "words int, left long, right long, n long"


class Phrases(NamedTuple):
    """The words of some texts, then all pairs and triples of words within a piece."""

    words: np.ndarray
    langs: np.ndarray
    # Hashes of pairs, the first word of each, and the first pair of each triple; the second follows it.
    pairs: np.ndarray
    pair_at: np.ndarray
    triple_at: np.ndarray


def _read(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> tuple[Phrases, np.ndarray, np.ndarray]:
    """All phrases of the texts, and where each word begins and ends. Equal words of two languages differ."""
    first, after = find_words(data, offsets, SPACE)
    owner = np.searchsorted(offsets, first, side="right") - 1
    lang = langs[owner]
    words = chain(lang, hash_words(data, first, after))
    breaks = np.cumsum(BREAKS[data], dtype=np.int64)[first] if len(first) else first
    joined = (np.diff(breaks) == 0) & (np.diff(owner) == 0)
    pair_at = np.flatnonzero(joined)
    pairs = chain(words[:-1][joined], words[1:][joined])
    return Phrases(words, lang, pairs, pair_at, np.flatnonzero(np.diff(pair_at) == 1)), first, after


def _counted(left: np.ndarray, right: np.ndarray, key: np.ndarray, words: int) -> pa.RecordBatch:
    """One row per distinct ``key``, with its count."""
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(at), words, np.int32)), pa.array(left[at].view(np.int64)),
         pa.array(right[at].view(np.int64)), pa.array(n)], names=["words", "left", "right", "n"])


def _count(docs: DataFrame, choose: Callable[[Phrases], tuple[np.ndarray | None, np.ndarray, np.ndarray | None]]) -> DataFrame:
    """How often the phrases that ``choose`` picks occur.

    ``choose`` returns masks of the words, pairs and triples to count, or None
    for none of them. A word comes with its language as ``right``, a pair with
    its words, a triple with its two pairs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, 0, SLICE_BYTES):
            found = _read(data, offsets, rows.column(1).to_numpy().view(np.uint64))[0]
            words, pairs, triples = choose(found)
            if words is not None:
                yield _counted(found.words[words], found.langs[words], found.words[words], 1)
            at = found.pair_at[pairs]
            yield _counted(found.words[at], found.words[at + 1], found.pairs[pairs], 2)
            if triples is not None:
                at = found.triple_at[triples]
                one, other = found.pairs[at], found.pairs[at + 1]
                yield _counted(one, other, chain(one, other), 3)

    # Most rows of a slice are rare phrases, so they are dealt out before they are summed.
    return (docs.mapInArrow(count, COUNTS).repartition("left", "right")
            .groupBy("words", "left", "right").agg(F.sum("n").alias("n")))


def _with_hash(pairs: DataFrame) -> DataFrame:
    """Add ``hash``, by which triples name their pairs."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chain(left, right).view(np.int64))],
                                             names=["left", "right", "n", "hash"])

    return pairs.select("left", "right", "n").mapInArrow(add, "left long, right long, n long, hash long")


def _all(found: np.ndarray) -> np.ndarray:
    return np.ones(len(found), bool)


def _frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All ``words``, and the pairs and triples of words that occur ``least`` times or more."""
    sample = stored(_count(docs.sample(SAMPLE, seed=7), lambda found: (_all(found.words), _all(found.pairs), None))
                    .where(F.col("n") >= max(1, round(least * SAMPLE))), "sampled-phrases")
    likely_words = make_filter(sample.where("words = 1").select(F.col("left").alias("hash")), FILTER_BITS)
    likely_pairs = make_filter(_with_hash(sample.where("words = 2")).select("hash"), FILTER_BITS)

    def proposed(found: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word, pair = within(likely_words, found.words), within(likely_pairs, found.pairs)
        return (_all(found.words), word[found.pair_at] & word[found.pair_at + 1],
                pair[found.triple_at] & pair[found.triple_at + 1])

    first = stored(_count(docs, proposed).where(f"words = 1 or n >= {least}"), "phrase-counts")
    words, pairs = first.where("words = 1"), stored(_with_hash(first.where("words = 2")), "frequent-pairs")
    triples = first.where("words = 3")
    known_words = make_filter(words.where(F.col("n") >= least).select(F.col("left").alias("hash")), FILTER_BITS)
    known_pairs = make_filter(pairs.select("hash"), FILTER_BITS)
    if not ((known_words & ~likely_words).any() or (known_pairs & ~likely_pairs).any()):
        return words, pairs, triples

    def missed(found: Phrases) -> tuple[None, np.ndarray, np.ndarray]:
        word, pair = within(likely_words, found.words), within(likely_pairs, found.pairs)
        frequent = within(known_words, found.words)
        counted = word[found.pair_at] & word[found.pair_at + 1]
        new = ~counted & frequent[found.pair_at] & frequent[found.pair_at + 1]
        maybe = new | (counted & within(known_pairs, found.pairs))
        at = found.triple_at
        return None, new, ~(pair[at] & pair[at + 1]) & maybe[at] & maybe[at + 1]

    second = stored(_count(docs, missed).where(F.col("n") >= least), "missed-phrases")
    return words, pairs.unionByName(_with_hash(second.where("words = 2"))), triples.union(second.where("words = 3"))


def _score(a: str, left: str, right: str) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact for counts of up to 16 digits."""
    a, left, right = (f"cast({name} as decimal(16, 0))" for name in (a, left, right))
    return F.expr(f"({a} * {a} * 1000000bd) div ({left} * {right})")


def _texts(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """``word`` and ``text`` of the words in ``hashes``."""
    wanted = make_filter(hashes, FILTER_BITS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, 0, SLICE_BYTES):
            found, first, after = _read(data, offsets, rows.column(1).to_numpy().view(np.uint64))
            at = np.flatnonzero(within(wanted, found.words))
            values, once = np.unique(found.words[at], return_index=True)
            texts = [LOWER[data[first[i]:after[i]]].tobytes() for i in at[once]]
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(texts, pa.binary())], names=["word", "text"])

    return (docs.mapInArrow(read, "word long, text binary").groupBy("word").agg(F.min("text").alias("text"))
            .select("word", F.col("text").cast("string").alias("text")))


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, covered_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words belong together most.

    Texts are lower-cased (A-Z) and split at punctuation and line ends. A phrase
    that occurs ``a >= least`` times is cut into two parts that occur ``l`` and
    ``r`` times; its ``score`` is ``floor(1000000 * a * a / (l * r))`` at the cut
    where that is lowest. A pair goes if a phrase that holds it occurs at least
    ``covered_percent`` as often. ``n`` counts the words of the language.

    Rows rank by score, then by ``a``, then by phrase. A null text is empty and a
    null language is ``und``.
    """
    code = F.xxhash64(F.col("lang"))
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    langs = docs.select("lang").distinct().select("lang", code.alias("code"))
    docs = docs.select("text", code.alias("code"))
    words, pairs, triples = _frequent_phrases(docs, least)

    sizes = words.groupBy(F.col("right").alias("code")).agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= least)
    firsts = words.select("left", F.col("right").alias("code"), F.col("n").alias("l"))
    seconds = words.select(F.col("left").alias("right"), F.col("n").alias("r"))
    pairs = stored(pairs.withColumnRenamed("n", "a").join(firsts, "left").join(seconds, "right"), "scored-pairs")

    one = pairs.select(F.col("hash").alias("one"), "code", F.col("left").alias("w1"), F.col("right").alias("w2"),
                       F.col("l").alias("first"), F.col("a").alias("first_two"))
    two = pairs.select(F.col("hash").alias("two"), F.col("right").alias("w3"), F.col("a").alias("last_two"), F.col("r").alias("last"))
    triples = stored(triples.select(F.col("left").alias("one"), F.col("right").alias("two"), F.col("n").alias("a"))
                     .join(one, "one").join(two, "two"), "scored-triples")
    cuts = F.array(*(F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"),
                              F.col(right).alias("r")) for k, left, right in ((1, "first", "last_two"), (2, "first_two", "last"))))
    columns = ["code", "w1", "w2", "w3", "a", "l", "r", "score"]
    longer = triples.withColumn("cut", F.array_min(cuts)).select("code", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")
    held = (triples.select(F.explode(F.array("one", "two")).alias("hash"), "a")
            .groupBy("hash").agg(F.max("a").alias("longest")))
    shorter = (pairs.join(held, "hash", "left").where(f"longest is null or 100 * longest < {covered_percent} * a")
               .withColumns({"score": _score("a", "l", "r"), "w1": F.col("left"), "w2": F.col("right"),
                             "w3": F.lit(None).cast("long")}).select(columns))

    best = Window.partitionBy("code").orderBy(F.desc("score"), F.desc("a"))
    found = stored(shorter.unionByName(longer).withColumn("place", F.rank().over(best)).where(F.col("place") <= top), "best-phrases")
    texts = stored(_texts(docs, found.select(F.explode(F.array("w1", "w2", "w3")).alias("hash")).where("hash is not null")),
                   "phrase-words")
    for name in ("w1", "w2", "w3"):
        found = found.join(texts.select(F.col("word").alias(name), F.col("text").alias(f"{name}_text")), name, "left")
    found = found.withColumn("phrase", F.concat_ws(" ", "w1_text", "w2_text", "w3_text"))
    ranked = found.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.join(langs, "code").join(sizes, "code").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
