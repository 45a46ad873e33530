"""Groups of words that look like spelling variants of a more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. The longer word is cut into two chunks, of which one edit leaves at
least one whole; the other word offers its pieces of the same length at the same
place or one before. Words that meet in a piece are verified. Where too many
meet, the part outside the piece is cut in the same way again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.llm.storage import stored

# Letters as they are once A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
RUN, GAP = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
# Characters of a text that are handled at once, and distinct words that a task holds before it passes them on.
PIECE, HELD_WORDS = 1_000_000, 300_000
# Words that may meet in a piece without its being cut further. It decides speed only.
CROWDED = 24


def letter_runs(text: str) -> Iterator[list[str]]:
    """All runs of letters of a text without A-Z, from pieces of bounded length that cut no run."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield RUN.findall(text, start, end)
        start = end


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs, with A-Z in lower case. A null text has no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for value in pc.ascii_lower(pc.fill_null(batch.column(0), "")):
                for runs in letter_runs(value.as_py()):
                    found.update(runs)
                    if len(found) > HELD_WORDS:
                        yield held()
                        found.clear()
        yield held()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cut(rows: DataFrame) -> DataFrame:
    """Each row twice: once by its left chunk and once by its right one, with the other as ``rest``.

    ``size`` is the length that the rest has in the longer word; in the shorter
    one, the piece at the right thereby begins one place earlier.
    """
    half = "size div 2"
    left = f"struct(xxhash64(key, 0, left(rest, {half})) as key, size - {half} as size, substr(rest, {half} + 1) as rest)"
    right = (f"struct(xxhash64(key, 1, right(rest, size - {half})) as key, {half} as size, "
             f"left(rest, length(rest) - (size - {half})) as rest)")
    cut = F.explode(F.expr(f"array({left}, {right})")).alias("cut")
    return rows.select("word", "n", "shorter", cut).select("word", "n", "shorter", "cut.*")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that are one edit apart, each once: ``a``, ``n_a``, ``b``, ``n_b``.

    No pair is missed, however many words share a piece.
    """
    # Every word may be the longer one of a pair (or of equal length), or the shorter one.
    rows = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("shorter"))
    size = F.length("word") + F.col("shorter")
    rows = rows.select("word", "n", "shorter", F.xxhash64(size).alias("key"), size.cast("long").alias("size"),
                       F.col("word").alias("rest"))
    pairs = None
    while True:
        rows = _cut(rows)
        crowds = rows.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.max("size").alias("most"))
        crowded = crowds.where((F.col("members") > CROWDED) & (F.col("most") > 1)).select("key", F.lit(True).alias("crowded"))
        rows = stored(rows.join(crowded, "key", "left"), "word-pieces")
        calm = rows.where("crowded is null")
        longer = calm.where("shorter = 0").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
        other = calm.select("key", "shorter", F.col("word").alias("b"), F.col("n").alias("n_b"))
        found = (longer.join(other, "key").where("(shorter = 1 or a < b) and levenshtein(a, b, 1) = 1")
                 .select("a", "n_a", "b", "n_b"))
        pairs = found if pairs is None else pairs.union(found)
        # A rest of one letter can't be cut, and no more words than there are letters differ only there.
        rows = rows.where("crowded and size > 1").drop("crowded")
        if rows.isEmpty():
            return pairs.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to. ``forms`` has ``word`` and ``form``, never null."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if steps.join(further, "root", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                       "word-roots")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The likely right form of every word in ``words`` (``word``, ``n``).

    ``form`` is the most frequent near word (ties: the smallest) if it occurs at
    least ``ratio`` times as often as the word, else null; ``root`` follows the
    forms to the last. Also returns ``n``, ``n_near`` (near words) and
    ``form_n``. An empty table gives an empty one.
    """
    words = stored(words.select("word", "n"), "distinct-words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a")).groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("word"))).alias("best"))
    near = words.join(both, "word", "left")
    often = -F.col("best.less")
    form = F.when(often >= ratio * F.col("n"), F.col("best.word"))
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"),
                              F.when(form.isNotNull(), often).alias("form_n")), "word-forms")
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                   "n", "n_near", "form_n")
