"""Stored names most like a given text, by the smallest number of edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.functions import lower_simple
from webloom.session import ensure_checkpoint_dir

MOST_EDITS = 2
# Texts of up to this length meet in what is left after deletions; longer ones in one half of the text.
SHORT = 40


def comparable_path(path: Column) -> Column:
    """A requested path as it is compared: without query string, percent-decoded, in lower case.

    A path that is not valid percent-encoded UTF-8 stays encoded.
    """
    path = F.substring_index(path, "?", 1)
    plus = F.replace(path, F.lit("+"), F.lit("%2B"))
    # Broken UTF-8 decodes to replacement characters; those that the path itself names are no fault.
    given = F.regexp_replace(plus, "(?i)%EF%BF%BD|\\ufffd", "x")
    broken = F.contains(F.try_url_decode(given), F.lit("�"))
    return lower_simple(F.when(broken, path).otherwise(F.coalesce(F.try_url_decode(plus), path)))


def _one_less(text: str) -> str:
    """SQL for all texts that one deletion in ``text`` gives, and ``text`` itself."""
    return (f"array_distinct(concat(array({text}), transform(sequence(1, greatest(length({text}), 1)), "
            f"i -> concat(left({text}, i - 1), substr({text}, i + 1)))))")


def _short_meetings(text: str, edits: int) -> str:
    """SQL for the hashes of what up to ``edits`` deletions leave of ``text``: one or two."""
    left = _one_less(text)
    if edits == 2:
        left = f"array_distinct(flatten(transform({left}, t -> {_one_less('t')})))"
    return f"transform({left}, t -> xxhash64('all', t))"


def _half_meetings(text: str, size: str, spread: int) -> str:
    """SQL for the hashes of both halves of ``text``, each with up to one deletion.

    ``size`` is the length of the text that the halves are those of, and
    ``spread`` how much longer or shorter a half may be.
    """
    shift = f"sequence(-{spread}, {spread})" if spread else "array(0)"
    left = f"flatten(transform({shift}, d -> {_one_less(f'left({text}, {size} div 2 + d)')}))"
    right = f"flatten(transform({shift}, d -> {_one_less(f'right({text}, {size} - {size} div 2 + d)')}))"
    return (f"concat(transform({left}, t -> xxhash64('left', {size}, t)), transform({right}, t -> xxhash64('right', {size}, t)))")


def _names_within(texts: DataFrame, names: DataFrame, edits: int) -> DataFrame:
    """``(text, name, distance)`` for all pairs that differ by 1 to ``edits`` edits; ``edits`` is 1 or 2."""
    # Only lengths that some name has, give or take the edits, need a look.
    sizes = names.select(F.length("name").alias("size")).distinct()
    near = sizes.select(F.explode(F.expr(f"sequence(size - {edits}, size + {edits})")).alias("size"), F.col("size").alias("of"))
    texts = texts.withColumn("size", F.length("text")).join(near, "size")
    short, long = F.col("of") <= SHORT, F.col("of") > SHORT
    asked = (texts.where(short).select("text").distinct().select("text", F.explode(F.expr(_short_meetings("text", edits))).alias("meeting"))
             .union(texts.where(long).select("text", F.explode(F.array_distinct(F.expr(_half_meetings("text", "of", 1)))))))
    size = F.length("name")
    offered = (names.where(size <= SHORT).select("name", F.explode(F.expr(_short_meetings("name", edits))).alias("meeting"))
               .union(names.where(size > SHORT).select("name", F.explode(F.array_distinct(F.expr(_half_meetings("name", "length(name)", 0)))))))
    # The planner takes a name's many meetings for one row and would send them all to every task.
    return asked.join(offered.hint("merge"), "meeting").select(
        "text", "name", F.levenshtein("text", "name", edits).alias("distance")).where("distance > 0").distinct()


def nearest_names(texts: DataFrame, names: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """``(text, name, distance)``: for each ``text`` all ``name`` values at its smallest distance, if that is ``most`` at most.

    Distance counts inserted, deleted and replaced characters; ``most`` is 0, 1
    or 2. Both tables are distinct in their only column.

    Texts within some edits become equal after at most as many deletions on
    either side, so pairs are found by an equality join on what deletions leave,
    not by comparing all. A long text has too many of those; but one of its
    halves has at most one edit, so long texts meet in a half. Two edits are
    tried only for texts that no name is nearer to.
    """
    if most not in (0, 1, 2):
        raise ValueError("most must be 0, 1 or 2")
    found = texts.join(names, F.col("text") == F.col("name")).select("text", "name", F.lit(0).alias("distance"))
    rest = texts.join(names, F.col("text") == F.col("name"), "left_anti")
    if most:
        ensure_checkpoint_dir(texts.sparkSession)
        rest = rest.checkpoint()
    for edits in range(1, most + 1):
        near = _names_within(rest, names, edits).checkpoint()
        found, rest = found.unionByName(near), rest.join(near, "text", "left_anti")
    return found


def suggest_names(keys: DataFrame, names: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """``(object_key, name, distance, requests)``: the stored names most like each missing key, as targets for redirects.

    ``keys`` has ``object_key`` and ``requests``. Keys and names are compared as
    ``comparable_path`` and in lower case; both are returned as they are.
    """
    keys = keys.withColumn("text", comparable_path(F.col("object_key")))
    names = names.select("name", lower_simple(F.col("name")).alias("like"))
    found = nearest_names(keys.select("text").distinct(), names.select(F.col("like").alias("name")).distinct(), most)
    return keys.join(found.withColumnRenamed("name", "like"), "text").join(names, "like").select(
        "object_key", "name", "distance", "requests")
