"""Benchmark decontamination by template matching.

Numbers, units and names are the parts of a question that a copy may change.
They are replaced by typed placeholders, windows of the remaining template are
matched by hash, and an aligned match counts only if each original value was
replaced by one value throughout. This finds both verbatim passages and
questions that were asked again with other values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
# Share of an item's windows that a document must hold to count as contaminated.
MIN_SHARE = 0.5
# Benchmark windows that may be sent to every executor (about 100 MB).
BROADCAST_WINDOWS = 500_000
# Units of measure, time and money that may follow a number.
UNITS = ("mm cm m km in ft yd mi mile miles metre metres meter meters g kg mg lb lbs oz ton tons litre litres liter "
         "liters l ml gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month "
         "months year years mph km/h m/s percent degrees cent cents dollar dollars euro euros pound pounds").split()


def template(text: Column, openings: bool = False) -> Column:
    """``text`` in lower case with ``<num>``, ``<unit>`` and ``<name>`` in place of such words.

    White space stays as it is, so the n-th word of the result stands for the
    n-th word of the text. A capitalised word is a name; one that begins a
    sentence is so only with ``openings``.
    """
    # Each pattern begins with what is rare, as the engine tries it at every character.
    place = r"(?<![\p{L}\p{M}\p{N}]\p{Lu})" if openings else r"(?<=[^\s.!?:;][ \t]\p{Lu})"
    named = F.regexp_replace(text, rf"\p{{Lu}}{place}[\p{{L}}\p{{M}}'’-]*", "<name>")
    numbered = F.regexp_replace(named, r"\p{N}(?<![\p{L}\p{N}]\p{N})(?:[\p{N}.,:/]*\p{N})?", "<num>")
    units = "|".join(sorted(UNITS, key=len, reverse=True))
    measured = F.regexp_replace(numbered, rf"<num>(\s?)(?:{units})(?![\p{{L}}\p{{N}}])", "<num>$1<unit>")
    return F.lower(measured)


def _words(text: Column) -> Column:
    """Words by white space; white space at an end of the text adds an empty word there."""
    return F.split(text, r"\s+")


def _with_slots(rows: DataFrame, key: str, text: Column, openings: bool) -> DataFrame:
    return (rows.select(F.col(key).alias("key"), text.alias("text")).where(F.col("text").isNotNull())
            .withColumn("slots", _words(template(F.col("text"), openings))))


def _with_windows(rows: DataFrame, size: int) -> DataFrame:
    """Add ``windows``, the hashes of all windows of ``size`` template words by position.

    Hashes of short windows are paired until they span ``size`` words. Starts
    too near the end get hashes that no whole window has.
    """
    rows, width = rows.withColumn("windows", F.transform("slots", lambda word: F.xxhash64(word))), 1
    while width < size:
        step = min(width, size - width)
        later = F.slice("windows", step + 1, F.greatest(F.size("windows") - step, F.lit(0)))
        rows = rows.withColumn("windows", F.zip_with("windows", later, lambda first, second: F.xxhash64(first, second)))
        width += step
    return rows


def _matching_windows(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item_key: str, item_text: str,
                      window: int, openings: bool) -> DataFrame:
    """Windows of documents and items with equal templates, and the words they stand for."""
    items = _with_slots(benchmark, item_key, F.trim(F.regexp_replace(item_text, r"\s+", " ")), openings).where("slots != array('')")
    items = items.withColumn("width", F.least(F.size("slots"), F.lit(window)))
    widths = sorted(row.width for row in items.select("width").distinct().collect()) or [window]
    templates, found = None, None
    for width in widths:
        part = (_with_windows(items.where(F.col("width") == width), width)
                .select("key", "text", "slots", "width", F.posexplode("windows").alias("item_start", "window"))
                .where(F.col("item_start") <= F.size("slots") - width))
        templates = part if templates is None else templates.union(part)
    templates = templates.select(
        F.col("key").alias("item"), "width", "window", "item_start",
        (F.size("slots") - F.col("width") + 1).alias("item_windows"),
        F.slice(_words(F.col("text")), F.col("item_start") + 1, F.col("width")).alias("item_words"),
        F.slice("slots", F.col("item_start") + 1, F.col("width")).alias("item_slots"))
    # Counted here, as lambdas beside the join would have every window's text copied.
    templates = templates.withColumn("placeholders", F.size(F.filter("item_slots", lambda slot: slot.contains("<"))))
    few = templates.count() <= BROADCAST_WINDOWS
    if few:
        templates = F.broadcast(templates)

    texts = _with_slots(docs, key, F.col(text), openings)
    if not few:
        # The windows are shuffled then: they carry a digest, and texts are looked up for the matches alone.
        by_digest = texts.select(F.sha2("text", 256).alias("digest"), "text").dropDuplicates(["digest"])
        texts = texts.select("key", F.sha2("text", 256).alias("digest"), "slots")
    for width in widths:
        # A text is split into its own words only where a placeholder has to be looked up.
        given = F.when(F.col("placeholders") > 0, F.slice(_words(F.col("text")), F.col("start") + 1, width))
        # The outer form spares a filter that would work out all windows a second time.
        part = (_with_windows(texts, width)
                .select("key", "text" if few else "digest", F.posexplode_outer("windows").alias("start", "window"))
                .join(templates.where(F.col("width") == width), "window"))
        part = (part if few else part.join(by_digest, "digest")).select(
            "key", "item", "item_windows", "item_start", "item_words", "item_slots", "placeholders",
            (F.col("start") - F.col("item_start")).alias("offset"), given.alias("doc_words"))
        found = part if found is None else found.union(part)
    if openings:
        # Where placeholders prevail, as in "Who wrote Hamlet?", other values make another sentence.
        found = found.where((2 * F.col("placeholders") <= F.size("item_slots")) | (F.col("item_words") == F.col("doc_words")))
    return found.withColumn("openings", F.lit(openings))


def find_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                      min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item whose template it contains.

    Returns ``key``, ``item_key``, ``matched_windows``, ``item_windows`` and
    ``changed_values`` (how many distinct values differ from the item's). Only
    contaminated documents appear. Items shorter than a window count as one
    window; null, empty and blank texts match nothing; repeated rows give one
    pair; other columns are ignored.

    Texts are matched twice: with the words that begin sentences as names, which
    a copy may change, and as plain words, which it may write in another case.
    """
    found = _matching_windows(docs, benchmark, key, text, item_key, item_text, window, False).union(
        _matching_windows(docs, benchmark, key, text, item_key, item_text, window, True))
    values = F.filter(
        F.transform("item_slots", lambda slot, i: F.when(slot.contains("<"), F.struct(
            F.get("item_words", i).alias("asked"), F.get("doc_words", i).alias("given")))),
        lambda value: value.isNotNull())
    aligned = (found.withColumn("values", values)
               .groupBy("key", "item", "item_windows", "offset", "openings")
               .agg(F.collect_set("item_start").alias("starts"),
                    F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")))
    # Consistent: in this copy, equal values of the item stayed equal, and different ones different.
    one_to_one = [F.size("values") == F.size(F.array_distinct(F.col(f"values.{side}"))) for side in ("asked", "given")]
    consistent = aligned.where(one_to_one[0] & one_to_one[1])
    changed = F.size(F.filter("values", lambda value: value.asked != value.given))
    matched = (consistent.groupBy("key", "item", "item_windows")
               .agg(F.size(F.array_distinct(F.flatten(F.collect_list("starts")))).alias("matched_windows"),
                    F.max(changed).alias("changed_values")))
    return (matched.where(F.col("matched_windows") >= F.lit(min_share) * F.col("item_windows"))
            .select(F.col("key").alias(key), F.col("item").alias(item_key), "matched_windows", "item_windows",
                    "changed_values"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    return docs.join(find_contaminated(docs, benchmark, key).select(key).distinct(), key, "left_anti")
