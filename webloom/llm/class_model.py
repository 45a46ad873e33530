"""Class-based word n-grams: how likely a text is, by the classes of its words.

The most frequent words are put into classes by exchange: Spark counts each
word's neighbours by class, and each word then moves to the class that raises
the average mutual information of neighbouring classes most, until little is
gained. All other words join the class that fits their neighbours best; until
then they count as a group of their own wherever they stand beside a word. How
often classes follow each other is then counted over all words of all texts. A
text's probability is that of each class after the one before, times that of the
word within its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.llm.shingles import SPACE
from webloom.llm.storage import stored
from webloom.llm.textbytes import text_slices
from webloom.llm.words import find_words, hash_words

CLASSES = 64
# Words that are exchanged between classes, at most; all others are placed once, by their neighbours.
CORE = 8_192
ROUNDS, LEAST_GAIN = 6, 0.005
# Words whose class and count are sent to every task, at most (20 MB); the few tokens that are none of them are joined.
DICTIONARY = 1_000_000
# What ends every text, and stands before its first word.
END = np.uint64(1)
SLICE_BYTES = 4_000_000
# Rows that are summed at once.
SUMMED = 1_000_000


class ClassModel(NamedTuple):
    """A fitted model. Probabilities are logarithms to base 10; class ``CLASSES`` stands for an unseen word."""

    # Every training word (``word``, ``n``, ``class``), and the most frequent ones, sorted by hash.
    words: DataFrame
    known: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    # Of a class after another, of all a class's words together, and of an unseen word after each class.
    moves: np.ndarray
    emits: np.ndarray
    unseen: np.ndarray
    tokens: int
    vocabulary: int


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in one row, each text closed by ``END``, and the text that each belongs to."""
    first, after = find_words(data, offsets, SPACE)
    owner = np.searchsorted(offsets, first, side="right") - 1
    texts = np.arange(len(offsets) - 1)
    tokens = np.full(len(first) + len(texts), END)
    tokens[np.arange(len(first)) + owner] = np.maximum(hash_words(data, first, after), END + np.uint64(1))
    sizes = np.bincount(owner, minlength=len(texts)) + 1
    return tokens, np.repeat(texts, sizes)


def _look_up(known: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Where ``known`` (sorted) holds each token, or -1."""
    if not len(known):
        return np.full(len(tokens), -1)
    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    return np.where(known[at] == tokens, at, -1)


def _count_words(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, 0, SLICE_BYTES):
            words, n = np.unique(_tokens(data, offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(words: DataFrame, most: int) -> pa.Table:
    """Words with a count of at least some power of two, the lowest that ``most`` words or fewer reach."""
    power = F.floor(F.log2("n")).alias("power")
    reached, least = 0, 64
    for row in words.groupBy(power).count().orderBy(F.desc("power")).collect():
        reached += row["count"]
        if reached > most:
            break
        least = row["power"]
    return words.where(F.col("n") >= F.lit(2.0) ** least).toArrow()


def _core_pairs(docs: DataFrame, core: np.ndarray) -> DataFrame:
    """How often each two words follow each other: once per ``word`` of the two, ``after`` or before it.

    Core words go by number; all others share the number after the last one.
    """
    numbers = len(core) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, 0, SLICE_BYTES):
            at = _look_up(core, np.concatenate([[END], _tokens(data, offsets)[0]])) % numbers
            pairs, n = np.unique(at[:-1] * numbers + at[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    pairs = stored(docs.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "core-pairs")
    one, other = F.expr(f"cast(pair div {numbers} as int)"), F.expr(f"cast(pair % {numbers} as int)")
    return (pairs.select(one.alias("word"), other.alias("other"), F.lit(1).alias("after"), "n")
            .union(pairs.select(other, one, F.lit(0), "n")).repartition("word"))


def _neighbours(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Each core word's neighbours by class, those before it and those after it. The size is fixed.

    The last word stands for all others, which have the class ``CLASSES``.
    """
    wide = 2 * (CLASSES + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, slots, held = np.zeros(len(classes) * wide), [], 0

        def total() -> None:
            if slots:
                at, n = (np.concatenate(part) for part in zip(*slots, strict=True))
                np.add(sums, np.bincount(at, weights=n, minlength=len(sums)), out=sums)
                slots.clear()

        for batch in batches:
            word, other, after, n = (column.to_numpy() for column in batch.columns)
            slots.append((word.astype(np.int64) * wide + after * (CLASSES + 1) + classes[other], n))
            held += len(n)
            if held > SUMMED:
                total()
                held = 0
        total()
        table = sums.reshape(-1, wide)
        seen = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array([row.tobytes() for row in table[seen]], pa.binary())],
                                         names=["word", "sums"])

    found = pairs.mapInArrow(add, "word long, sums binary").toArrow()
    table = np.zeros((len(classes), 2, CLASSES + 1))
    for word, sums in zip(found["word"].to_pylist(), found["sums"].to_pylist(), strict=True):
        table[word] = np.frombuffer(sums).reshape(2, -1)
    return table


def _plogp(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1e-9))


def _information(moves: np.ndarray) -> float:
    """Average mutual information of neighbouring classes, up to what no exchange changes."""
    total = max(moves.sum(), 1)
    return (_plogp(moves).sum() - _plogp(moves.sum(axis=0)).sum() - _plogp(moves.sum(axis=1)).sum()) / total + np.log(total)


def _class_moves(table: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, with all words outside the core as the last class."""
    moves = np.zeros((CLASSES + 1, CLASSES + 1))
    np.add.at(moves, classes, table[:, 1])
    return moves


def _exchange(table: np.ndarray, classes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Move each word in turn to the class that fits best, given its neighbours' classes before this round."""
    classes, moves = classes.copy(), _class_moves(table, classes)
    for word in order:
        before, after = table[word]
        own = classes[word]
        moves[:, own] -= before
        moves[own] -= after
        np.maximum(moves, 0, out=moves)
        now = _plogp(moves)
        ends, starts = moves.sum(axis=0), moves.sum(axis=1)
        gain = ((_plogp(moves + before[:, None]) - now).sum(axis=0) + (_plogp(moves + after) - now).sum(axis=1)
                - _plogp(ends + before.sum()) + _plogp(ends) - _plogp(starts + after.sum()) + _plogp(starts))
        own = classes[word] = int(np.argmax(gain[:CLASSES]))
        moves[:, own] += before
        moves[own] += after
    return classes


def _cluster(pairs: DataFrame, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each core word and, as the last one, of all others; and how often classes follow each other."""
    order = np.argsort(-counts, kind="stable")
    classes = np.full(len(counts) + 1, CLASSES)
    classes[order] = np.arange(len(counts)) % CLASSES
    best, last = (-1.0, classes, np.zeros((CLASSES + 1, CLASSES + 1))), -1.0
    for turn in range(2 * ROUNDS + 1):
        table = _neighbours(pairs, classes)
        moves = _class_moves(table, classes)
        value = _information(moves)
        if value > best[0]:
            best = value, classes, moves
        # Half of the words move while the other half stays, as neighbours that move at once mislead each other.
        if turn % 2 == 0:
            if value < last * (1 + LEAST_GAIN):
                break
            last = value
        classes = _exchange(table, classes, order[turn % 2::2])
    return best[1:]


def _log(share: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(share, 1e-300))


def _smooth(moves: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The share of each class after each other one, drawn towards its share of all words."""
    share = (sizes + 1) / (sizes + 1).sum()
    return (moves + CLASSES * share) / (moves.sum(axis=1, keepdims=True) + CLASSES)


def _place(docs: DataFrame, core: np.ndarray, classes: np.ndarray, moves: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class`` of every word outside the core: the class that its neighbours make most likely."""
    follow = np.log(_smooth(moves, moves.sum(axis=0))).astype(np.float32)
    fits_after, fits_before = follow[:, :CLASSES], follow[:CLASSES].T

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, 0, SLICE_BYTES):
            tokens = np.concatenate([[END], _tokens(data, offsets)[0]])
            at = _look_up(core, tokens)
            beside = classes[at]
            other = np.flatnonzero(at < 0)
            # A text's last token is END, so something follows every word.
            place = beside[other - 1] * (CLASSES + 1) + beside[other + 1]
            _, once, n = np.unique(tokens[other] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                                   return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[other][once].view(np.int64)), pa.array(place[once].astype(np.int16)), pa.array(n.astype(np.int32))],
                names=["word", "place", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64), np.zeros(0, np.int16), np.zeros(0, np.int32)]

        def chosen(word: np.ndarray, place: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.diff(word, prepend=word[0] - 1) != 0)
            before, after = place // (CLASSES + 1), place % (CLASSES + 1)
            fit = np.add.reduceat((fits_after[before] + fits_before[after]) * n[:, None].astype(np.float32), starts, axis=0)
            best = fit.argmax(axis=1)
            return pa.RecordBatch.from_arrays(
                [pa.array(word[starts]), pa.array(np.add.reduceat(n.astype(np.int64), starts)), pa.array(best.astype(np.int32))],
                names=["word", "n", "class"])

        for batch in batches:
            rows = [np.concatenate([old, new.to_numpy()]) for old, new in zip(rest, batch.columns, strict=True)]
            # The last word's rows may go on in the next batch.
            end = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            if end:
                yield chosen(*(column[:end] for column in rows))
            rest = [column[end:] for column in rows]
        if len(rest[0]):
            yield chosen(*rest)

    rows = docs.mapInArrow(contexts, "word long, place short, n int").repartition("word").sortWithinPartitions("word")
    return rows.mapInArrow(choose, "word long, n long, class int")


def _count_moves(docs: DataFrame, words: DataFrame, known: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, over all words of all texts.

    ``words`` has every word's class; those of ``known`` words need no join.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["one", "before", "other", "after", "n"]
        for _, data, offsets in text_slices(batches, 0, SLICE_BYTES):
            tokens = np.concatenate([[END], _tokens(data, offsets)[0]])
            at = _look_up(known, tokens)
            rare = at < 0
            own = np.full(len(tokens), -1, np.int32)
            own[~rare] = classes[at[~rare]]
            open_ = rare[:-1] | rare[1:]
            pairs, n = np.unique(own[:-1][~open_] * CLASSES + own[1:][~open_], return_counts=True)
            none = pa.nulls(len(pairs), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(pairs // CLASSES), none, pa.array(pairs % CLASSES), pa.array(n)], names=names)
            # A rare word is given by its hash, any other by its class.
            sides = [pa.array(values[side][open_], mask=masked[side][open_]) for side in (slice(-1), slice(1, None))
                     for values, masked in ((tokens.view(np.int64), ~rare), (own, rare))]
            yield pa.RecordBatch.from_arrays([*sides, pa.array(np.ones(open_.sum(), np.int64))], names=names)

    pairs = stored(docs.mapInArrow(count, "one long, before int, other long, after int, n long"), "class-pairs")
    for word, own in (("one", "before"), ("other", "after")):
        found = pairs.where(F.col(word).isNotNull()).drop(own).join(words.select(F.col("word").alias(word), F.col("class").alias(own)), word)
        pairs = pairs.where(F.col(word).isNull()).unionByName(found)
    moves = np.zeros((CLASSES, CLASSES))
    for row in pairs.groupBy("before", "after").agg(F.sum("n").alias("n")).collect():
        moves[row.before, row.after] = row.n
    return moves


def fit_class_model(docs: DataFrame, text: str = "text") -> ClassModel:
    """Learn word classes and their probabilities from all texts of ``docs``.

    Words are what white space leaves between, with A-Z in lower case; each
    text is closed by a token of its own. A null text is empty. Without texts,
    every word counts as unseen.
    """
    docs = docs.select(text)
    counted = stored(_count_words(docs), "word-counts")
    tokens, vocabulary = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = _most_frequent(counted, CORE - 1)
    core, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    if END not in core:
        ends = counted.where(F.col("word") == int(END)).first()
        core, counts = np.append(core, END), np.append(counts, ends.n if ends else 0)
    by_hash = np.argsort(core)
    core, counts = core[by_hash], counts[by_hash]

    pairs = _core_pairs(docs, core).persist()
    classes, moves = _cluster(pairs, counts)
    pairs.unpersist()
    of_core = docs.sparkSession.createDataFrame(
        pa.table({"word": core.view(np.int64), "n": counts.astype(np.int64), "class": classes[:-1].astype(np.int32)}))
    words = stored(_place(docs, core, classes, moves).union(of_core.where("n > 0")), "word-classes")
    top = _most_frequent(words, DICTIONARY)
    by_hash = np.argsort(top["word"].to_numpy().view(np.uint64))
    known, counts, classes = (top[name].to_numpy()[by_hash] for name in ("word", "n", "class"))
    known, classes = known.view(np.uint64), classes.astype(np.int8)

    moves = _count_moves(docs, words, known, classes)
    sizes, single = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("single")).collect():
        sizes[row["class"]], single[row["class"]] = row.n, row.single
    # Words seen once show how often a class brings a word never seen.
    fresh = (single + 0.5) / (sizes + single + 1)
    share = _smooth(np.vstack([moves, np.zeros(CLASSES)]), sizes)
    return ClassModel(words, known, counts, classes, _log(share), _log((1 - fresh) / np.maximum(sizes, 1)), _log(share @ fresh),
                      int(tokens), int(vocabulary))


def _word_scores(model: ClassModel, n: np.ndarray, own: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of each word's probability by its count alone, and by its class after the class ``before``."""
    base = np.log10((n + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
    seen = np.minimum(own, CLASSES - 1)
    by_class = model.moves[before, seen] + model.emits[seen] + np.log10(np.maximum(n, 1))
    return base, np.where(own < CLASSES, by_class, model.unseen[before])


def score_texts(docs: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text, by word classes (``score``) and by word counts alone (``base_score``).

    Returns one row per row of ``docs``: ``key``, ``n_tokens``, ``n_known``
    (tokens that training texts hold), ``train_tokens`` and both scores. A null
    text is empty: it has its end as the only token.
    """
    light = model._replace(words=None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, 1, SLICE_BYTES):
            tokens, owner = _tokens(data, offsets)
            texts = rows.num_rows
            at = _look_up(light.known, tokens) if len(light.known) else np.full(len(tokens), -1)
            n = np.where(at >= 0, light.counts[at], 0) if len(light.known) else np.zeros(len(tokens), np.int64)
            # Classes with the end of a text before them all; -1 is to be looked up.
            own = np.full(len(tokens) + 1, -1)
            own[1:][at >= 0] = light.classes[at[at >= 0]]
            ends = _look_up(light.known, np.array([END]))[0] if len(light.known) else -1
            own[0] = light.classes[ends] if ends >= 0 else CLASSES
            own[1:][(tokens == END) & (at < 0)] = CLASSES
            sure = (own[1:] >= 0) & (own[:-1] >= 0)
            base, by_class = _word_scores(light, n, own[1:], own[:-1])
            total = lambda values: np.bincount(owner, weights=values, minlength=texts)
            # Tokens to look up, and those after them, whose score depends on them.
            open_ = np.flatnonzero(~sure)
            later = pa.StructArray.from_arrays(
                [pa.array(open_), pa.array(tokens[open_].view(np.int64)), pa.array(own[1:][open_]), pa.array(own[:-1][open_]),
                 pa.array(n[open_])], names=["at", "word", "own", "before", "n"])
            cuts = np.searchsorted(owner[open_], np.arange(texts + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(total(np.ones(len(tokens))).astype(np.int64)), pa.array(total(sure & (n > 0)).astype(np.int64)),
                 pa.array(total(np.where(sure, base, 0))), pa.array(total(np.where(sure, by_class, 0))),
                 pa.ListArray.from_arrays(pa.array(cuts), later)],
                names=["key", "n_tokens", "n_known", "base", "score", "later"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, before, n = (batch.column(i).to_numpy() for i in (1, 2, 3))
            base, by_class = _word_scores(light, n, own, before)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((n > 0).astype(np.int64)), pa.array(base), pa.array(by_class)],
                                             names=["row", "more_known", "more_base", "more_score"])

    later = "array<struct<at: long, word: long, own: long, before: long, n: long>>"
    partly = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        score, f"key {docs.schema[key].dataType.simpleString()}, n_tokens long, n_known long, base double, score double, later {later}")
    partly = stored(partly.withColumn("row", F.monotonically_increasing_id()), "partly-scored")
    open_ = partly.select("row", F.inline("later"))
    rare = model.words.select("word", F.col("n").alias("count"), F.col("class").cast("long").alias("class"))
    found = open_.where("own < 0").join(rare, "word", "left").select(
        "row", "at", "before", F.coalesce("class", F.lit(CLASSES)).alias("own"), F.coalesce("count", F.lit(0)).alias("n"))
    found = found.unionByName(open_.where("own >= 0").select("row", "at", "before", "own", "n"))
    # Before a token whose own neighbour was looked up stands the row before it.
    previous = found.select("row", (F.col("at") + 1).alias("at"), F.col("own").alias("previous"))
    found = found.join(previous, ["row", "at"], "left").select(
        "row", "own", F.when(F.col("before") < 0, F.col("previous")).otherwise(F.col("before")).alias("before"), "n")
    more = (found.mapInArrow(finish, "row long, more_known long, more_base double, more_score double")
            .groupBy("row").agg(*(F.sum(name).alias(name) for name in ("more_known", "more_base", "more_score"))))
    add = lambda one, other: F.col(one) + F.coalesce(other, F.lit(0))
    return partly.drop("later").join(more, "row", "left").select(
        F.col("key").alias(key), "n_tokens", add("n_known", "more_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), add("base", "more_base").alias("base_score"),
        add("score", "more_score").alias("score"))
