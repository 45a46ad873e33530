"""Removal of long passages that already occur earlier in a corpus.

Every window of a text chooses an anchor among the byte strings it holds, so
equal windows choose equal anchors and only texts around shared anchors need
comparing. Equal surroundings are copies. Surroundings that differ are put into
run-length indexes, whose matching statistics show the windows that repeat. An
anchor with too many of them for one index has its windows compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.llm.run_index import RunIndex
from webloom.llm.shingles import BASE, BYTE_CODES, INVERSE, mix, powers
from webloom.llm.storage import stored
from webloom.llm.textbytes import text_slices

LENGTH = 100
# Bytes of an anchor; a window of LENGTH bytes chooses among LENGTH - ANCHOR + 1 of them.
ANCHOR = 24
# Surroundings that one index holds, as a rule, and the most that one anchor may bring into it.
INDEXED = 8_000
# Surroundings whose places may be sent to every executor (about 100 MB); more are joined by a shuffle.
BROADCAST_PLACES = 2_000_000
# Order of rows without an id: before all others.
NO_KEY = -(2**63)


def _running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``total`` and ``back``: the bytes from i to j have the sum ``(total[j] - total[i]) * back[i]`` wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=total[1:])
    return total, powers(INVERSE, len(data) + 1)


def _choose_anchors(data: np.ndarray, offsets: np.ndarray, length: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The surroundings of all anchors: anchor and text hashes, text number, first window and window count.

    A window's anchor is its string with the smallest hash, the leftmost of
    equal ones. Each window belongs to one anchor occurrence; the windows of an
    occurrence follow each other and make up its surroundings.
    """
    owner = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
    if not len(owner):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    total, back = _running_sums(data)
    least = mix((total[ANCHOR:] - total[:-ANCHOR]) * back[:len(data) - ANCHOR + 1])
    place, span, choices = np.arange(len(least), dtype=np.int32), 1, length - ANCHOR + 1
    while span < choices:
        step = min(span, choices - span)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        span += step
    starts = np.arange(len(owner)) + (offsets[:-1] - np.concatenate(
        [[0], np.cumsum(np.maximum(np.diff(offsets) - length + 1, 0))[:-1]]))[owner]
    fresh = (np.diff(place[starts], prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0)
    first = np.flatnonzero(fresh)
    counts = np.diff(first, append=len(owner))
    begin = starts[first]
    whole = mix((total[begin + counts + length - 1] - total[begin]) * back[begin] + counts.astype(np.uint64))
    return least[begin], whole, owner[first], begin - offsets[owner[first]], counts


def _surroundings(docs: DataFrame, length: int) -> DataFrame:
    """Surroundings of anchors that occur more than once.

    Returns ``anchor``, ``key``, ``variant``, ``start``, ``windows`` and
    ``copy``: whether equal surroundings occur earlier. The others are to be
    compared.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ("anchors", "wholes", "keys", "variants", "places")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, 1):
            anchors, wholes, owner, start, counts = _choose_anchors(data, offsets, length)
            part = (anchors % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            full = np.flatnonzero(np.diff(ends))
            # Columns travel apart: keys and places are much alike and compress well.
            keys, variants = (rows.column(i).to_numpy()[owner[order]] for i in (0, 2))
            values = [anchors[order], wholes[order], keys, variants, (start << 8 | counts)[order]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full), *(pa.array([v[ends[i]:ends[i + 1]].tobytes() for i in full], pa.binary()) for v in values)],
                names=["part", *columns])

    def compare(part: pa.Table) -> pa.Table:
        anchors, wholes, keys, variants, places = (
            np.frombuffer(b"".join(part.column(name).to_pylist()), np.int64) for name in columns)
        order = np.lexsort((places, variants, keys, wholes, anchors))
        anchors, wholes, keys, variants, places = (column[order] for column in (anchors, wholes, keys, variants, places))
        changed = lambda column: np.diff(column, prepend=column[0] - 1) != 0
        new_whole = changed(anchors) | changed(wholes)
        # A row that is given twice is one occurrence.
        once = new_whole | changed(keys) | changed(variants) | changed(places)
        anchor_number = np.cumsum(changed(anchors)) - 1
        several = np.bincount(anchor_number, new_whole)[anchor_number] > 1
        keep = once & (several | ~new_whole)
        return pa.table({"anchor": anchors[keep], "key": keys[keep], "variant": variants[keep],
                         "start": places[keep] >> 8, "windows": places[keep] & 255, "copy": ~new_whole[keep]})

    return (docs.mapInArrow(choose, "part long, anchors binary, wholes binary, keys binary, variants binary, places binary")
            .groupBy("part")
            .applyInArrow(compare, "anchor long, key long, variant long, start long, windows long, copy boolean"))


def _with_wanted(docs: DataFrame, around: DataFrame, count: int) -> DataFrame:
    """The texts that the ``count`` surroundings ``around`` lie in, with the list ``wanted`` of these."""
    wanted = around.groupBy("key", "variant").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted"))
    if count <= BROADCAST_PLACES:
        wanted = F.broadcast(wanted)
    return docs.join(wanted, ["key", "variant"]).select("key", "text", "variant", "wanted")


def _places(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row number, anchor, start and window count of all ``wanted`` surroundings."""
    lists = rows.column(3)
    fields = lists.flatten()
    return (np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy()),
            *(fields.field(i).to_numpy() for i in range(3)))


def _differing_repeats(docs: DataFrame, differing: DataFrame, length: int) -> DataFrame:
    """Windows of ``differing`` surroundings that occur earlier, as ``key``, ``variant``, ``start``, ``windows``."""
    count = differing.count()
    crowded = stored(differing.groupBy("anchor").count().where(F.col("count") > INDEXED), "crowded-anchors")
    if crowded.isEmpty():
        return _indexed_repeats(docs, differing, count, length)
    # There are at most count / INDEXED crowded anchors.
    crowded = F.broadcast(crowded.select("anchor"))
    return (_indexed_repeats(docs, differing.join(crowded, "anchor", "left_anti"), count, length)
            .union(_hashed_repeats(docs, differing.join(crowded, "anchor", "left_semi"), count, length)))


def _hashed_repeats(docs: DataFrame, differing: DataFrame, count: int, length: int) -> DataFrame:
    """What ``_indexed_repeats`` returns, window by window, without gathering an anchor's surroundings in one task."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, 1):
            owner, _, start, windows = _places(rows)
            owner, start = np.repeat(owner, windows), np.repeat(start - np.cumsum(windows) + windows, windows)
            start += np.arange(len(start))
            total, back = _running_sums(data)
            first = offsets[owner] + start
            hashes = mix((total[first + length] - total[first]) * back[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), *(pa.array(rows.column(i).to_numpy()[owner]) for i in (0, 2)), pa.array(start)],
                names=["window", "key", "variant", "start"])

    windows = stored(_with_wanted(docs, differing, count)
                     .mapInArrow(split, "window long, key long, variant long, start long"), "windows")
    place = F.struct("key", "variant", "start")
    first = stored(windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first != last").drop("last"), "first-windows")
    if first.count() <= BROADCAST_PLACES:
        # Frequent windows then stay where they are.
        first = F.broadcast(first)
    return windows.join(first, "window").where(place != F.col("first")).select(
        "key", "variant", "start", F.lit(1).cast("long").alias("windows"))


def _indexed_repeats(docs: DataFrame, differing: DataFrame, count: int, length: int) -> DataFrame:
    """Windows of ``differing`` surroundings, about ``count``, that occur earlier, found with run-length indexes."""
    buckets = max(1, count // INDEXED)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, 1):
            owner, anchor, start, windows = _places(rows)
            first = offsets[owner] + start
            last = np.minimum(first + windows + length - 1, offsets[owner + 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), *(pa.array(rows.column(i).to_numpy()[owner]) for i in (0, 2)), pa.array(start),
                 pa.array([data[i:j].tobytes() for i, j in zip(first, last, strict=True)], pa.binary())],
                names=["anchor", "key", "variant", "start", "bytes"])

    def index(bucket: pa.Table) -> pa.Table:
        places = np.stack([bucket.column(name).to_numpy() for name in ("start", "variant", "key")])
        order = np.lexsort(places)
        # A row that is given twice is one occurrence.
        order = order[np.append(True, (np.diff(places[:, order]) != 0).any(axis=0))]
        starts, variants, keys = places[:, order]
        texts = bucket.column("bytes").to_pylist()
        texts = [texts[i] for i in order]
        lengths = np.array([len(text) for text in texts])
        found = RunIndex(np.frombuffer(b"".join(texts), np.uint8), lengths).repeats(length)
        edges = np.diff(found.astype(np.int8), prepend=0, append=0)
        opens, closes = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        begins = np.cumsum(lengths + 1) - lengths - 1
        owner = np.searchsorted(begins, opens, side="right") - 1
        return pa.table({"key": keys[owner], "variant": variants[owner], "start": starts[owner] + opens - begins[owner],
                         "windows": closes - opens})

    return (_with_wanted(docs, differing, count)
            .mapInArrow(cut, "anchor long, key long, variant long, start long, bytes binary")
            .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket"))
            .applyInArrow(index, "key long, variant long, start long, windows long"))


def _variant(docs: DataFrame, key: str, text: str) -> Column:
    """A number that tells texts with the same key apart, or that have none; 0 if all keys are distinct."""
    shared = docs.groupBy(F.col(key).cast("long").alias("key")).count().where("key is null or count > 1")
    return F.lit(0).cast("long") if shared.isEmpty() else F.xxhash64(F.col(key).isNull(), F.col(text))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The bytes of each text that are covered by ``length`` bytes which also start earlier.

    ``docs`` has ``key``, ``text`` and ``variant``; rows in which all three are
    equal count as one. Earlier means in a row with a smaller key, or variant of
    the same key, or further left in the same text. Returns ``key``, ``variant``
    and ``spans``, sorted structs of ``start`` and ``stop`` in UTF-8 bytes, only
    for texts that have any. Matches never run from one text into another.
    """
    if not ANCHOR <= length < 256 - ANCHOR:
        raise ValueError(f"length must be from {ANCHOR} to {255 - ANCHOR}")
    around = stored(_surroundings(docs, length), "surroundings")
    found = (_differing_repeats(docs, around.where("not copy"), length)
             .union(around.where("copy").select("key", "variant", "start", "windows")))
    spans = F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("windows") + length - 1).alias("stop"))))
    return found.groupBy("key", "variant").agg(spans.alias("spans"))


def drop_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text",
                 carry: Sequence[str] = ()) -> DataFrame:
    """Texts without the passages of ``length`` bytes that occur earlier, as ``repeated_spans`` finds them.

    Returns ``key``, ``n_bytes`` (of the text), ``n_removed``, ``n_spans``
    (runs of removed bytes that don't touch), ``kept``, the remaining bytes, and
    the columns named in ``carry`` as the struct ``carried``. A null text counts
    as empty; other columns are ignored. Rows without a key come before all
    others. A row that is given again is no repeat of itself: all its copies
    keep the same bytes.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, 1):
            kept, removed, runs = [], [], []
            for row in range(rows.num_rows):
                raw, spans = data[offsets[row]:offsets[row + 1]], rows.column(2)[row]
                pieces, at, count = [], 0, 0
                if spans.is_valid:
                    start, stop = (spans.values.field(i).to_numpy() for i in range(2))
                    stop = np.maximum.accumulate(np.minimum(stop, len(raw)))
                    apart = np.flatnonzero(np.concatenate([[True], start[1:] > stop[:-1]]))
                    count = len(apart)
                    for first, last in zip(start[apart], stop[np.append(apart[1:], len(stop)) - 1], strict=True):
                        pieces.append(raw[at:first].tobytes())
                        at = last
                pieces.append(raw[at:].tobytes())
                kept.append(b"".join(pieces))
                removed.append(len(raw) - len(kept[-1]))
                runs.append(count)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(kept, pa.binary()), *rows.columns[3:]],
                names=["key", "n_bytes", "n_removed", "n_spans", "kept", *rows.schema.names[3:]])

    carried = [F.struct(*carry).alias("carried")] if carry else []
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
                       F.col(text).alias("text"), _variant(docs, key, text).alias("variant"), *carried)
    spans = repeated_spans(rows.select("key", "text", "variant"), length)
    schema = "key long, n_bytes long, n_removed long, n_spans long, kept binary"
    if carry:
        schema += f", carried {rows.schema['carried'].dataType.simpleString()}"
    return (rows.join(spans, ["key", "variant"], "left").select("id", "text", "spans", *rows.columns[4:])
            .mapInArrow(cut, schema)
            .withColumnRenamed("key", key))
