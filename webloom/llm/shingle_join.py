"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

All shingles have one global order, frequent ones last. Texts that are similar
enough share one of their first shingles in it, which gives the candidates. The
order's range is cut into fragments; a pair's overlap is counted in each
fragment on its own and summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.llm.components import connected_components
from webloom.llm.filters import make_filter, within
from webloom.llm.shingles import shingle_sets
from webloom.llm.storage import stored
from webloom.llm.textbytes import text_slices

WORDS, PERCENT = 5, 80
# Fragments that a pair's overlap is counted in.
FRAGMENTS = 8
# Finer fragments in which only the shingles of each set are counted. Counts from 255 on say nothing.
COUNTED = 256
# Numbers of texts from which on a shingle comes later in the global order, and the bits of
# the filter (4 MB) that tells which shingles reach each. They decide speed only, never the result.
FREQUENT_TEXTS, FILTER_BITS = (12, 150, 2_000, 50_000), 25
# A shingle's place in a set's prefix. Half of its hash is enough to propose pairs.
POSTING = np.dtype([("shingle", "<u4"), ("node", "<i8"), ("size", "<u4"), ("rest", "<u4")])
TALLY = np.dtype([("shingle", "<u4"), ("texts", "u1")])
# Texts to look up whose keys may be sent to every executor (about 40 MB); more are joined by a shuffle.
BROADCAST_TEXTS = 1_000_000
# Rounds that compare with one text per shingle before all remaining pairs are compared.
STAR_ROUNDS = 1


def _name(shingles: np.ndarray) -> int:
    """A 63-bit name of a set of shingles."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little") >> 1


def _bounds(fragments: int) -> np.ndarray:
    """Where all fragments of the shingles' order but the first begin."""
    return np.arange(1, fragments, dtype=np.uint64) * np.uint64(2**64 // fragments)


def _sets(docs: DataFrame) -> DataFrame:
    """``key``, ``node`` (the set's name; null if empty), ``size`` and ``counts`` by fragment of every text's set."""
    def spread(shingles: np.ndarray) -> bytes:
        counts = np.diff(np.searchsorted(shingles, _bounds(COUNTED)), prepend=0, append=len(shingles))
        return np.minimum(counts, 255).astype(np.uint8).tobytes()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, 1):
            sets = shingle_sets(data, offsets, WORDS)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([_name(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([spread(s) for s in sets], pa.binary())],
                names=["key", "node", "size", "counts"])

    return docs.mapInArrow(name, "key long, node long, size long, counts binary")


def _needed(size: int) -> int:
    """How many of a set's first shingles every similar set shares at least one of."""
    return size - -(-PERCENT * size // 100) + 1


def _dealt(shingles: np.ndarray, parts: int, record: np.dtype, **fields: np.ndarray) -> pa.RecordBatch:
    """One row per part of the shingles' range, with the records of its shingles as bytes."""
    part = (shingles % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    table = np.empty(len(shingles), record)
    table["shingle"] = shingles >> np.uint64(32)
    for name, values in fields.items():
        table[name] = values
    table = table[order]
    full = np.flatnonzero(np.diff(ends))
    return pa.RecordBatch.from_arrays(
        [pa.array(full), pa.array([table[ends[i]:ends[i + 1]].tobytes() for i in full], pa.binary())], names=["part", "records"])


def _frequent(docs: DataFrame, parts: int) -> list[np.ndarray]:
    """For each of ``FREQUENT_TEXTS``, a filter with the shingles that so many texts hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, 1):
            shingles, texts = np.unique(np.concatenate(shingle_sets(data, offsets, WORDS)), return_counts=True)
            yield _dealt(shingles, parts, TALLY, texts=np.minimum(texts, 255))

    def add(part: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(part.column("records").to_pylist()), TALLY)
        rows = rows[np.argsort(rows["shingle"], kind="stable")]
        starts = np.flatnonzero(np.diff(rows["shingle"].astype(np.int64), prepend=-1))
        texts = np.add.reduceat(rows["texts"].astype(np.int64), starts)
        often = texts >= FREQUENT_TEXTS[0]
        return pa.table({"hash": (rows["shingle"][starts][often].astype(np.uint64) << np.uint64(32)).view(np.int64), "texts": texts[often]})

    counted = stored(docs.mapInArrow(count, "part long, records binary").groupBy("part")
                     .applyInArrow(add, "hash long, texts long"), "frequent-shingles")
    return [make_filter(counted.where(F.col("texts") >= texts), FILTER_BITS) for texts in FREQUENT_TEXTS]


def _shared_prefixes(docs: DataFrame) -> DataFrame:
    """``shingle``, ``node``, ``size``, ``rest`` for shingles that lead two or more different sets.

    ``rest`` counts the set's shingles from this one on in the global order.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = _frequent(docs, parts)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, 1):
            heads, nodes, sizes, rests = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, int)], [np.zeros(0, int)]
            for node, shingles in {_name(s): s for s in shingle_sets(data, offsets, WORDS) if len(s)}.items():
                size = len(shingles)
                needed = _needed(size)
                late = sum(within(kept, shingles).astype(np.int8) for kept in frequent)
                heads.append(shingles[np.argsort(late, kind="stable")[:needed]])
                nodes.append(np.full(needed, node))
                sizes.append(np.full(needed, size))
                rests.append(size - np.arange(needed))
            node, size, rest = (np.concatenate(part) for part in (nodes, sizes, rests))
            yield _dealt(np.concatenate(heads), parts, POSTING, node=node, size=size, rest=rest)

    def share(part: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(part.column("records").to_pylist()), POSTING)
        rows = rows[np.lexsort((rows["node"], rows["shingle"]))]
        shingle, node = rows["shingle"].astype(np.int64), rows["node"]
        leads = np.diff(shingle, prepend=-1) != 0
        once = leads | (np.diff(node, prepend=node[0]) != 0)
        rows, shingle, starts = rows[once], shingle[once], np.flatnonzero(leads[once])
        counts = np.diff(starts, append=len(rows))
        several = np.repeat(counts > 1, counts)
        rows = rows[several]
        return pa.table({"shingle": (part.column("part")[0].as_py() << 32) | shingle[several], "node": rows["node"],
                         "size": rows["size"].astype(np.int64), "rest": rows["rest"].astype(np.int64)})

    return (docs.mapInArrow(lead, "part long, records binary").groupBy("part")
            .applyInArrow(share, "shingle long, node long, size long, rest long"))


def _segments(docs: DataFrame, keys: DataFrame, repeated: bool) -> DataFrame:
    """The shingles of the sets named in ``keys``, by fragment of the global order.

    ``repeated`` tells that a text may come with the same key more than once;
    each set still has one row per fragment. Other texts under its key don't count.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, 1):
            named = zip(rows.column(2).to_numpy(), shingle_sets(data, offsets, WORDS), strict=True)
            sets = {node: s for node, s in named if len(s) and _name(s) == node}
            if not sets:
                continue
            pieces = [piece.view(np.int64) for s in sets.values() for piece in np.split(s, np.searchsorted(s, _bounds(FRAGMENTS)))]
            ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(list(sets), np.int64), FRAGMENTS)),
                 pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(sets))),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces)))],
                names=["node", "fragment", "shingles"])

    keys = F.broadcast(keys) if keys.count() <= BROADCAST_TEXTS else keys
    segments = docs.join(keys, "key").select("key", "text", "node").mapInArrow(
        cut, "node long, fragment int, shingles array<long>")
    return segments.dropDuplicates(["node", "fragment"]) if repeated else segments


def _within_reach(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """The ``pairs`` whose sets can overlap enough by their counts.

    In no fragment do two sets share more shingles than the smaller of their counts.
    """
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, COUNTED) for i in (4, 5))
            size_a, size_b = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            least = np.minimum(one, other)
            most = np.where((least == 255).any(axis=1), np.minimum(size_a, size_b), least.sum(axis=1, dtype=np.int64))
            near = most * (100 + PERCENT) >= (size_a + size_b) * PERCENT
            yield batch.select(["a", "b", "size_a", "size_b"]).filter(pa.array(near))

    of_a, of_b = (owners.select(F.col("node").alias(side), F.col("counts").alias(f"counts_{side}")) for side in "ab")
    return (pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "size_a", "size_b", "counts_a", "counts_b")
            .mapInArrow(bound, "a long, b long, size_a long, size_b long"))


def _similar(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b`` and their sizes) whose similarity is high enough."""
    left = segments.select(F.col("node").alias("a"), "fragment", F.col("shingles").alias("of_a"))
    right = segments.select(F.col("node").alias("b"), "fragment", F.col("shingles").alias("of_b"))
    overlaps = (pairs.join(left, "a").join(right, ["b", "fragment"])
                .select("a", "b", "size_a", "size_b", F.size(F.array_intersect("of_a", "of_b")).alias("overlap")))
    shared = F.col("overlap")
    return (overlaps.groupBy("a", "b", "size_a", "size_b").agg(F.sum("overlap").alias("overlap"))
            .where(shared * 100 >= PERCENT * (F.col("size_a") + F.col("size_b") - shared)).select("a", "b"))


def _may_link(one: str, other: str) -> Column:
    """Whether two sets can still overlap enough if this is the first shingle they share."""
    most = F.least(f"{one}.rest", f"{other}.rest")
    return most * (100 + PERCENT) >= (F.col(f"{one}.size") + F.col(f"{other}.size")) * PERCENT


def _pair(first: str, second: str) -> list[Column]:
    """Columns ``a``, ``b``, ``size_a``, ``size_b`` with the smaller node first."""
    lower = F.col(f"{first}.node") < F.col(f"{second}.node")
    pick = lambda field, yes, no: F.when(lower, F.col(f"{yes}.{field}")).otherwise(F.col(f"{no}.{field}"))
    return [pick("node", first, second).alias("a"), pick("node", second, first).alias("b"),
            pick("size", first, second).alias("size_a"), pick("size", second, first).alias("size_b")]


def join_similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts that are linked by similar sets of five-word shingles.

    Two texts are linked when their sets' intersection is at least 80 % of
    their union; no link is missed. Returns one row per row of ``docs``:
    ``key``, ``n_shingles`` and ``component_id``, the smallest key that links
    reach. Texts that are null, empty or without words link with nothing;
    other columns are ignored.

    Equal sets travel as one. Each shingle's texts are first compared with one
    of them; what that leaves apart is compared pair by pair, so a large group
    of copies costs as many comparisons as it has members.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sets = stored(_sets(docs), "shingle-sets")
    shared = stored(_shared_prefixes(docs), "shared-prefixes")
    # The fewer changes a copy has, the more of its leading shingles it shares, and the more copies it links.
    typical = shared.groupBy("node").agg((F.count(F.lit(1)) / F.first("size")).alias("typical"))
    owners = stored(sets.where("key is not null and node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.first("counts").alias("counts")), "distinct-sets")

    repeated = not sets.where("node is not null").groupBy("key", "node").count().where("key is not null and count > 1").isEmpty()

    labels, links, tested = None, None, None
    for turn in range(STAR_ROUNDS + 1):
        # First the most typical set of each shingle is its centre, then one drawn for each shingle.
        draw = F.xxhash64("node", "shingle", F.lit(turn)) if turn else F.struct(-F.col("typical"), "node")
        members = shared.join(typical, "node")
        members = members.withColumn("label", F.col("node")) if labels is None else (
            members.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component"))
        split = members.groupBy("shingle").agg(
            F.min("label").alias("low"), F.max("label").alias("high"),
            F.min_by(F.struct("node", "size", "rest", "label"), draw).alias("centre"))
        members = members.join(split.where("low != high"), "shingle")
        if turn < STAR_ROUNDS:
            pairs = (members.withColumn("member", F.struct("node", "size", "rest", "label"))
                     .where(F.expr("member.label != centre.label") & _may_link("member", "centre")).select(*_pair("member", "centre")))
        else:
            one, other = (members.select("shingle", F.struct("node", "size", "rest", "label").alias(side)) for side in "xy")
            apart = (F.col("x.node") < F.col("y.node")) & (F.col("x.label") != F.col("y.label"))
            pairs = one.join(other, (one.shingle == other.shingle) & apart & _may_link("x", "y")).select(*_pair("x", "y"))
        pairs = pairs.distinct()
        pairs = (pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        pairs = stored(_within_reach(pairs, owners), "pairs")
        if pairs.isEmpty():
            # Texts that no centre can link may still link with each other, in the next round.
            continue
        compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        segments = stored(_segments(docs, owners.select("key", "node").join(compared, "node"), repeated), "segments")
        found = stored(_similar(pairs, segments), "links")
        tested = pairs.select("a", "b") if tested is None else tested.union(pairs.select("a", "b"))
        links = found if links is None else links.union(found)
        labels = connected_components(links)

    grouped = sets.withColumn("label", F.col("node")) if labels is None else (
        sets.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")))
    lowest = grouped.where("label is not null").groupBy("label").agg(F.min("key").alias("component_id"))
    return grouped.join(lowest, "label", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("label").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
