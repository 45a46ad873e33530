"""Near-duplicate vectors by a forest of random-projection trees.

Each node of a tree splits its vectors at the middle of a random projection of
its own, until a leaf holds few. Vectors near a split go to both sides. Only
vectors that share a leaf are compared; several trees make it very unlikely
that a near pair shares none.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.llm.components import connected_components
from webloom.session import ensure_checkpoint_dir

TREES = 6
# Vectors that a leaf should hold, and that one comparison block holds at most.
LEAF, BLOCK = 256, 1024
# Vectors that the trees are grown from, at most, and that a node needs to find its own middle.
SAMPLE, MIN_NODE = 10_000, 32
# Random directions that the nodes of a forest choose from.
DIRECTIONS = 256
# Width of the overlap at a split, against the spread of a borderline pair's projections.
SPILL = 0.5


@dataclass
class Forest:
    """Trees of splits, one row per node that sampled vectors reach.

    ``middles`` holds where a node splits along each direction, ``children``
    its two nodes (-1: none), and ``deeper`` how many more levels of splits
    follow below a node without any. Those use the middle of that node's
    vectors, each along a direction of its own.
    """

    directions: np.ndarray
    roots: list[int]
    middles: np.ndarray
    children: np.ndarray
    deeper: np.ndarray
    spill: float

    def leaves(self, tree: int, along: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All leaves of a tree that hold each vector: vector positions, and leaf numbers.

        ``along`` has the projection of every vector on every direction.
        """
        rows, codes = np.arange(len(along)), np.ones(len(along), np.int64)
        nodes = np.full(len(along), self.roots[tree])
        deeper, found = self.deeper[nodes], []
        while len(rows):
            inner = self.children[nodes, 0] >= 0
            ends = ~inner & (deeper == 0)
            found.append((rows[ends], codes[ends]))
            rows, codes, nodes, deeper, inner = (part[~ends] for part in (rows, codes, nodes, deeper, inner))
            own = own_direction(tree, codes, len(self.directions))
            away = along[rows, own] - self.middles[nodes, own]
            sides = []
            for side, goes in enumerate((away <= self.spill, away >= -self.spill)):
                below = np.where(inner, self.children[nodes, side], nodes)[goes]
                sides.append((rows[goes], 2 * codes[goes] + side, below,
                              np.where(inner[goes], self.deeper[below], deeper[goes] - 1)))
            rows, codes, nodes, deeper = (np.concatenate(parts) for parts in zip(*sides, strict=True))
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True)) if found else (rows, codes)


def own_direction(tree: int, codes: np.ndarray, count: int) -> np.ndarray:
    """The direction that each node of a tree splits along, drawn by a hash of its number."""
    mixed = (codes.astype(np.uint64) + np.uint64(tree << 48)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(count)).astype(np.int64)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaled by the largest part first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def plant_forest(vectors: DataFrame, size: int, similarity: float, trees: int = TREES, seed: int = 17) -> Forest:
    """Grow a forest for ``vectors`` (column ``vector``) of ``size`` parts each, until leaves hold about ``LEAF``."""
    directions = np.random.default_rng(seed).standard_normal((DIRECTIONS, size))
    directions /= np.sqrt((directions**2).sum(axis=1, keepdims=True))
    count = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toArrow()
    along = _unit(sample.column(0)) @ directions.T
    middles, children, deeper = [], [], []

    def grow(tree: int, code: int, members: np.ndarray) -> int:
        node, levels = len(middles), math.ceil(math.log2(max(1, len(members) * count / len(along)) / LEAF))
        middles.append(along[members].mean(axis=0))
        children.append([-1, -1])
        deeper.append(max(0, levels))
        own = own_direction(tree, np.array([code]), DIRECTIONS)[0]
        middle = np.median(along[members, own])
        right = along[members, own] > middle
        if levels > 0 and len(members) >= MIN_NODE and right.any():
            middles[node][own] = middle
            children[node] = [grow(tree, 2 * code + side, members[right == side]) for side in (0, 1)]
        return node

    roots = [grow(tree, 1, np.arange(len(along))) for tree in range(trees)]
    return Forest(directions, roots, np.array(middles), np.array(children), np.array(deeper),
                  SPILL * math.sqrt((2 - 2 * similarity) / size))


def _lowest_linked(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it reaches."""
    lowest = np.arange(len(near))
    while True:
        reached = np.minimum(lowest, np.where(near, lowest, len(near)).min(axis=1))
        if (reached == lowest).all():
            return lowest
        lowest = reached


def _leaf_links(vectors: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links among distinct ``vectors`` (``id``, ``vector``, ``copies``) of one size.

    Returns ``id``, ``links`` (rows it is linked with) and ``low``, a vector it
    is tied to. Each pair counts in one leaf only, so ``links`` may be summed.
    """
    forest = plant_forest(vectors, size, similarity)

    def deal(batches):
        for batch in batches:
            along = _unit(batch.column(1)) @ forest.directions.T
            for tree in range(len(forest.roots)):
                rows, leaves = forest.leaves(tree, along)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), tree, np.int32)), pa.array(leaves),
                     *(batch.column(i).take(pa.array(rows)) for i in range(3))],
                    names=["tree", "leaf", "id", "vector", "copies"])

    kind = vectors.schema["vector"].dataType.simpleString()
    dealt = vectors.select("id", "vector", "copies").mapInArrow(
        deal, f"tree int, leaf long, id long, vector {kind}, copies long")
    # Leaves that outgrow a block are compared block by block, each pair of blocks on its own.
    blocks = (dealt.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
              .where("blocks > 1"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tiles = (dealt.join(blocks, ["tree", "leaf"], "left").fillna(1, ["blocks"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low_block": F.least("own", "other"), "high_block": F.greatest("own", "other")}))

    def compare(tile: pa.Table) -> pa.Table:
        tree, leaf = tile.column("tree")[0].as_py(), tile.column("leaf")[0].as_py()
        ids, copies = tile.column("id").to_numpy(), tile.column("copies").to_numpy()
        units, own_block = _unit(tile.column("vector")), tile.column("own").to_numpy()
        near = units @ units.T >= similarity
        np.fill_diagonal(near, False)
        if tile.column("low_block")[0].as_py() != tile.column("high_block")[0].as_py():
            near &= own_block[:, None] != own_block
        if near.any():
            # A pair counts in the first tree that keeps it together, and there in the lowest leaf that it shares.
            along = units @ forest.directions.T
            for earlier in range(tree + 1):
                rows, leaves = forest.leaves(earlier, along)
                if earlier == tree:
                    rows, leaves = rows[leaves < leaf], leaves[leaves < leaf]
                order = np.argsort(leaves, kind="stable")
                for together in np.split(rows[order], np.flatnonzero(np.diff(leaves[order])) + 1):
                    near[np.ix_(together, together)] = False
        linked = near.any(axis=1)
        return pa.table({"id": ids[linked], "links": (near @ copies)[linked],
                         "low": ids[_lowest_linked(near)][linked]})

    return (tiles.select("tree", "leaf", "low_block", "high_block", "own", "id", "vector", "copies")
            .groupBy("tree", "leaf", "low_block", "high_block").applyInArrow(compare, "id long, links long, low long"))


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, key: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """Groups of vectors whose cosine is at least ``similarity``, directly or through others.

    Returns one row per row of ``vectors``: ``key``, ``n_links`` (other rows it
    is linked with directly), ``component_id`` (the smallest key it reaches)
    and ``kept`` (whether that is its own). Vectors that are null, empty, zero,
    or hold a null or non-finite part link with nothing, nor do vectors of
    different sizes. Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda part: part.isNotNull() & (F.abs(part) < float("inf")) & ~F.isnan(part))
    usable = F.coalesce(finite & F.exists("vector", lambda part: part != 0), F.lit(False))
    # Equal vectors are one vector with a count, however many there are.
    classes = (rows.where(usable).groupBy("vector").agg(F.min("key").alias("id"), F.count(F.lit(1)).alias("copies"))
               .checkpoint())
    links = None
    for size in [row[0] for row in classes.select(F.size("vector")).distinct().collect()]:
        part = _leaf_links(classes.where(F.size("vector") == size), size, similarity)
        links = part if links is None else links.unionByName(part)
    members = rows.where(usable).join(classes, "vector").select("key", "id", "copies")
    alone = rows.where(~usable).select("key", F.col("key").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    if links is not None:
        links = links.checkpoint()
        counts = links.groupBy("id").agg(F.sum("links").alias("links"))
        components = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
        groups = counts.join(components, F.col("id") == F.col("node")).select("id", "links", "component")
        alone = members.join(groups, "id", "left").select(
            "key", F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).unionByName(alone)
    return alone.select(F.col("key").alias(key), "n_links", "component_id",
                        F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"))
