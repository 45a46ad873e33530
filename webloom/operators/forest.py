"""A random forest over one ordered feature, grown stretch by stretch.

A tree over one feature cuts its range into intervals. All trees make their
first cuts at the same places, into stretches of about as many values; what
follows in a stretch depends on its own rows only, so Spark grows the stretches
side by side. Every value of the feature is a possible threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values of the feature in a stretch, and the most partitions that stretches are spread over.
STRETCH, PARTITIONS = 500, 2_000


def _grow(tree: np.ndarray, value: np.ndarray, label: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Mark the first row of every leaf. Rows are sorted by tree and value; all trees take each step at once.

    A node is cut where that lowers the Gini impurity most, up to ``depth`` times in a row.
    """
    first = np.diff(tree, prepend=-1) != 0
    rows = np.arange(len(tree))
    for _ in range(depth):
        if not len(rows):
            break
        starts = np.flatnonzero(first[rows])
        node = np.cumsum(first[rows]) - 1
        ends = np.append(starts[1:], len(rows)) - 1
        w, v = weight[rows], value[rows]

        def so_far(x: np.ndarray) -> np.ndarray:
            total = np.cumsum(x)
            return total - (total[starts] - x[starts])[node]

        # The weight of a row's label before it in the node, and in the whole node.
        kind = node * (label.max() + 1) + label[rows]
        order = np.argsort(kind, kind="stable")
        opens = np.diff(kind[order], prepend=-1) != 0
        group, held = np.cumsum(opens) - 1, np.cumsum(w[order]) - w[order]
        before, all_alike = np.empty(len(rows)), np.empty(len(rows))
        before[order] = held - held[opens][group]
        all_alike[order] = np.add.reduceat(w[order], np.flatnonzero(opens))[group]

        # Sums of squared label weights on both sides of a cut after each row.
        left, squares, shared = so_far(w), so_far(w * (2 * before + w)), so_far(w * all_alike)
        size, whole = left[ends], shared[ends]
        pure = squares / left + (whole[node] - 2 * shared + squares) / np.maximum(size[node] - left, 1)
        pure[np.append((np.diff(v) == 0) | (np.diff(node) != 0), True)] = -1
        best = np.maximum.reduceat(pure, starts)
        cut = best > whole / size * (1 + 1e-12)
        hits = np.flatnonzero(pure == best[node])
        at = hits[np.unique(node[hits], return_index=True)[1]]
        first[rows[at[cut] + 1]] = True
        rows = rows[cut[node]]
    return first


def _vote(value: np.ndarray, label: np.ndarray, n: np.ndarray, trees: int, depth: int,
          random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct value, and the label that the trees grown on ``n`` rows of each value and label give it (-1: none)."""
    values, labels = np.unique(value), np.unique(label)
    # As many draws with replacement as there are rows: each is drawn once on average.
    drawn = random.poisson(np.broadcast_to(n, (trees, len(n))))
    tree, row = np.nonzero(drawn)
    if not len(tree):
        return values, np.full(len(values), -1)
    weight, kind = drawn[tree, row].astype(float), np.searchsorted(labels, label)[row]
    at = value[row] - values[0]
    first = _grow(tree, at, kind, weight, depth)

    # What share each label has in a leaf.
    leaf = np.cumsum(first) - 1
    share, of = np.unique(leaf * len(labels) + kind, return_inverse=True)
    portion = np.bincount(of, weights=weight) / np.bincount(leaf, weights=weight)[share // len(labels)]
    shares = np.searchsorted(share // len(labels), np.arange(leaf[-1] + 2))

    # A leaf begins half-way from the row before it, a tree's first leaf before all values.
    begins = np.flatnonzero(first)
    new_tree = np.diff(tree[begins], prepend=-1) != 0
    low = np.where(new_tree, -1, (at[begins] + at[begins - 1]) / 2)
    span = values[-1] - values[0] + 2
    asked = np.repeat(np.arange(trees), len(values)), np.tile(np.arange(len(values)), trees)
    found = np.searchsorted(tree[begins] * span + low, asked[0] * span + values[asked[1]] - values[0]) - 1
    grown = (found >= 0) & (tree[begins][found] == asked[0])
    found, place = found[grown], asked[1][grown]
    many = shares[found + 1] - shares[found]
    entry = np.arange(many.sum()) + np.repeat(shares[found] - np.cumsum(many) + many, many)
    votes = np.bincount(np.repeat(place, many) * len(labels) + share[entry] % len(labels), weights=portion[entry],
                        minlength=len(values) * len(labels)).reshape(len(values), len(labels))
    return values, labels[votes.argmax(axis=1)]


def forest_votes(rows: DataFrame, trees: int, depth: int, seed: int) -> DataFrame:
    """``(value, prediction)`` for every ``value`` of ``rows``, by the vote of ``trees`` random trees.

    ``rows`` has ``value`` (whole numbers from 0, few of them unused), ``label``
    (from 0) and ``n``, the number of training rows with both; it may be 0. Each
    tree learns from its own random draw. ``depth`` limits the cuts that follow
    each other within a stretch. A stretch without training rows predicts null.
    """
    values = (rows.agg(F.max("value")).first()[0] or 0) + 1
    stretches = max(values // STRETCH, 1)

    def grow(stretch: pd.DataFrame) -> pd.DataFrame:
        stretch = stretch.sort_values(["value", "label"])
        random = np.random.default_rng([seed, int(stretch["stretch"].iloc[0])])
        value, found = _vote(*(stretch[name].to_numpy() for name in ("value", "label", "n")), trees, depth, random)
        return pd.DataFrame({"value": value, "prediction": pd.Series(found, dtype="Int64").where(found >= 0)})

    placed = rows.select(F.expr(f"cast(value * {stretches} div {values} as long)").alias("stretch"), F.col("value").cast("long"),
                         F.col("label").cast("long"), F.col("n").cast("long"))
    # The rows are few bytes but much work, so they are spread by number and not by size.
    return (placed.repartition(min(stretches, PARTITIONS), "stretch").groupBy("stretch")
            .applyInPandas(grow, "value long, prediction long"))
