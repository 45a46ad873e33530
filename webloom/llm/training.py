"""Helpers to fit small numpy models on bounded samples of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5


def held_out(key: Column, fold: int = 0) -> Column:
    """Whether a document is kept out of training: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == fold, F.lit(False))


def sample_windows(rows: DataFrame, label: str, per_label: int, windows: int, length: int) -> list[tuple]:
    """Up to ``windows`` pieces of ``length`` characters from ``per_label`` texts of each label.

    ``rows`` has ``key``, ``text`` and ``label``. Rows are drawn by hash over
    the whole table, pieces over the whole text. Returns (label, pieces) pairs,
    in a fixed order.
    """
    order = F.xxhash64("key", "text")
    first = lambda drawn: (drawn.withColumn("drawn", F.row_number().over(Window.partitionBy(label).orderBy("order")))
                           .where(F.col("drawn") <= per_label).drop("drawn"))
    # Hashes alone decide which texts are drawn, so no whole text is shuffled. One row per label is broadcast,
    # which is less than the sample that the caller gets.
    last = first(rows.select(label, order.alias("order"))).groupBy(label).agg(F.max("order").alias("last"))
    drawn = rows.withColumn("order", order).join(F.broadcast(last), label).where(F.col("order") <= F.col("last"))
    span = F.greatest(F.length("text") - (length - 1), F.lit(1))
    # A text that needs no more pieces than that is taken whole.
    start = lambda i: F.when(F.length("text") <= length * windows, i * length).otherwise(
        F.pmod(F.xxhash64("key", i), span))
    pieces = F.filter(F.transform(F.sequence(F.lit(0), F.lit(windows - 1)),
                                  lambda i: F.substring("text", (start(i) + 1).cast("int"), F.lit(length))),
                      lambda piece: piece != "")
    # Rows given more than once share a hash, so that more than asked for may be left.
    sample = first(drawn.select(label, pieces.alias("pieces"), "order"))
    return [(row[0], row[1]) for row in sample.orderBy(label, "order").collect()]


class Adam:
    """Adam steps over a dictionary of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self.square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.001 * (gradient**2 - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.steps)
            square = self.square[name] / (1 - 0.999**self.steps)
            self.weights[name] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
