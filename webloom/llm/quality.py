"""Text quality from a convolutional network over bytes.

Learned filters slide over overlapping chunks that cover the whole document.
Each filter keeps its strongest response per chunk; the strongest and the mean
of these over all chunks are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.llm.textbytes import chunk_starts, cut_chunks, text_slices
from webloom.llm.training import Adam, held_out, sample_windows

CHUNK, STRIDE = 256, 224
WIDTH = 7
THRESHOLD = 0.3
# Labelled texts of each class that training uses, and pieces of each text, at most.
TEXTS_PER_CLASS, PIECES_PER_TEXT = 1500, 8
# Chunks that pass through the filters at once.
BLOCK = 512


class ByteCnn:
    """Filters of ``WIDTH`` bytes over embedded bytes, pooled by chunk and by document."""

    def __init__(self, filters: int = 16, depth: int = 6, seed: int = 3):
        draw = np.random.default_rng(seed)
        shapes = {"bytes": (depth, 256), "filters": (filters, WIDTH * depth), "shift": (filters,),
                  "out": (2 * filters,), "bias": (1,)}
        scale = {"bytes": 0.5, "filters": (WIDTH * depth)**-0.5, "shift": 0.0, "out": 0.1, "bias": 0.0}
        self.weights = {name: (scale[name] * draw.standard_normal(shape)).astype(np.float32)
                        for name, shape in shapes.items()}

    def _respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response per filter and chunk, and its position; both ``(filters, chunks)``."""
        seen = np.take(self.weights["bytes"], chunks, axis=1)
        places, count = len(chunks) - WIDTH + 1, chunks.shape[1]
        stacked = np.concatenate([seen[:, i:i + places] for i in range(WIDTH)]).reshape(-1, places * count)
        response = (self.weights["filters"] @ stacked).reshape(-1, places, count)
        # Every fitting position counts, so a filter never sees beyond its chunk.
        at = response.argmax(axis=1)
        best = np.take_along_axis(response, at[:, None], axis=1)[:, 0] + self.weights["shift"][:, None]
        return np.maximum(best, 0), at

    def pool(self, chunks: np.ndarray) -> np.ndarray:
        """Strongest response per chunk and filter, ``(chunks, filters)``."""
        return np.concatenate([self._respond(chunks[:, at:at + BLOCK])[0] for at in range(0, chunks.shape[1], BLOCK)],
                              axis=1).T

    def combine(self, pooled: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Probability per text, and its features: the maxima, then the means, over its chunks."""
        features = np.zeros((texts, 2 * pooled.shape[1]), np.float32)
        if len(owner):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            counts = np.diff(first, append=len(owner))[:, None]
            features[owner[first]] = np.concatenate(
                [np.maximum.reduceat(pooled, first), np.add.reduceat(pooled, first) / counts], axis=1)
        margin = features @ self.weights["out"] + self.weights["bias"]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30))), features

    def gradients(self, chunks: np.ndarray, owner: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over texts; only the winning positions carry any."""
        texts = len(truth)
        best, at = self._respond(chunks)
        chance, features = self.combine(best.T, owner, texts)
        error = ((chance - truth) / texts).astype(np.float32)
        half = len(best)
        from_out = error[:, None] * self.weights["out"]
        strongest = best.T == features[owner, :half]
        counts = np.bincount(owner, minlength=texts)[owner][:, None]
        pull = (from_out[owner, :half] * strongest + from_out[owner, half:] / counts).T * (best > 0)
        # The bytes under each winning position, (WIDTH, filters, chunks).
        under = chunks[at + np.arange(WIDTH)[:, None, None], np.arange(chunks.shape[1])]
        depth = len(self.weights["bytes"])
        kernels = self.weights["filters"].reshape(half, WIDTH, depth)
        seen = self.weights["bytes"][:, under]
        spread = np.einsum("fn,fwd->dwfn", pull, kernels)
        return {"out": features.T @ error, "bias": error.sum(keepdims=True), "shift": pull.sum(axis=1),
                "filters": np.einsum("fn,dwfn->fwd", pull, seen).reshape(half, -1),
                "bytes": np.stack([np.bincount(under.ravel(), row.ravel(), 256) for row in spread])}

    def fit(self, texts: list[tuple[int, list[str]]], steps: int = 450, batch: int = 64, seed: int = 9) -> ByteCnn:
        """Train on (label, pieces) pairs; each batch holds the classes as often as the sample does."""
        examples = []
        for label, pieces in texts:
            raw = np.frombuffer("".join(pieces).encode(), np.uint8)
            starts, _ = chunk_starts(np.array([0, len(raw)]), STRIDE)
            examples.append((cut_chunks(raw, starts, len(raw), CHUNK), label))
        draw, adam = np.random.default_rng(seed), Adam(self.weights, 0.01)
        epochs = -(-steps * batch // len(examples))
        for epoch in range(epochs):
            adam.rate = 0.01 * (1 - epoch / epochs)
            order = draw.permutation(len(examples))
            for at in range(0, len(order), batch):
                picked = [examples[i] for i in order[at:at + batch]]
                owner = np.repeat(np.arange(len(picked)), [chunks.shape[1] for chunks, _ in picked])
                adam.step(self.gradients(np.concatenate([chunks for chunks, _ in picked], axis=1), owner,
                                         np.array([label for _, label in picked])))
        return self

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability per text."""
        starts, owner = chunk_starts(offsets, STRIDE)
        pooled = np.concatenate(
            [np.zeros((0, len(self.weights["shift"])), np.float32)] +
            [self.pool(cut_chunks(data, starts[at:at + BLOCK], offsets[owner[at:at + BLOCK] + 1], CHUNK))
             for at in range(0, len(starts), BLOCK)])
        return self.combine(pooled, owner, len(offsets) - 1)[0]


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality") -> tuple[ByteCnn | None, float]:
    """Fit on up to ``TEXTS_PER_CLASS`` labelled texts of each class.

    Returns the model and the share of label 1 (None, and 0.5 or that share,
    without both classes). Documents that ``held_out`` keeps back, null labels,
    and empty texts are not used. Repeated labels count once, the lowest.
    """
    known = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
             .where(~held_out(F.col("key")) & F.col("key").isNotNull() & F.col("label").isin(0, 1))
             .groupBy("key").agg(F.min("label").alias("label")))
    shares = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    share = shares.get(1, 0) / max(1, sum(shares.values())) if shares else 0.5
    # A bounded draw of labels, so that it can go to every executor.
    drawn = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("key")).limit(TEXTS_PER_CLASS)
        drawn = part if drawn is None else drawn.union(part)
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") > 0)
            .join(F.broadcast(drawn), "key"))
    texts = sample_windows(rows, "label", TEXTS_PER_CLASS, PIECES_PER_TEXT, CHUNK)
    return (ByteCnn().fit(texts) if len({value for value, _ in texts}) == 2 else None), share


def score_quality(docs: DataFrame, labels: DataFrame | None = None, model: ByteCnn | None = None, share: float = 0.5,
                  key: str = "doc_id", text: str = "text", label: str = "quality",
                  threshold: float = THRESHOLD) -> DataFrame:
    """The probability that each whole text is of good quality.

    Without ``model``, one is fitted on ``labels`` first. Returns ``key``,
    ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on). A null
    text counts as empty; an empty text gets what the network gives without
    any response; without two classes every text gets the share of label 1.
    Repeated rows are all returned; other columns are ignored.
    """
    if model is None and labels is not None:
        model, share = fit_quality_model(docs, labels, key, text, label)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, 1):
            chances = model.predict(data, offsets) if model else np.full(rows.num_rows, share)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(chances.astype(np.float64))],
                                             names=["key", "held_out", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), held_out(F.col(key)).alias("held_out"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(predict, f"key {kind}, held_out boolean, score double")
    return found.select(F.col("key").alias(key), "held_out", "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))
