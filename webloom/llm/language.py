"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in chunks, forwards and backwards, and gives every
byte a probability per language; a document's probabilities are the means over
its letters. It is trained by backpropagation through time on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.llm.textbytes import chunk_starts, cut_chunks, text_slices
from webloom.llm.training import Adam, held_out, sample_windows

CHUNK = 64
UNKNOWN = "und"
# Training texts per language and chunks per text, at most.
TEXTS_PER_LANGUAGE, CHUNKS_PER_TEXT = 500, 8
# Chunks that pass through the network at once.
BLOCK = 4096

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class ByteGru:
    """A gated recurrent unit per direction over bytes, and a label for every position.

    Arrays have the direction first and the chunks last: states are
    ``(2, hidden, chunks)``, and the second direction reads reversed chunks.
    """

    def __init__(self, labels: list[str], hidden: int = 8, seed: int = 11):
        self.labels, self.hidden = labels, hidden
        draw = np.random.default_rng(seed)
        scale = {"bytes": (0.3, (2, 3 * hidden, 256)), "state": (hidden**-0.5, (2, 3 * hidden, hidden)),
                 "out": (0.2, (2, len(labels), hidden)), "bias": (0.0, (len(labels), 1))}
        self.weights = {name: (size * draw.standard_normal(shape)).astype(np.float32)
                        for name, (size, shape) in scale.items()}

    def _states(self, chunks: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte, ``(steps, 2, hidden, chunks)``; ``trace`` gets what backpropagation needs."""
        h, (steps, count) = self.hidden, chunks.shape
        table, recur = self.weights["bytes"], self.weights["state"]
        state = np.zeros((2, h, count), np.float32)
        states = np.empty((steps, 2, h, count), np.float32)
        read = np.empty((2, 3 * h, count), np.float32)
        for t in range(steps):
            np.take(table[0], chunks[t], axis=1, out=read[0], mode="clip")
            np.take(table[1], chunks[steps - 1 - t], axis=1, out=read[1], mode="clip")
            kept = np.matmul(recur, state)
            gates = np.tanh(0.5 * (read[:, :2 * h] + kept[:, :2 * h]))
            gates *= 0.5
            gates += 0.5
            keep, reset = gates[:, :h], gates[:, h:]
            fresh = np.tanh(read[:, 2 * h:] + reset * kept[:, 2 * h:])
            if trace is not None:
                trace.append((state, keep, reset, fresh, kept[:, 2 * h:]))
            state = fresh + keep * (state - fresh)
            states[t] = state
        return states

    def _label(self, states: np.ndarray) -> np.ndarray:
        """Label probabilities of every position, ``(steps, labels, chunks)``."""
        out = self.weights["out"]
        scores = np.matmul(out[0], states[:, 0]) + np.matmul(out[1], states[::-1, 1]) + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def label_positions(self, chunks: np.ndarray) -> np.ndarray:
        """Probabilities ``(steps, labels, chunks)`` for ``chunks`` of bytes ``(steps, chunks)``."""
        return self._label(self._states(chunks))

    def gradients(self, chunks: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all letters and its gradients, by backpropagation through time."""
        h, (steps, count) = self.hidden, chunks.shape
        trace: list = []
        states = self._states(chunks, trace)
        chances = self._label(states)
        weight = LETTER[chunks] / max(1, LETTER[chunks].sum())
        loss = -float((np.log(chances[:, truth, np.arange(count)] + 1e-9) * weight).sum())
        error = chances
        error[:, truth, np.arange(count)] -= 1
        error *= weight[:, None]
        out, recur = self.weights["out"], self.weights["state"]
        found = {"bias": error.sum(axis=(0, 2))[:, None],
                 "out": np.stack([np.einsum("tln,thn->lh", error, states[:, 0], optimize=True),
                                  np.einsum("tln,thn->lh", error, states[::-1, 1], optimize=True)]),
                 "state": np.zeros_like(recur)}
        from_label = np.stack([np.matmul(out[0].T, error), np.matmul(out[1].T, error[::-1])], axis=1)
        read = np.empty((steps, 2, 3 * h, count), np.float32)
        carried = np.zeros((2, h, count), np.float32)
        for t in range(steps - 1, -1, -1):
            before, keep, reset, fresh, kept = trace[t]
            total = carried + from_label[t]
            d_fresh = total * (1 - keep) * (1 - fresh**2)
            d_keep = total * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * kept * reset * (1 - reset)
            read[t] = np.concatenate([d_keep, d_reset, d_fresh], axis=1)
            d_kept = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
            found["state"] += np.matmul(d_kept, before.transpose(0, 2, 1))
            carried = total * keep + np.matmul(recur.transpose(0, 2, 1), d_kept)
        found["bytes"] = np.stack([
            np.stack([np.bincount(order.ravel(), read[:, way, row].ravel(), 256) for row in range(3 * h)])
            for way, order in enumerate((chunks, chunks[::-1]))]).astype(np.float32)
        return loss, found

    def fit(self, texts: list[tuple[str, list[str]]], steps: int = 350, batch: int = 256, seed: int = 5) -> ByteGru:
        """Train on (label, pieces) pairs; every label is drawn equally often."""
        chunks, truth = [], []
        for label, pieces in texts:
            for piece in pieces:
                raw = np.frombuffer(piece.encode()[:CHUNK].ljust(CHUNK, b"\0"), np.uint8)
                chunks.append(raw)
                truth.append(self.labels.index(label))
        data, truth = np.stack(chunks, axis=1), np.array(truth)
        draw = np.random.default_rng(seed)
        groups = [np.flatnonzero(truth == i) for i in range(len(self.labels))]
        adam = Adam(self.weights, 0.02)
        for step in range(steps):
            adam.rate = 0.02 * (1 - step / steps) + 0.001
            picked = np.concatenate([draw.choice(group, batch // len(groups) + 1) for group in groups])
            _, gradients = self.gradients(data[:, picked], truth[picked])
            adam.step(gradients)
        return self

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Label probabilities per text, ``(texts, labels)``; zeros for a text without letters."""
        starts, owner = chunk_starts(offsets, CHUNK)
        sums = np.zeros((len(offsets) - 1, len(self.labels) + 1))
        for at in range(0, len(starts), BLOCK):
            first, text = starts[at:at + BLOCK], owner[at:at + BLOCK]
            chunks = cut_chunks(data, first, offsets[text + 1], CHUNK)
            letters = LETTER[chunks].astype(np.float32)
            pooled = np.einsum("tln,tn->ln", self.label_positions(chunks), letters)
            for column, values in enumerate([*pooled, letters.sum(axis=0)]):
                sums[:, column] += np.bincount(text, values, len(sums))
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1)


def fit_language_model(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> ByteGru | None:
    """Fit on up to ``TEXTS_PER_LANGUAGE`` labelled texts of each language; None without any.

    Documents that ``held_out`` keeps back, null labels and texts without
    letters are not used.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        ~held_out(F.col("key")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = sample_windows(rows, "lang", TEXTS_PER_LANGUAGE, CHUNKS_PER_TEXT, CHUNK)
    return ByteGru(sorted({label for label, _ in texts})).fit(texts) if texts else None


def identify_languages(docs: DataFrame, model: ByteGru | None = None, key: str = "doc_id", text: str = "text",
                       lang: str = "lang") -> DataFrame:
    """The likeliest language of every document, from its whole text.

    Without ``model``, one is fitted on the labelled documents first. Returns
    ``key``, ``held_out``, ``lang_pred`` and ``score``, its probability. A null
    text or one without a letter is ``und`` with score 0, and so is every text
    when there are no labels; repeated rows are all returned; other columns
    are ignored.
    """
    model = model or fit_language_model(docs, key, text, lang)
    names = np.array([*model.labels, UNKNOWN] if model else [UNKNOWN])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, 1):
            letters = rows.column(2).to_numpy(zero_copy_only=False).astype(bool)
            chances = model.predict(data, offsets) if model else np.zeros((rows.num_rows, 1))
            best = np.where(letters, chances.argmax(axis=1), len(names) - 1)
            score = np.where(letters, chances.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(3), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))],
                names=["key", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"),
                       held_out(F.col(key)).alias("held_out"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(predict, f"key {kind}, held_out boolean, lang_pred string, score double")
    return found.withColumnRenamed("key", key)
