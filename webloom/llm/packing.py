"""Packing of training examples into sequences under several limits at once.

An example has three sizes: its tokens, the segments it adds to a sequence
(one), and its tokens that bear loss. Each sequence takes, again and again, the
example whose sizes point most nearly the way its free room does (the largest
dot product), so that no limit is used up long before the others. What is then
still free is filled by cutting an example.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The vocabulary's split pattern: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
# Characters from which on a text is read with the same vocabulary's JSON file: the faster
# library's pattern search runs out of stack on very long runs of white space.
LONG_TEXT = 300_000
END_OF_TEXT = 1
# Marks that are one token where a text holds them; the file of ranks doesn't list them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Examples that wait for a place at the same time, in one task.
POOL = 1024

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, "
          "sequence_id long, offset long, ids array<int>")


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The byte-level BPE tokenizer whose ranks lie in the file ``path``."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def load_long_tokenizer(path: str):
    """The same tokenizer from the JSON file beside the file of ranks ``path``; slower, but texts may have any form."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encode(text: str, path: str) -> list[int]:
    """The ids of ``text``, without an end-of-text id."""
    if len(text) < LONG_TEXT:
        return load_tokenizer(path).encode(text, allowed_special="all")
    return load_long_tokenizer(path).encode(text, add_special_tokens=False).ids


class _Piece:
    """A run of one example's tokens that is still to be placed."""

    __slots__ = ("key", "ids", "start", "stop", "prompt")

    def __init__(self, key, ids: np.ndarray, start: int, stop: int, prompt: int):
        self.key, self.ids, self.start, self.stop, self.prompt = key, ids, start, stop, prompt

    def sizes(self) -> tuple[int, int, int]:
        return self.stop - self.start, 1, max(0, self.stop - max(self.start, self.prompt))

    def fitting(self, room: np.ndarray) -> int:
        """How many of its tokens, from its start, the room takes."""
        unweighted = max(0, self.prompt - self.start)
        return int(min(self.stop - self.start, room[0], unweighted + room[2])) if room[1] > 0 else 0

    def cut(self, length: int) -> _Piece:
        """Take its first ``length`` tokens off as a piece of their own."""
        head = _Piece(self.key, self.ids, self.start, self.start + length, self.prompt)
        self.start += length
        return head


class Packer:
    """Packs the examples of one task; holds at most ``pool`` of them and one sequence."""

    def __init__(self, limits: Limits, pool: int = POOL):
        self.limits, self.pool = limits, pool
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        if self.full.min() < 1:
            raise ValueError("every limit must be at least 1")
        self.waiting: list[_Piece] = []

    def add(self, key, ids: np.ndarray, prompt: int) -> Iterator[list[_Piece]]:
        """Take one example; yield the sequences that are complete."""
        piece = _Piece(key, ids, 0, len(ids), prompt)
        while piece.fitting(self.full) == self.limits.tokens:
            yield [piece.cut(self.limits.tokens)]
        if piece.stop > piece.start:
            self.waiting.append(piece)
        if len(self.waiting) >= self.pool:
            # Half stay, so that later sequences can still choose.
            yield from self._fill(self.pool // 2)

    def finish(self) -> Iterator[list[_Piece]]:
        """Yield the sequences of what is left."""
        yield from self._fill(0)

    def _fill(self, keep: int) -> Iterator[list[_Piece]]:
        pieces = self.waiting
        sizes = np.array([piece.sizes() for piece in pieces], dtype=np.int64).reshape(-1, 3)
        alive = np.ones(len(pieces), dtype=bool)
        while alive.sum() > keep:
            room, sequence = self.full.copy(), []
            while room[0] > 0 and room[1] > 0:
                fits = alive & (sizes <= room).all(axis=1)
                whole = bool(fits.any())
                choice = np.flatnonzero(fits if whole else alive)
                if not len(choice):
                    break
                best = choice[np.argmax((sizes[choice] / self.full) @ (room / self.full))]
                length = int(sizes[best, 0]) if whole else pieces[best].fitting(room)
                if length == 0:
                    break
                piece = pieces[best].cut(length)
                sequence.append(piece)
                room -= piece.sizes()
                sizes[best] = pieces[best].sizes()
                alive[best] = sizes[best, 0] > 0
            used = int(self.limits.tokens - room[0])
            yield from [sequence] if used == self.limits.tokens else _powers_of_two(sequence, used)
        self.waiting = [piece for piece, left in zip(pieces, alive, strict=True) if left]


def _powers_of_two(sequence: list[_Piece], used: int) -> Iterator[list[_Piece]]:
    """Deal a short sequence out to sequences whose lengths are powers of two."""
    rest = sequence[::-1]
    while used:
        room = 1 << (used.bit_length() - 1)
        used -= room
        part = []
        while room:
            length = min(room, rest[-1].stop - rest[-1].start)
            part.append(rest[-1].cut(length))
            room -= length
            if rest[-1].start == rest[-1].stop:
                rest.pop()
        yield part


def pack_examples(examples: DataFrame, vocabulary: str | None = None, limits: Limits = Limits(),
                  key: str = "doc_id", text: str = "text", prompt: str | None = None) -> DataFrame:
    """Pack all ``examples`` into sequences.

    ``vocabulary`` is the tokenizer's file of ranks (by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names on the
    executors), with the same vocabulary as a ``.json`` file beside it. ``prompt`` names a text column whose tokens come first and bear
    no loss. Every example ends with the end-of-text id.

    Returns one row per piece: its example, ``start`` and ``length`` there, the
    CRC-32 of its ids, the example's token count, its loss-bearing tokens, its
    sequence and ``offset`` there, and the ids. A null text counts as empty;
    repeated rows are packed each; other columns are ignored.

    A task holds at most ``POOL`` unplaced examples, and sequences never span
    tasks. Where another limit is used up first, and at the end of a task,
    sequences are shorter, with powers of two as lengths.
    """
    columns = [F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
               (F.coalesce(F.col(prompt), F.lit("")) if prompt else F.lit("")).alias("prompt"),
               F.spark_partition_id().alias("part")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        packer, count, rows, held = Packer(limits), 0, [], 0
        part = 0

        def batch() -> pa.RecordBatch:
            scalars = list(zip(*(row[:8] for row in rows), strict=True))
            ids = [row[8] for row in rows]
            ends = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
            arrays = [pa.array(column, pa.int64()) for column in scalars]
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))))
            return pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in PIECES.split(", ")])

        def write(sequences: Iterator[list[_Piece]]) -> None:
            nonlocal count, held
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    ids = piece.ids[piece.start:piece.stop]
                    rows.append((piece.key, piece.start, len(ids), zlib.crc32(ids.tobytes()), len(piece.ids),
                                 piece.sizes()[2], (part << 40) + count, offset, ids))
                    offset += len(ids)
                count, held = count + 1, held + offset

        for incoming in batches:
            keys, texts, prompts, parts = (incoming.column(i) for i in range(4))
            for i in range(incoming.num_rows):
                part = parts[i].as_py()
                lead = encode(prompts[i].as_py(), path)
                ids = np.array([*lead, *encode(texts[i].as_py(), path), END_OF_TEXT], dtype="<u4")
                write(packer.add(keys[i].as_py(), ids, len(lead)))
                if held >= 1_000_000:
                    yield batch()
                    rows, held = [], 0
        write(packer.finish())
        if rows:
            yield batch()

    return examples.select(*columns).mapInArrow(pack, PIECES).withColumnRenamed("doc_id", key)
