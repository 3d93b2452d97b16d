"""Packing examples into training sequences under several limits at once.

Sequences are bins with three capacities: tokens, segments (pieces of
examples) and loss-bearing tokens. The next piece of a sequence is the one
whose needs have the largest dot product with what the sequence has left, so
short and long, prompt-heavy and answer-heavy examples are mixed as the
remaining room asks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.llm.tokens import read_tokenizer, word_tokens
from statemint.llm.words import text_slices

END_ID = 2
# Tokens that a task gathers before it packs them.
GATHERED_TOKENS = 1 << 21
# Text whose words are looked up together.
SLICE_BYTES = 2 << 20
# A shorter rest of a sequence is padded rather than filled with a fragment.
LEAST_FILL = 16


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of an example; those from ``loss_start`` on bear loss."""

    example: int
    start: int
    length: int
    loss_start: int

    @property
    def loss(self) -> int:
        return self.start + self.length - min(max(self.start, self.loss_start), self.start + self.length)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(length=length), self._replace(start=self.start + length, length=self.length - length)


def _most_that_fits(piece: Piece, tokens: int, loss: int) -> int:
    """The longest start of the piece within the given room."""
    free = max(0, piece.loss_start - piece.start)
    return min(piece.length, tokens, free + loss)


def pack(pieces: list[Piece], limits: Limits) -> list[list[Piece]]:
    """Sequences of all pieces, each within the limits; pieces are cut where that fills a sequence.

    The last sequence is the only one that may be short for want of pieces.
    """
    kinds: dict[tuple[int, int], list[Piece]] = defaultdict(list)
    for piece in pieces:
        # What no sequence can hold whole is cut first.
        while (fits := _most_that_fits(piece, limits.tokens, limits.loss_tokens)) < piece.length:
            head, piece = piece.cut(fits)
            kinds[head.length, head.loss].append(head)
        kinds[piece.length, piece.loss].append(piece)
    names = sorted(kinds)
    stacks = [kinds[n] for n in names]
    need = np.array(names, np.float64).reshape(-1, 2)
    count = np.array([len(s) for s in stacks])
    scale = np.array([limits.tokens, limits.loss_tokens], np.float64)
    relative = need / scale
    sequences = []
    left = len(stacks) and int(count.sum())
    while left:
        room, sequence = scale.copy(), []
        while left and len(sequence) < limits.segments:
            fits = (count > 0) & (need <= room).all(axis=1)
            # A segment costs every piece the same, so its term only matters through the limit.
            score = np.where(fits, relative @ (room / scale), -1.0)
            best = int(score.argmax())
            if score[best] >= 0:
                piece = stacks[best].pop()
                count[best] -= 1
                left -= 1
            else:
                if room.min() < LEAST_FILL:
                    break
                best = len(count) - 1 - int((count[::-1] > 0).argmax())
                fill = _most_that_fits(stacks[best][-1], int(room[0]), int(room[1]))
                piece, rest = stacks[best].pop().cut(fill)
                count[best] -= 1
                kind = names.index((rest.length, rest.loss)) if (rest.length, rest.loss) in kinds else -1
                if kind < 0:
                    kind = len(names)
                    names.append((rest.length, rest.loss))
                    kinds[names[-1]] = []
                    stacks.append(kinds[names[-1]])
                    need, count = np.vstack([need, names[-1]]), np.append(count, 0)
                    relative = need / scale
                stacks[kind].append(rest)
                count[kind] += 1
            sequence.append(piece)
            room -= piece.length, piece.loss
        sequences.append(sequence)
    return sequences


def pack_documents(
    docs: DataFrame, limits: Limits = Limits(), text: str = "text", key: str = "doc_id", prompt: str | None = None,
    tokenizer: str | None = None, end_id: int = END_ID,
) -> DataFrame:
    """All examples' tokens in sequences: key, start, length, ids, doc_tokens, sequence_id, offset.

    One row per piece; ``ids`` holds its tokens as little-endian 32-bit
    integers, ``start`` counts the example's tokens before it and ``offset``
    the sequence's. An example is the prompt (if that column is named), the
    text and an end token; all but the prompt bear loss. A NULL or empty text
    is its end token alone. Repeated rows are packed once each; rows with a
    NULL key too. An empty table gives no pieces. Other columns are ignored.

    Every partition is packed by itself in its own order, without a shuffle,
    and ends with one short sequence. The input should be stored data, whose
    partitions are the same when a task runs again.
    """
    columns = [F.col(key).alias("key"), F.col(text).alias("text")]
    rows = docs.select(*columns, (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"))
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    kind = rows.schema["key"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(definition.value)
        first, made = TaskContext.get().partitionId() << 32, 0
        key_type = None
        keys, ids, waiting, gathered = [], [], [], 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal made, keys, ids, waiting, gathered
            sequences = pack(waiting, limits)
            rest = [] if last or not sequences else sequences.pop()
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    own = ids[p.example]
                    out.append((keys[p.example], p.start, p.length, own[4 * p.start : 4 * (p.start + p.length)], len(own) // 4, first + made, offset))
                    offset += p.length
                made += 1
            # Only the examples of the unfinished sequence are kept.
            kept = {e: i for i, e in enumerate(dict.fromkeys(p.example for p in rest))}
            keys, ids = [keys[e] for e in kept], [ids[e] for e in kept]
            waiting = [p._replace(example=kept[p.example]) for p in rest]
            gathered = sum(p.length for p in waiting)
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in out], t) for i, t in enumerate(types)], names
            )

        for batch in batches:
            key_type = batch.schema.field("key").type
            for part in text_slices(batch, "text", SLICE_BYTES):
                prompts = words.encode(part.column("prompt"))
                texts = words.encode(part.column("text"))
                for name, before, own in zip(part.column("key").to_pylist(), prompts, texts, strict=True):
                    whole = before + own + end
                    waiting.append(Piece(len(ids), 0, len(whole) // 4, len(before) // 4))
                    keys.append(name)
                    ids.append(whole)
                    gathered += len(whole) // 4
                if gathered >= GATHERED_TOKENS:
                    yield packed(last=False)
        if waiting:
            yield packed(last=True)

    return rows.mapInArrow(
        run, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("key", key)
