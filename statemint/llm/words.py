"""Word and shingle hashes of whole Arrow text columns, without a Python loop over words.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII
letters count in lower case. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled at once; bounds the memory of a task, whatever the length of a text.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
_IS_WORD = (
    (_BYTES >= 0x80)
    | ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
    | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
    | ((_BYTES >= ord("A")) & (_BYTES <= ord("Z")))
)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(
            np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, base, np.uint64))))
            for base in (_BASE, _BASE_INVERSE)
        )
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins and ends (NULL: empty)."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str | int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, one row at least."""
    _, offsets = utf8(batch.column(column))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _next_gap(data: np.ndarray, at: int) -> int:
    """The first position from ``at`` on that does not lie inside a word."""
    step = 4096
    while at < len(data):
        gaps = np.flatnonzero(~_IS_WORD[data[at : at + step]])
        if len(gaps):
            return at + int(gaps[0])
        at, step = at + step, step * 2
    return len(data)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more at the end)."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begin = 0
    while begin < len(data):
        end = len(data)
        if end - begin > SLICE_BYTES:
            end = _next_gap(data, begin + SLICE_BYTES)
        part = data[begin:end]
        inside = _IS_WORD[part]
        edge = np.zeros(len(part) + 1, bool)
        texts = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end, "right")] - begin
        edge[texts] = True
        edge[0] = edge[-1] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        power, inverse = _power_tables(len(part) + 1)
        total = np.concatenate(([np.uint64(0)], np.cumsum(_LOWER[part] * power[: len(part)])))
        hashes.append(mix((total[ends] - total[starts]) * inverse[starts]))
        places.append(starts + begin)
        begin = end
    places = np.concatenate(places)
    return np.concatenate(hashes), np.searchsorted(places, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and the text each belongs to.

    A text with fewer words, but not none, is one shingle of all its words.
    """
    counts = np.diff(bounds)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), per_text)
    within = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = bounds[:-1][text] + within
    length = np.minimum(counts, size)[text]
    h = np.zeros(len(text), np.uint64)
    for k in range(size):
        has = length > k
        word = words[np.where(has, first + k, 0)] if len(words) else np.zeros(len(text), np.uint64)
        h = np.where(has, (h ^ word) * np.uint64(_BASE) + np.uint64(k + 1), h)
    return mix(h), text


def counted(shingles: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, their texts and how often each occurs."""
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return shingles[at], text[at], np.diff(np.append(at, len(text)))
