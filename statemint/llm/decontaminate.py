"""Benchmark passages in training text, found with suffix arrays.

Each slice of the training text gets a suffix array over its words: the
positions of all suffixes in lexicographic order of their first words. Every
suffix of every benchmark item is looked up there by binary search, which
gives all places where it occurs verbatim. Matches that continue each other in both
texts join to the longest ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.llm.words import text_slices, utf8, word_hashes

WINDOW_WORDS = 10
# Benchmark text in one broadcast; a larger benchmark is searched in several parts.
PART_BYTES = 4 << 20
SLICE_BYTES = 4 << 20
# Pairs of a place in a document and one in an item that are joined at once.
PLACE_PAIRS = 1 << 20


def _packed(words: np.ndarray, starts: np.ndarray, length: int, bits: int) -> list[np.ndarray]:
    """The ``length`` words from each start as sortable integers, several words in each."""
    per = 63 // bits
    columns = []
    for first in range(0, length, per):
        packed = np.zeros(len(starts), np.int64)
        for k in range(first, min(first + per, length)):
            packed = (packed << bits) | words[starts + k]
        columns.append(packed)
    return columns


def _search(column: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each value in its own range [low, high) of the sorted column."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = column[np.minimum(middle, len(column) - 1)]
        right = open_ & ((at <= value) if after else (at < value))
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


@dataclass
class BenchmarkSuffixes:
    """The benchmark's distinct windows as word numbers, and the items and places each comes from."""

    items: list[str]
    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    item_starts: np.ndarray
    item_of: np.ndarray
    place_of: np.ndarray
    # The windows as sortable integers, and the last ones that shorter windows can begin.
    lowest: list[np.ndarray]
    highest: list[np.ndarray]

    @classmethod
    def build(cls, items: list[str], texts: list[str | None]) -> BenchmarkSuffixes:
        words, bounds = word_hashes(*utf8(pa.array(texts, pa.string())))
        vocabulary = np.unique(words)
        # Word 0 stands for every word that no benchmark item has.
        numbers = np.append(np.searchsorted(vocabulary, words) + 1, np.zeros(WINDOW_WORDS, np.int64))
        rows, owners = [np.zeros((0, WINDOW_WORDS), np.int64)], [np.zeros(0, np.int64)]
        places = [np.zeros(0, np.int64)]
        for i, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if end > start:
                length = min(WINDOW_WORDS, end - start)
                at = np.arange(start, end - length + 1)[:, None] + np.arange(WINDOW_WORDS)[None, :]
                rows.append(np.where(np.arange(WINDOW_WORDS) < length, numbers[at], 0))
                owners.append(np.full(end - start - length + 1, i))
                places.append(np.arange(end - start - length + 1))
        windows, window = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        owner = np.concatenate(owners)
        order = np.argsort(window.reshape(-1), kind="stable")
        starts = np.searchsorted(window.reshape(-1)[order], np.arange(len(windows) + 1))
        lengths, bits = (windows > 0).sum(axis=1), max(1, len(vocabulary).bit_length())
        last = np.where(np.arange(WINDOW_WORDS) < lengths[:, None], windows, (1 << bits) - 1)
        at = np.arange(len(windows)) * WINDOW_WORDS
        ends = [_packed(w.reshape(-1), at, WINDOW_WORDS, bits) for w in (windows, last)]
        return cls(items, vocabulary, windows, lengths, starts, owner[order], np.concatenate(places)[order], *ends)

    def occurrences(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions and window numbers of all places where a window occurs within one text."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.windows) or not len(words):
            return none
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        numbers = np.where(self.vocabulary[at] == words, at + 1, 0)
        # A 0 after each text keeps suffixes from running into the next one.
        place = np.arange(len(words)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        spaced = np.zeros(len(words) + len(bounds) - 1 + WINDOW_WORDS, np.int64)
        spaced[place] = numbers
        # A suffix counts only if at least as many benchmark words follow as the shortest window has.
        gaps = np.flatnonzero(spaced == 0)
        run = gaps[np.searchsorted(gaps, place)] - place
        kept = np.flatnonzero(run >= self.lengths.min())
        if not len(kept):
            return none
        bits = max(1, len(self.vocabulary).bit_length())
        columns = _packed(spaced, place[kept], WINDOW_WORDS, bits)
        suffixes = np.lexsort(columns[::-1])
        columns = [c[suffixes] for c in columns]

        low, high = np.zeros(len(self.windows), np.int64), np.full(len(self.windows), len(suffixes))
        ends = zip(columns, self.lowest, self.highest, strict=True)
        for column, least, most in ends:
            low, high = _search(column, low, high, least, False), _search(column, low, high, most, True)
        many = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(self.windows)), many)
        found = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many) + low[window]
        return kept[suffixes[found]], window

    def passages(self, at: np.ndarray, window: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The longest matches with each item, as rows of text, item, start, end and place in the item.

        ``at`` is sorted. A match within a longer one with the same item is left out; of
        several places in the item, the first counts.
        """
        text, many = np.searchsorted(bounds, at, "right") - 1, np.diff(self.item_starts)[window]
        runs, done = np.zeros((0, 5), np.int64), np.cumsum(many)
        cuts = np.unique(np.append(np.searchsorted(done, np.arange(0, many.sum(), PLACE_PAIRS)), len(at)))
        for first, last in zip(np.append(0, cuts), cuts, strict=False):
            n = many[first:last]
            hit = np.repeat(np.arange(first, last), n)
            found = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + self.item_starts[window[hit]]
            start, item = at[hit], self.item_of[found]
            pairs = [text[hit], item, start - self.place_of[found], start, start + self.lengths[window[hit]]]
            runs = _continued(np.concatenate([runs, np.column_stack(pairs)]))
        runs[:, 2] = runs[:, 3] - runs[:, 2]
        runs = runs[np.lexsort((runs[:, 2], -runs[:, 4], runs[:, 3], runs[:, 1], runs[:, 0]))]
        group = np.cumsum(np.append(0, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)))[: len(runs)]
        reach = group * (bounds[-1] + 1) + runs[:, 4]
        longest = reach > np.append(-1, np.maximum.accumulate(reach)[:-1])[: len(runs)]
        return runs[longest][:, [0, 1, 3, 4, 2]]


def _continued(runs: np.ndarray) -> np.ndarray:
    """Rows of text, item, distance between the places, start and end, with those that continue each other made one."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort(runs.T[3::-1])]
    first = np.flatnonzero(np.append(True, (np.diff(runs[:, :3], axis=0) != 0).any(axis=1) | (runs[1:, 3] > runs[:-1, 4])))
    return np.column_stack([runs[first, :4], np.maximum.reduceat(runs[:, 4], first)])


SPANS = "array<struct<start:long,end:long>>"
PASSAGES = "array<struct<item:string,start:long,end:long,place:long>>"


def _joined(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Spans with touching and overlapping ones made one, by start."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    last = np.append(first[1:], len(starts)) - 1
    return [{"start": int(s), "end": int(e)} for s, e in zip(starts[first], ends[last], strict=True)]


def _match_part(rows: DataFrame, part: BenchmarkSuffixes) -> DataFrame:
    """Add one part's matches and items to those that the rows already have."""
    shared = rows.sparkSession.sparkContext.broadcast(part)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    passage = pa.list_(pa.struct([("item", pa.string()), *((name, pa.int64()) for name in ("start", "end", "place"))]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = shared.value
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words, bounds = word_hashes(*utf8(part.column("text")))
                at, window = benchmark.occurrences(words, bounds)
                order = np.argsort(at, kind="stable")
                at, window = at[order], window[order]
                cut = np.searchsorted(at, bounds)
                matches, items = part.column("matches").to_pylist(), part.column("items").to_pylist()
                for i in np.flatnonzero(np.diff(cut)):
                    own = slice(cut[i], cut[i + 1])
                    starts = at[own] - bounds[i]
                    ends = starts + benchmark.lengths[window[own]]
                    matches[i] = _joined(
                        np.append(starts, [m["start"] for m in matches[i]]).astype(np.int64),
                        np.append(ends, [m["end"] for m in matches[i]]).astype(np.int64),
                    )
                    owners = [benchmark.item_of[slice(*benchmark.item_starts[w : w + 2])] for w in np.unique(window[own])]
                    items[i] = sorted({*items[i], *(benchmark.items[o] for o in np.unique(np.concatenate(owners)))})
                passages = part.column("passages").to_pylist()
                for i, item, start, end, place in benchmark.passages(at, window, bounds).tolist():
                    start, end = start - int(bounds[i]), end - int(bounds[i])
                    passages[i].append({"item": benchmark.items[item], "start": start, "end": end, "place": place})
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("text"), pa.array(np.diff(bounds)), pa.array(matches, span),
                     pa.array(items, pa.list_(pa.string())), pa.array(passages, passage)],
                    ["key", "text", "n_words", "matches", "items", "passages"],
                )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(match, f"key {kind}, text string, n_words long, matches {SPANS}, items array<string>, passages {PASSAGES}")


def _parts(benchmark: DataFrame, text: str, item: str) -> Iterator[BenchmarkSuffixes]:
    """The benchmark in parts small enough to broadcast."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("item is not null")
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) or 1
    for number in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == number).toPandas()
        yield BenchmarkSuffixes.build(own["item"].tolist(), own["text"].tolist())


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
    item_text: str = "text", item: str = "item_id",
) -> DataFrame:
    """Where documents repeat benchmark items: key, ``n_words``, ``matches``, ``items`` and ``passages``.

    An item's windows are its runs of ten words; an item of fewer words, but
    not none, is one window. ``matches`` holds the runs of words that windows
    cover, as word positions with exclusive ends; ``items`` the items
    with a window in the document, each once, sorted as strings. ``passages`` holds the
    longest verbatim matches with each item: the item, where the match starts and ends in the
    document and its first word's ``place`` in the item.
    Case does not count. One row per input row, repeated rows included. NULL
    and wordless texts match nothing, on either side; items without an id are
    left out, items that share an id count as one. Other columns are ignored.
    """
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).select(
        "key", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("matches"),
        F.array().cast("array<string>").alias("items"), F.array().cast(PASSAGES).alias("passages"),
    )
    for part in _parts(benchmark, item_text, item):
        found = _match_part(found, part)
    return found.select(F.col("key").alias(key), "n_words", "matches", "items", "passages")


def remove_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", item: str = "item_id"
) -> DataFrame:
    """The documents in which no window of a benchmark item occurs, all columns unchanged."""
    at = docs.columns.index(text)
    for part in _parts(benchmark, item_text, item):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in text_slices(batch, at, SLICE_BYTES):
                    words, bounds = word_hashes(*utf8(rows.column(at)))
                    found, _ = shared.value.occurrences(words, bounds)
                    clean = np.ones(len(rows), bool)
                    clean[np.searchsorted(bounds, found, "right") - 1] = False
                    yield rows.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
