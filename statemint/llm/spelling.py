"""Spelling variants: words that differ by one letter, led back to their usual form.

Every word's possible misspellings are generated and looked up in Bloom
filters of the vocabulary, one for each word length, whose blocks are single
64-bit integers. Only the edits that a filter knows are exchanged, to meet the
vocabulary itself; that join removes what the filters took for words by chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.config import checkpoint_dir
from statemint.llm.words import mix, text_slices

LEAST_CHARS = 7
LEAST_COUNT = 2
# A form is at least so many times as frequent as its variants.
FORM_RATIO = 10

# Filter blocks of 64 bits that one broadcast may hold (32 MB); a larger vocabulary is probed in several passes.
BROADCAST_BLOCKS = 1 << 22
_WORDS_PER_BLOCK = 3
_FEWEST_BLOCKS = 64
# Distinct words that a task counts before it passes the counts on.
_COUNTED_WORDS = 500_000
# Letters edited at once.
_EDITED_LETTERS = 1 << 15
_CUT_CHARS = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _runs(text: str, least: int) -> Iterator[list[str]]:
    """The text's runs of Latin letters of some length, in lists of bounded size; only A to Z lose their case."""
    wanted, gap = re.compile(rf"[a-zÀ-ÿ]{{{least},}}"), re.compile(r"[^A-Za-zÀ-ÿ]")
    start = 0
    while start < len(text):
        cut = gap.search(text, start + _CUT_CHARS)
        end = cut.start() if cut else len(text)
        yield wanted.findall(text[start:end].encode("utf-8", "replace").lower().decode())
        start = end


def count_words(
    docs: DataFrame, text: str = "text", least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT
) -> DataFrame:
    """The words of all texts and how often each occurs: word, n.

    A word is an unbroken run of letters A to Z, a to z and U+00C0 to U+00FF
    with at least ``least_chars`` of them; A to Z count in lower case. Words
    that occur less than ``least_count`` times are left out. NULL and empty
    texts have no words. Repeated rows count each time. Other columns are
    ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
            )
            counts.clear()
            return out

        for batch in batches:
            for part in text_slices(batch, "text"):
                for value in part.column("text").to_pylist():
                    for runs in _runs(value or "", least_chars):
                        counts.update(runs)
                        if len(counts) > _COUNTED_WORDS:
                            yield counted()
        yield counted()

    partial = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(length, _BASE, np.uint64))))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of one length each, and their letters as a matrix."""
    texts = np.array([w.encode("latin-1") for w in words.to_pylist()], object)
    lengths = np.array([len(w) for w in texts], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, np.frombuffer(b"".join(texts[rows]), np.uint8).reshape(len(rows), length)


class Filters:
    """Where the filter of each word length begins, among the blocks of all of them."""

    def __init__(self, words_by_length: dict[int, int]):
        self.sizes = {n: max(_FEWEST_BLOCKS, -(-words // _WORDS_PER_BLOCK)) for n, words in words_by_length.items()}
        starts = np.cumsum([0, *self.sizes.values()])
        self.starts = dict(zip(self.sizes, starts.tolist(), strict=False))
        self.blocks = int(starts[-1])

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word hash and the four bits (or fewer) that the word sets there."""
        h = mix(hashes)
        block = ((h >> np.uint64(32)) * np.uint64(self.sizes[length])) >> np.uint64(32)
        bits = np.zeros(h.shape, np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
        return block.astype(np.int64) + self.starts[length], bits


def _filled(words: DataFrame, filters: Filters) -> DataFrame:
    """The blocks of all filters that hold a word: block, bits."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column("word")):
                length = letters.shape[1]
                block, bits = filters.place((letters * _powers(length)[:length]).sum(axis=1, dtype=np.uint64), length)
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    return words.select("word").mapInArrow(fill, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))


def _edits(letters: np.ndarray, alphabet: np.ndarray, known) -> Iterator[tuple[int, bytes]]:
    """Edits of words of one length that the filters know: the word's row and the edited word.

    A letter is deleted or replaced by a later one of the alphabet. The other
    edits are these seen from the other word. Deleting either of two equal
    neighbours is the same edit and made once.
    """
    count, length = letters.shape
    powers = _powers(length)
    terms = letters * powers[:length]
    before = np.cumsum(terms, axis=1, dtype=np.uint64)
    total, flat = before[:, -1], letters.reshape(-1)
    for first in range(0, count * length, _EDITED_LETTERS):
        place = np.arange(first, min(first + _EDITED_LETTERS, count * length))
        row, at = place // length, place % length
        letter = flat[place]
        if length > 1:
            last = (at == length - 1) | (flat[np.minimum(place + 1, len(flat) - 1)] != letter)
            through = before.reshape(-1)[place]
            shorter = through - terms.reshape(-1)[place] + (total[row] - through) * _BASE_INVERSE
            for i in np.flatnonzero(known(shorter, length - 1) & last):
                word = letters[row[i]].tobytes()
                yield row[i], word[: at[i]] + word[at[i] + 1 :]
        change = alphabet[None, :].astype(np.uint64) - letter[:, None].astype(np.uint64)
        replaced = total[row][:, None] + change * powers[at][:, None]
        later = np.nonzero(alphabet[None, :] > letter[:, None])
        found = known(replaced[later], length)
        for i, new in zip(later[0][found], later[1][found], strict=True):
            word = letters[row[i]].tobytes()
            yield row[i], word[: at[i]] + alphabet[new : new + 1].tobytes() + word[at[i] + 1 :]


def _known_edits(words: DataFrame, filters: Filters, alphabet: np.ndarray) -> Iterator[DataFrame]:
    """Words, their counts and the edits that the filters know, for one part of the filters after another."""
    filled = _filled(words, filters)
    for low in range(0, filters.blocks, BROADCAST_BLOCKS):
        high = min(low + BROADCAST_BLOCKS, filters.blocks)
        own = filled.where(F.col("block").between(low, high - 1)).toArrow()
        part = np.zeros(high - low, np.uint64)
        part[own.column("block").to_numpy() - low] = own.column("bits").to_numpy().view(np.uint64)
        shared = words.sparkSession.sparkContext.broadcast(part)

        def probe(batches: Iterator[pa.RecordBatch], shared=shared, low=low, high=high) -> Iterator[pa.RecordBatch]:
            def known(hashes: np.ndarray, length: int) -> np.ndarray:
                if length not in filters.sizes:
                    return np.zeros(hashes.shape, bool)
                block, bits = filters.place(hashes, length)
                inside = (block >= low) & (block < high)
                return inside & (shared.value[np.where(inside, block - low, 0)] & bits == bits)

            for batch in batches:
                for rows, letters in _by_length(batch.column("word")):
                    found = list(_edits(letters, alphabet, known))
                    taken = batch.take(pa.array(rows[[row for row, _ in found]] if found else [], pa.int64()))
                    edits = pa.array([edit.decode("latin-1") for _, edit in found], pa.string())
                    yield pa.RecordBatch.from_arrays([*taken.columns, edits], ["word", "n", "edit"])

        yield words.mapInArrow(probe, "word string, n long, edit string")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, both ways: word, near, near_n.

    ``words`` has distinct words of Latin letters (U+00FF at most) and their counts n.
    """
    by_length = {r[0]: r[1] for r in words.groupBy(F.char_length("word")).count().collect()}
    # Latin letters only, so there are at most a few dozen.
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r[0]) for r in letters if r[0]), np.uint8)
    pairs = None
    for known in _known_edits(words, Filters(by_length), alphabet):
        pairs = known if pairs is None else pairs.unionByName(known)
    if pairs is None:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).where("false")
    met = pairs.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    ways = F.array(
        F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
        F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return met.select(F.inline(ways))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: word, root. Each join doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while reached.where("moved").limit(1).count():
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
    return reached.select("word", "root")


def group_spellings(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Each word's usual form: word, form, root, n, n_near, form_n.

    ``words`` has distinct words and their counts n, as :func:`count_words`
    gives them. Words are near if they differ by one inserted, deleted or
    replaced letter; ``n_near`` counts a word's near words. Its form is the
    most frequent of them (ties: the first in code-point order), if that is at
    least ``ratio`` times as frequent as the word, else NULL. ``root`` is
    where the forms lead in the end: the word itself if it has none. An empty
    table gives an empty one. Words must be of Latin letters (U+00FF at most).
    """
    checkpoint_dir(words.sparkSession)
    words = words.select("word", F.col("n").cast("long").alias("n")).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    )
    usual = -F.col("best.col1") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n"),
    ).checkpoint()
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
