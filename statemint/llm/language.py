"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit one binary classifier
over hashed character n-grams tells the languages with a 1 from those with a
0. A text goes to the language whose codeword loses least against the
classifiers' margins, each weighted by how well its bit separates the
languages; a near tie is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.llm.samples import sample_per_label
from statemint.llm.words import SLICE_BYTES, text_slices, utf8

UNDETERMINED = "und"
BUCKETS = 1 << 16
GRAM_SIZES = (1, 3)
TRAIN_PER_LANGUAGE = 4000
# Below this share of the decoding weight the best language is a near tie with the next.
AMBIGUOUS_BELOW = 0.6

_SPACE = 32


def _letter_bytes() -> np.ndarray:
    """Each byte in lower case; ASCII characters that are not letters become a space."""
    table = np.full(256, _SPACE, np.uint32)
    table[0x80:] = np.arange(0x80, 256)
    for low in range(ord("a"), ord("z") + 1):
        table[low] = table[low - 32] = low
    return table


_LETTERS = _letter_bytes()


_IS_LETTER = (_LETTERS != _SPACE) & (np.arange(256) < 0x80)


def gram_buckets(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Positions where n-grams of one size start and their buckets, for one slice of the data after another.

    Runs of spaces count once.
    """
    for start in range(0, len(data), SLICE_BYTES):
        # The last n-grams of a slice reach into the next one.
        letters = _LETTERS[data[start : start + SLICE_BYTES + max(GRAM_SIZES) - 1]]
        for size in GRAM_SIZES:
            count = min(len(letters) - size + 1, SLICE_BYTES)
            if count < 1:
                continue
            h = np.full(count, size, np.uint32)
            for k in range(size):
                h = (h ^ letters[k : k + count]) * np.uint32(0x01000193)
            filled = letters[:count] != _SPACE
            if size > 1:
                filled |= letters[1 : 1 + count] != _SPACE
            at = np.flatnonzero(filled)
            yield size, at + start, ((h[at] ^ (h[at] >> np.uint32(15))) & np.uint32(BUCKETS - 1)).astype(np.int64)


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """One row of -1 and 1 per language: every split for up to 5 languages, else random splits far apart."""
    if n < 2:
        return np.ones((n, 1), np.int8)
    if n <= 5:
        splits = np.arange(1, 1 << (n - 1))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1, -1).astype(np.int8)
    rng, bits = np.random.default_rng(seed), int(12 * np.ceil(np.log2(n)))
    best, distance = None, -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.int8), (n, bits))
        code[:, np.abs(code.sum(axis=0)) == n] = rng.permutation(np.resize(np.array([-1, 1], np.int8), n))[:, None]
        apart = (bits - code.astype(np.int32) @ code.T.astype(np.int32)) // 2
        nearest = apart[~np.eye(n, dtype=bool)].min()
        if nearest > distance:
            best, distance = code, nearest
    return best


@dataclass
class LanguageCodes:
    """The learned languages, their codewords and one linear n-gram classifier per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language index of each row of bit margins and its share of the decoding weight."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None, :, :]) @ self.trust
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        return best, share[np.arange(len(best)), best]


def train_language_codes(
    labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
    per_language: int = TRAIN_PER_LANGUAGE,
) -> LanguageCodes:
    """Learn from about ``per_language`` rows of each language, whole texts each.

    Rows with a NULL language teach nothing. The n-gram counts are summed on
    the cluster; the driver gets one number per language and bucket.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    rows = sample_per_label(rows.where("language is not null"), "language", "key", per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                seen = part.column("language").dictionary_encode()
                data, offsets = utf8(part.column("text"))
                number = seen.indices.to_numpy(zero_copy_only=False)
                sums = np.zeros(len(seen.dictionary) * BUCKETS, np.int64)
                for size, at, bucket in gram_buckets(data):
                    owner = np.searchsorted(offsets, at, "right") - 1
                    whole = at + size <= offsets[owner + 1]
                    sums += np.bincount(number[owner[whole]] * BUCKETS + bucket[whole], minlength=len(sums))
                for i, value in enumerate(seen.dictionary.to_pylist()):
                    totals[value] = totals.get(value, 0) + sums[i * BUCKETS : (i + 1) * BUCKETS]
        for value, sums in totals.items():
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([value] * len(at), pa.string()), pa.array(at), pa.array(sums[at])], ["language", "bucket", "n"]
            )

    counts = (
        rows.select("text", "language").mapInArrow(count, "language string, bucket long, n long")
        .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["language"].unique())
    profile = np.full((len(languages), BUCKETS), 0.5)
    for i, value in enumerate(languages):
        own = counts[counts["language"] == value]
        profile[i, own["bucket"]] += own["n"]
    profile /= profile.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
    trust = np.ones(code.shape[1])
    if len(languages) > 1:
        for bit in range(code.shape[1]):
            ones = code[:, bit] > 0
            weights[:, bit] = np.log(profile[ones].mean(axis=0)) - np.log(profile[~ones].mean(axis=0))
            # How far the least separated language lies on its side, per n-gram.
            trust[bit] = max(1e-3, (profile @ weights[:, bit] * code[:, bit]).min())
        trust /= trust.mean()
    return LanguageCodes(languages, code, weights, trust)


def _predict(model: LanguageCodes, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and ambiguity of each text."""
    data, offsets = utf8(texts)
    margins = np.zeros((len(texts), model.weights.shape[1]))
    for size, at, bucket in gram_buckets(data):
        first, last = np.searchsorted(at, offsets[:-1]), np.searchsorted(at, offsets[1:] - (size - 1))
        some = np.flatnonzero(last > first)
        if len(some):
            # Every second sum belongs to the n-grams across the border of two texts, so to none.
            cuts = np.column_stack([first[some], last[some]]).reshape(-1)
            weights = np.take(model.weights, np.append(bucket, 0), axis=0, mode="clip")
            margins[some] += np.add.reduceat(weights, cuts, axis=0)[::2]
    best, share = model.decode(margins / len(GRAM_SIZES))
    known = np.zeros(len(texts), bool)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        known[filled] = np.logical_or.reduceat(_IS_LETTER[data], offsets[filled])
    for i in np.flatnonzero(~known & (np.diff(offsets) > 0)):
        known[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    score = np.where(known, share, 0.0)
    return [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], score, known & (score < AMBIGUOUS_BELOW)


def _predictor(docs: DataFrame, model: LanguageCodes):
    """A function for tasks that yields slices of batches with the predictions of their texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predictions(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple]:
        model = shared.value
        for batch in batches:
            for part in text_slices(batch, text, 1 << 18):
                if model.languages:
                    yield part, *_predict(model, part.column(text))
                else:
                    yield part, [UNDETERMINED] * len(part), np.zeros(len(part)), np.zeros(len(part), bool)

    return predictions


def identify_languages(docs: DataFrame, model: LanguageCodes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The language of every whole text: key, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    One row per input row, repeated rows included. A text that is NULL or has
    no letter is ``und`` with score 0 and not ambiguous, as is every text if
    the model has seen no language. Equal texts get equal results; a tie goes
    to the language first in alphabetical order and is flagged. Other columns
    of ``docs`` are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    predictions = _predictor(docs, model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, names, score, ambiguous in predictions(batches, 1):
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous)],
                ["key", "lang_pred", "score", "ambiguous"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double, ambiguous boolean")
    return out.withColumnRenamed("key", key)


def keep_identified(docs: DataFrame, model: LanguageCodes, text: str = "text") -> DataFrame:
    """The rows whose text has a language, all columns unchanged; ``und`` and ambiguous texts go.

    A model that has seen no language cannot tell, so all rows stay.
    """
    if not model.languages:
        return docs
    predictions, at = _predictor(docs, model), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, names, _, ambiguous in predictions(batches, at):
            yield part.filter(pa.array(~ambiguous & (np.array(names, object) != UNDETERMINED)))

    return docs.mapInArrow(keep, docs.schema)
