"""Text quality by compression with two dictionaries.

One zstandard dictionary is built from good labelled text and one from bad.
Every text is compressed with both, block by block; the normalised difference
of the two sizes, together with how far the text compresses at all, becomes a
calibrated probability that a reader would label the text good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.llm.samples import sample_per_label
from statemint.llm.words import text_slices, utf8

TRAIN_PER_LABEL = 4000
BLOCK_BYTES = 2048
DICTIONARY_BYTES = 110 * 1024
LEVEL = 3
# From this score on a text is taken as good.
GOOD_FROM = 0.3


def _blocks(data: bytes) -> list[bytes]:
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary; the blocks themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


class DictionarySizes:
    """Compressed sizes of texts under the good, the bad and no dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self._compressors = []
        for content in (good, bad):
            primed = zstandard.ZstdCompressionDict(content) if content else None
            self._compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=primed, write_content_size=False))

    def measure(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: normalised size difference, compression ratio, log length."""
        raw = data.tobytes()
        out = np.zeros((len(offsets) - 1, 3))
        good, bad = self._compressors
        for i in range(len(out)):
            text = raw[offsets[i] : offsets[i + 1]]
            if text:
                blocks = _blocks(text)
                a = sum(len(good.compress(b)) for b in blocks)
                b = sum(len(bad.compress(b)) for b in blocks)
                out[i] = (b - a) / (a + b), np.log((a + b) / (2 * len(text))), np.log(len(text))
        return out


def _terms(x: np.ndarray) -> np.ndarray:
    """All products of up to two measures, which lets the calibration bend."""
    x = np.column_stack([np.ones(len(x)), 10 * x[:, 0], x[:, 1], x[:, 2] / 10])
    return np.column_stack([x[:, i] * x[:, j] for i in range(4) for j in range(i, 4)])


def _fit_logistic(terms: np.ndarray, good: np.ndarray, share_good: float, ridge: float = 1e-2) -> np.ndarray:
    """Newton steps for a logistic regression whose classes weigh as they occur, not as sampled."""
    sampled = good.mean()
    weight = np.where(good, share_good / max(sampled, 1e-9), (1 - share_good) / max(1 - sampled, 1e-9))
    side = np.where(good, 1.0, -1.0)

    def loss(w: np.ndarray) -> float:
        return float(weight @ np.logaddexp(0, -side * (terms @ w)) + ridge * (w @ w) / 2)

    w = np.zeros(terms.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(terms @ w, -30, 30)))
        slope = terms.T @ (weight * (good - p)) - ridge * w
        curve = (terms * (weight * p * (1 - p))[:, None]).T @ terms + ridge * np.eye(len(w))
        step, now = np.linalg.solve(curve, slope), loss(w)
        while loss(w + step) > now and np.abs(step).max() > 1e-9:
            step = step / 2  # a full step can overshoot where the classes hardly overlap
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class QualityModel:
    """The two dictionaries and the calibration from compressed sizes to a score."""

    good: bytes
    bad: bytes
    calibration: np.ndarray

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_terms(measures) @ self.calibration, -30, 30)))


def train_quality(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
    per_label: int = TRAIN_PER_LABEL,
) -> QualityModel:
    """Learn from about ``per_label`` labelled documents of each kind (1 good, 0 bad).

    Half of them give the dictionaries (two blocks each), the other half the
    calibration. Documents without a label or with a NULL one teach nothing;
    with no label at all every score is one half.
    """
    marks = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    n = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    # A bounded sample, so its broadcast does not grow with the labels.
    chosen = F.broadcast(sample_per_label(marks, "label", "key", per_label).dropDuplicates(["key"]))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
    rows = rows.withColumn("half", F.pmod(F.xxhash64(F.col("key").cast("string"), F.lit("half")), F.lit(2)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = utf8(part.column("text"))
                raw, labels_, blocks = data.tobytes(), [], []
                for i, value in enumerate(part.column("label").to_pylist()):
                    own = _blocks(raw[offsets[i] : offsets[i + 1]])
                    for block in own[len(own) // 3 :: max(1, len(own) // 2)][:2]:
                        labels_.append(value)
                        blocks.append(block)
                yield pa.RecordBatch.from_arrays([pa.array(labels_, pa.int32()), pa.array(blocks, pa.binary())], ["label", "block"])

    picked = rows.where("half = 0").select("text", "label").mapInArrow(pick, "label int, block binary").toPandas()
    blocks = {v: sorted(bytes(b) for b in picked.loc[picked["label"] == v, "block"]) for v in (0, 1)}
    model = QualityModel(_dictionary(blocks[1]), _dictionary(blocks[0]), np.zeros(10))
    measured = _measure(rows.where("half = 1").select(F.col("label").cast("long").alias("key"), "text"), model).toPandas()
    if measured["key"].nunique() == 2:
        x = measured[["difference", "ratio", "length"]].to_numpy()
        model.calibration = _fit_logistic(_terms(x), measured["key"].to_numpy() == 1, n[1] / (n[0] + n[1]))
    return model


def _measure(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``key`` with the three compression measures and the score of each text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sizes = DictionarySizes(model.good, model.bad)
        for batch in batches:
            for part in text_slices(batch, "text"):
                x = sizes.measure(*utf8(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *(pa.array(c) for c in x.T), pa.array(model.score(x))],
                    ["key", "difference", "ratio", "length", "score"],
                )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(measure, f"key {kind}, difference double, ratio double, length double, score double")


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The quality of every whole text: key, ``score`` (0 to 1) and ``predicted`` (1 good, 0 bad).

    One row per input row, repeated rows included; equal texts get equal
    scores. A NULL text scores as an empty one, which has no evidence on
    either side and gets the calibrated base value. Other columns of ``docs``
    are ignored.
    """
    scored = _measure(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), model)
    return scored.select(
        F.col("key").alias(key), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
