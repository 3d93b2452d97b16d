"""Bounded samples of labelled rows, and the split that keeps some rows for testing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_PARTS = 5


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the rows that training never sees; a NULL key is not held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % HELD_OUT_PARTS == 0, F.lit(False))


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, where there are fewer), chosen by a hash of the key.

    Reads the labels once to count them. The choice is the same on every run.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect() if r[label] is not None}
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1_000_000))
    wanted = [
        (F.col(label) == F.lit(value)) & (draw < F.lit(min(1_000_000, round(1_000_000 * per_label / n))))
        for value, n in counts.items()
    ]
    return rows.where(reduce(lambda a, b: a | b, wanted, F.lit(False)))
