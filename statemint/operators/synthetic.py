"""A reproducible synthetic ledger for load and performance tests.

Each value is drawn from a hash of ``(seed, SEQ_NUMB, field)``, so a row
depends only on its sequence number and the parameters: the same
parameters give the same rows however Spark splits the work, and a
different seed gives different rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.operators.numbering import number_rows
from statemint.sources.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA

SPAN_DAYS = 30


def _draw(seed: int, field: int, modulus: int) -> Column:
    """A uniform integer in ``[0, modulus)`` for this row and field."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(modulus))


def generate_transactions(
    spark: SparkSession,
    n: int,
    accounts: DataFrame,
    as_of: _dt.date,
    seed: int,
) -> DataFrame:
    """``n`` ledger rows over the 30 days ending on ``as_of``, spread over ``accounts.ACCTNO``.

    Times are real ``HHmmss`` times, amounts 1,000.00 to 100,000.00 split
    into ``DEBIT``/``KREDIT`` by a ``Db``/``Cr`` sign, and the six legacy
    text columns are NULL.
    """
    indexed = number_rows(accounts.select("ACCTNO").distinct(), [], ["ACCTNO"], name="_idx")
    m = indexed.count()
    if m == 0:
        raise ValueError("synthetic ledger needs at least one account")
    first_day = as_of - _dt.timedelta(days=SPAN_DAYS - 1)
    rows = spark.range(1, n + 1)
    day = F.date_add(F.lit(first_day), _draw(seed, 1, SPAN_DAYS).cast("int"))
    second = _draw(seed, 2, 86_400)
    cents = F.lit(100_000) + _draw(seed, 3, 9_900_001)
    amount = (cents / F.lit(100)).cast("decimal(32,2)")
    sign = F.when(_draw(seed, 4, 2) == 0, F.lit("Db")).otherwise(F.lit("Cr"))
    drawn = rows.select(
        F.col("id").alias("SEQ_NUMB"),
        (_draw(seed, 0, m) + 1).alias("_idx"),
        (F.year(day) * 1000 + F.dayofyear(day)).cast("int").alias("TRDATE"),
        (F.floor(second / 3600) * 10000 + (F.floor(second / 60) % 60) * 100 + second % 60).cast("int").alias("TRTIME"),
        (_draw(seed, 5, 10) + 1).cast("int").alias("TRBR"),
        (_draw(seed, 6, 9) + 1).cast("int").alias("TRANCD"),
        amount.alias("AMT"),
        (_draw(seed, 7, 9000) + 1000).cast("string").alias("AUXTRC"),
        F.substring(F.sha2(F.concat_ws(":", F.lit(seed), F.col("id")), 256), 1, 16).alias("TRREMK"),
        (_draw(seed, 8, 9_000_000) + 1_000_000).cast("string").alias("TRUSER"),
        (_draw(seed, 9, 900_000_000) + 100_000_000).cast("decimal(9,0)").alias("SEQ"),
        (_draw(seed, 10, 90_000_000) + 10_000_000).cast("decimal(8,0)").alias("SERIAL"),
        sign.alias("GLSIGN"),
    )
    declared = {f.name: f.dataType for f in LEDGER_SCHEMA.fields}
    joined = drawn.join(indexed, "_idx").withColumnRenamed("ACCTNO", "TRACCT")
    filled = joined.select(
        *[
            F.col(c) if c in joined.columns else F.lit(None).cast(declared[c]).alias(c)
            for c in LEDGER_COLUMNS
            if c not in ("TREFFD", "DEBIT", "KREDIT")
        ],
        F.col("TRDATE").alias("TREFFD"),
        F.when(F.col("GLSIGN") == "Db", F.col("AMT")).otherwise(F.lit(0)).cast("decimal(32,2)").alias("DEBIT"),
        F.when(F.col("GLSIGN") == "Cr", F.col("AMT")).otherwise(F.lit(0)).cast("decimal(32,2)").alias("KREDIT"),
    )
    return filled.select(*[F.col(c).cast(declared[c]).alias(c) for c in LEDGER_COLUMNS])
