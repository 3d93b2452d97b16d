"""Each account's daily line counts, totals and balances, kept current from arriving corrections.

The ledger is counted once, at the start. After that a batch of corrections
changes the stored figures by what it adds or replaces: only the rows that it
corrects are looked up. The figures answer how long a statement will be, and
what an account's balance was, without another pass over the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemint.config import stream_folder
from statemint.operators.ledger import distinct_rows
from statemint.operators.upsert import latest_corrections
from statemint.plans import sql as Q
from statemint.sources.schemas import LEDGER_KEY, LEDGER_UPDATE_SCHEMA
from statemint.sources.tables import Tables
from statemint.streaming.batches import BatchLog
from statemint.streaming.jobs import file_stream, run_to_end

_DAY = ["TRACCT", "TRDATE"]
_MONEY = T.DecimalType(38, 2)
_FIGURES = (
    T.StructType().add("TRACCT", "long").add("TRDATE", "integer").add("LINES", "long")
    .add("DEBITS", _MONEY).add("CREDITS", _MONEY)
)
_APPLIED = T.StructType(
    [f for f in LEDGER_UPDATE_SCHEMA.fields if f.name in ("UPDATE_SEQ", *LEDGER_KEY, "DEBIT", "KREDIT")]
)


def _totals(rows: DataFrame) -> DataFrame:
    """The sums of several figures for one account and day."""
    return rows.groupBy(*_DAY).agg(
        F.sum("LINES").alias("LINES"), F.sum("DEBITS").cast(_MONEY).alias("DEBITS"), F.sum("CREDITS").cast(_MONEY).alias("CREDITS")
    )


def _figure(lines: F.Column, debit: F.Column, credit: F.Column) -> list[F.Column]:
    return [*map(F.col, _DAY), lines.cast("long").alias("LINES"), debit.cast(_MONEY).alias("DEBITS"), credit.cast(_MONEY).alias("CREDITS")]


def _amount(column: str) -> F.Column:
    return F.coalesce(F.col(column), F.lit(0).cast("decimal(32,2)"))


def daily_figures(tx: DataFrame) -> DataFrame:
    """``LINES``, ``DEBITS`` and ``CREDITS`` of each account and day of a ledger; copies of a row count once."""
    rows = distinct_rows(tx, ["DEBIT", "KREDIT"])
    return _totals(rows.select(*_figure(F.lit(1), _amount("DEBIT"), _amount("KREDIT"))))


def with_closing_balances(figures: DataFrame) -> DataFrame:
    """Add ``CLOSING``: credits minus debits of all days up to and including this one. An account has one row a day."""
    so_far = Window.partitionBy("TRACCT").orderBy("TRDATE").rowsBetween(Window.unboundedPreceding, 0)
    return figures.withColumn("CLOSING", F.sum(F.col("CREDITS") - F.col("DEBITS")).over(so_far).cast(_MONEY))


def _stored_rows(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """The ledger's amounts for these keys; the outermost accounts and days are bounds in the scan."""
    b = keys.agg(*[f(c).alias(f"{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in _DAY]).first()
    inside = [F.col(c).between(b[f"min_{c}"], b[f"max_{c}"]) for c in _DAY]
    found = ledger.where(inside[0] & inside[1]).select(*LEDGER_KEY, "DEBIT", "KREDIT").join(keys, LEDGER_KEY, "left_semi")
    return distinct_rows(found, ["DEBIT", "KREDIT"])


def daily_balance_stream(
    spark: SparkSession, ledger: DataFrame, updates_folder: str, pattern: str, state: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep daily figures current from arriving corrections; returns them with closing balances.

    The greatest ``UPDATE_SEQ`` of a ledger key wins, in whatever order
    corrections arrive; those lacking part of the key are ignored. After every
    batch :func:`stored_figures` gives the current figures. A batch that runs
    again after a stop writes the same change in place of its first attempt's.
    """
    figures, applied = _logs(spark, state)
    if not figures.started():
        figures.start(daily_figures(ledger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_corrections(batch).select(*_APPLIED.names)
        before = applied.read(before=batch_id).select(
            *LEDGER_KEY, F.col("UPDATE_SEQ").alias("seq"), F.col("DEBIT").alias("d"), F.col("KREDIT").alias("c")
        )
        newer = latest.join(before, LEDGER_KEY, "left").where(F.col("seq").isNull() | (F.col("UPDATE_SEQ") > F.col("seq"))).checkpoint()
        stored = _stored_rows(ledger, newer.where("seq is null").select(*LEDGER_KEY)).select(
            *LEDGER_KEY, F.lit(True).alias("stored"), F.col("DEBIT").alias("sd"), F.col("KREDIT").alias("sc")
        )
        both = newer.join(stored, LEDGER_KEY, "left")
        added = F.when(F.col("seq").isNull() & F.col("stored").isNull(), 1).otherwise(0)
        replaced = [F.coalesce(F.when(F.col("seq").isNotNull(), F.col(c)).otherwise(F.col(s)), F.lit(0)) for c, s in (("d", "sd"), ("c", "sc"))]
        figures.write(batch_id, _totals(both.select(*_figure(added, _amount("DEBIT") - replaced[0], _amount("KREDIT") - replaced[1]))))
        applied.write(batch_id, newer.select(*_APPLIED.names))

    stream = file_stream(spark, LEDGER_UPDATE_SCHEMA, updates_folder, pattern, files_per_batch)
    run_to_end(stream, handle, f"{state}/checkpoint")
    return with_closing_balances(figures.read())


def _logs(spark: SparkSession, state: str) -> tuple[BatchLog, BatchLog]:
    """The changes of daily figures, and the corrections that have been applied."""
    return BatchLog(spark, f"{state}/figures", _FIGURES, _totals), BatchLog(spark, f"{state}/applied", _APPLIED, latest_corrections)


def stored_figures(spark: SparkSession, state: str) -> DataFrame:
    """The daily figures that a :func:`daily_balance_stream` keeps in this folder."""
    return _logs(spark, state)[0].read()


def daily_balance_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures and closing balances of the ledger after streaming in its stored corrections."""
    t = Tables(spark, tables_dir)
    state = stream_folder(spark, "balance-stream", tables_dir)
    return daily_balance_stream(spark, t.ledger, tables_dir, "ledger_updates.parquet", state)


# The expected result: the corrected ledger counted in one go.
DAILY_BALANCE_STREAM_SQL = f"""
WITH days AS (
  SELECT TRACCT, TRDATE, count(*) AS LINES, CAST(sum(coalesce(DEBIT, 0)) AS DECIMAL(38,2)) AS DEBITS,
    CAST(sum(coalesce(KREDIT, 0)) AS DECIMAL(38,2)) AS CREDITS
  FROM {Q.LEDGER_STATE} GROUP BY TRACCT, TRDATE)
SELECT *, CAST(sum(CREDITS - DEBITS) OVER (PARTITION BY TRACCT ORDER BY TRDATE) AS DECIMAL(38,2)) AS CLOSING FROM days
"""
