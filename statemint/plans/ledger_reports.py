"""Ledger reports: daily volume, running balances, the log of corrections and disclosed statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statemint.operators.numbering import number_rows
from statemint.operators.statements import statement_disclosures
from statemint.plans import sql as Q
from statemint.sources.schemas import LEDGER_COLUMNS, LEDGER_KEY
from statemint.sources.tables import Tables

# Rows of an account whose movements one task adds up.
BALANCE_BLOCK = 100_000


def daily_volume(tx: DataFrame) -> DataFrame:
    """Distinct ledger rows per account and day with their rank, busiest first.

    Ranks are counted over the distinct line counts, which are few, so the
    pairs themselves never meet in one task.
    """
    pairs = tx.select(*LEDGER_KEY).distinct().groupBy("TRACCT", "TRDATE").agg(F.count(F.lit(1)).alias("LINES"))
    busier = Window.orderBy(F.desc("LINES")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = pairs.groupBy("LINES").agg(F.count(F.lit(1)).alias("pairs")).select(
        "LINES", (F.coalesce(F.sum("pairs").over(busier), F.lit(0)) + 1).alias("RANK")
    )
    return pairs.join(ranks, "LINES").select("RANK", "TRACCT", "TRDATE", "LINES").orderBy("RANK")


def running_balance(tx: DataFrame) -> DataFrame:
    """Each account's balance after every posting, from zero at the ledger's start.

    Postings are numbered first; blocks of consecutive numbers are summed by
    many tasks, and each block starts from the sum of those before it, so a
    very busy account needs no task of its own.
    """
    credit, debit = (F.coalesce(F.col(c), F.lit(0)) for c in ("KREDIT", "DEBIT"))
    rows = tx.select(*LEDGER_KEY, (credit - debit).cast("decimal(38,2)").alias("MOVEMENT"))
    rows = number_rows(rows, LEDGER_KEY[:1], LEDGER_KEY[1:], name="n", distinct=True)
    rows = rows.withColumn("block", F.expr(f"n div {BALANCE_BLOCK}"))
    earlier = Window.partitionBy("TRACCT").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("TRACCT", "block").agg(F.sum("MOVEMENT").alias("total"))
    starts = starts.select("TRACCT", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("TRACCT", "block").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("sum", F.sum("MOVEMENT").over(within)).join(starts, ["TRACCT", "block"])
    return summed.select(*LEDGER_KEY, "MOVEMENT", (F.col("before") + F.col("sum")).cast("decimal(38,2)").alias("BALANCE"))


def correction_log(tx: DataFrame, updates: DataFrame) -> DataFrame:
    """What each ledger correction changed against the version before it."""
    values = sorted(c for c in LEDGER_COLUMNS if c not in LEDGER_KEY)
    version = F.struct(*values).alias("version")
    whole = updates.dropna(subset=LEDGER_KEY).select("UPDATE_SEQ", *LEDGER_KEY, version).dropDuplicates(["UPDATE_SEQ"])
    # Only ledger rows that a correction touches are sorted with them.
    stored = tx.join(whole.select(*LEDGER_KEY).distinct(), LEDGER_KEY, "left_semi").dropDuplicates(LEDGER_KEY)
    stored = stored.select(F.lit(None).cast("bigint").alias("UPDATE_SEQ"), *LEDGER_KEY, version)
    history = Window.partitionBy(*LEDGER_KEY).orderBy(F.asc_nulls_first("UPDATE_SEQ"))
    log = whole.union(stored).withColumn("old", F.lag("version").over(history)).where("UPDATE_SEQ is not null")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"version.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in values])
    )
    return log.select(
        "UPDATE_SEQ", *LEDGER_KEY, F.when(F.col("old").isNotNull(), changed).alias("CHANGED"),
        F.col("old.AMT").alias("OLD_AMT"), F.col("version.AMT").alias("NEW_AMT"),
    )


def daily_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines per account and day, busiest first."""
    return daily_volume(Tables(spark, tables_dir).ledger)


def running_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's balance after each posting."""
    return running_balance(Tables(spark, tables_dir).ledger)


def correction_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit trail of ledger corrections."""
    t = Tables(spark, tables_dir)
    return correction_log(t.ledger, t.ledger_updates)


def statement_disclosures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which requester received which account's data through delivered statements, for privacy audits."""
    t = Tables(spark, tables_dir)
    return statement_disclosures(t.ledger, t.requests, t.accounts)


# DuckDB queries stating the expected result of the jobs above.
DAILY_VOLUME_SQL = """
SELECT rank() OVER (ORDER BY LINES DESC) AS RANK, TRACCT, TRDATE, LINES
FROM (SELECT TRACCT, TRDATE, count(*) AS LINES FROM (SELECT DISTINCT * FROM ledger) GROUP BY ALL)
"""
RUNNING_BALANCE_SQL = """
SELECT TRACCT, TRDATE, TRTIME, SEQ_NUMB, MOVEMENT::DECIMAL(38,2) AS MOVEMENT,
  (sum(MOVEMENT) OVER (PARTITION BY TRACCT ORDER BY TRDATE, TRTIME, SEQ_NUMB))::DECIMAL(38,2) AS BALANCE
FROM (SELECT *, coalesce(KREDIT, 0) - coalesce(DEBIT, 0) AS MOVEMENT FROM (SELECT DISTINCT * FROM ledger))
"""
STATEMENT_DISCLOSURES_SQL = f"""
WITH seen AS (
  SELECT r.ACCTNO, r.NIP, r.JOB_ID, r.REQ_DATE, l.TRDATE, l.TRTIME, l.SEQ_NUMB
  FROM requests r JOIN (SELECT DISTINCT TRACCT, TRDATE, TRTIME, SEQ_NUMB FROM ledger) l
    ON l.TRACCT = r.ACCTNO AND l.TRDATE BETWEEN {Q.ordinal('r.START_DATE')} AND {Q.ordinal('r.END_DATE')}
  WHERE r.JOB_STATUS = 'COMPLETED')
SELECT s.ACCTNO, s.NIP, any_value(a.CIFNO) AS CIFNO, count(DISTINCT s.JOB_ID) AS REQUESTS,
  count(DISTINCT (s.TRDATE, s.TRTIME, s.SEQ_NUMB)) AS LINES_SEEN,
  min(s.REQ_DATE) AS FIRST_REQ_DATE, max(s.REQ_DATE) AS LAST_REQ_DATE
FROM seen s LEFT JOIN accounts a ON a.ACCTNO = s.ACCTNO GROUP BY s.ACCTNO, s.NIP
"""
