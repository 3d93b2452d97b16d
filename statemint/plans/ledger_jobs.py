"""Ledger jobs: reading, conforming, loading, clustering, auditing and numbering the ledger.

Each ``*_job(spark, tables_dir)`` reads the stored tables from
``tables_dir`` and returns its result as a DataFrame; jobs with side
effects (quarantines, review sets, loaded tables) write them to new folders
under the session's shared checkpoint folder first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.config import work_folder
from statemint.functions.dates import format_hhmmss, ordinal_to_iso
from statemint.functions.text import format_amount, sign_label
from statemint.operators import ledger as L
from statemint.operators.synthetic import generate_transactions
from statemint.operators.upsert import upsert_transactions
from statemint.plans import sql as Q
from statemint.plans.statement import SAMPLE_ACCOUNT, SAMPLE_END, SAMPLE_START
from statemint.sources.scan import scan_transactions
from statemint.sources.schemas import LEDGER_COLUMNS, LEDGER_KEY
from statemint.sources.sinks import files_for_rows, write_aside, write_clustered
from statemint.sources.tables import Tables

# Parameters of the synthetic ledger used for load tests.
SYNTHETIC_ROWS_PER_ACCOUNT = 50
SYNTHETIC_AS_OF = _dt.date(2025, 1, 15)
SYNTHETIC_SEED = 7


def scan_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger exactly as stored, with its declared schema."""
    return Tables(spark, tables_dir).ledger


def filter_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ledger rows of the sample account, its number given as padded text."""
    return L.filter_account(Tables(spark, tables_dir).ledger, " " + SAMPLE_ACCOUNT)


def filter_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ledger rows of the four days around the year end."""
    return L.filter_period(Tables(spark, tables_dir).ledger, SAMPLE_START, SAMPLE_END)


def project_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ledger row in statement format, keyed by the ledger key."""
    tx = Tables(spark, tables_dir).ledger
    return L.project_statement(L.distinct_rows(tx, L.STATEMENT_SOURCE_COLUMNS))


def dedupe_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with re-delivered rows collapsed."""
    return L.dedupe_ledger(Tables(spark, tables_dir).ledger)


def order_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ledger keys with their position in key order."""
    return L.order_ledger(Tables(spark, tables_dir).ledger)


def number_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's ledger rows numbered chronologically."""
    return L.number_lines(Tables(spark, tables_dir).ledger)


def split_debit_credit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit and credit recomputed from amount and sign."""
    return L.split_debit_credit(Tables(spark, tables_dir).ledger)


def audit_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implausible ledger rows; full rows go to a review folder, keys and problems are returned."""
    flagged = L.audit_ledger(Tables(spark, tables_dir).ledger)
    review = write_aside(flagged, "ledger-review")
    return spark.read.parquet(review).select(*LEDGER_KEY, "PROBLEMS")


def conform_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that satisfy the declared constraints."""
    return L.conform_ledger(Tables(spark, tables_dir).ledger_as_stored)


def rejected_ledger_rows(tables: Tables) -> DataFrame:
    """Ledger and correction rows that break declared constraints, all columns plus source and reason."""
    ledger = tables.ledger_as_stored.select(
        F.lit("ledger").alias("SOURCE"), F.lit(None).cast("bigint").alias("UPDATE_SEQ"), *LEDGER_COLUMNS
    )
    updates = tables.ledger_updates_as_stored.select(
        F.lit("ledger_updates").alias("SOURCE"), "UPDATE_SEQ", *LEDGER_COLUMNS
    )
    return (
        ledger.unionByName(updates)
        .withColumn("REASON", L.constraint_reason())
        .where(F.col("REASON").isNotNull())
    )


def quarantine_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a ledger load sets aside, each with its reason; full rows are written to a quarantine folder."""
    folder = write_aside(rejected_ledger_rows(Tables(spark, tables_dir)), "ledger-quarantine")
    return spark.read.parquet(folder).select("SOURCE", "UPDATE_SEQ", *LEDGER_KEY, "REASON")


def write_clustered_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger stored clustered by key in a new folder, read back."""
    path = work_folder(spark, "ledger-clustered")
    ledger = Tables(spark, tables_dir).ledger
    write_clustered(ledger, path, LEDGER_KEY, num_files=files_for_rows(ledger.count()))
    return scan_transactions(spark, path)


def upsert_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with its corrections applied, latest correction per key winning."""
    t = Tables(spark, tables_dir)
    return upsert_transactions(t.ledger, t.ledger_updates)


def load_ledger(spark: SparkSession, tables: Tables, target: str) -> DataFrame:
    """Load ledger and corrections into ``target``: quarantine bad rows, upsert, store clustered."""
    rejected = rejected_ledger_rows(tables)
    write_aside(rejected, "ledger-quarantine")
    corrections = L.conform_ledger(tables.ledger_updates_as_stored, ["UPDATE_SEQ", "UPDATED_AT"])
    loaded = upsert_transactions(L.conform_ledger(tables.ledger_as_stored), corrections)
    rows = tables.ledger_as_stored.count() + tables.ledger_updates_as_stored.count()
    write_clustered(loaded, target, LEDGER_KEY, num_files=files_for_rows(rows))
    return scan_transactions(spark, target)


def load_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger after loading the ledger and its corrections into a new folder."""
    return load_ledger(spark, Tables(spark, tables_dir), work_folder(spark, "ledger-loaded"))


def generate_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A synthetic ledger of 50 rows per stored account, stored clustered by key and read back."""
    accounts = Tables(spark, tables_dir).accounts
    n = accounts.count() * SYNTHETIC_ROWS_PER_ACCOUNT
    rows = generate_transactions(spark, n, accounts, SYNTHETIC_AS_OF, SYNTHETIC_SEED)
    path = work_folder(spark, "ledger-synthetic")
    write_clustered(rows, path, LEDGER_KEY, num_files=files_for_rows(n))
    return scan_transactions(spark, path)


def ordinal_to_iso_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct posting or value date of the ledger as an ISO date."""
    tx = Tables(spark, tables_dir).ledger
    values = tx.select(F.col("TRDATE").alias("VALUE")).union(tx.select(F.col("TREFFD").alias("VALUE")))
    return values.where(F.col("VALUE").isNotNull()).distinct().select("VALUE", ordinal_to_iso("VALUE").alias("ISO"))


def format_hhmmss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct ledger time printed as HH:MM:SS."""
    tx = Tables(spark, tables_dir).ledger
    return tx.select("TRTIME").distinct().select("TRTIME", format_hhmmss("TRTIME").alias("TEXT"))


def sign_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sign code with its statement word."""
    tx = Tables(spark, tables_dir).ledger
    return tx.select("GLSIGN").distinct().select("GLSIGN", sign_label("GLSIGN").alias("LABEL"))


def format_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct amount printed as rupiah text."""
    tx = Tables(spark, tables_dir).ledger
    return tx.select("AMT").distinct().select("AMT", format_amount("AMT").alias("TEXT"))


# DuckDB queries stating the expected result of the jobs above.
_LEDGER_COLS = ", ".join(LEDGER_COLUMNS)

SCAN_TRANSACTIONS_SQL = f"SELECT {_LEDGER_COLS} FROM ledger"

FILTER_ACCOUNT_SQL = f"SELECT {_LEDGER_COLS} FROM ledger WHERE TRACCT = {int(SAMPLE_ACCOUNT)}"

FILTER_PERIOD_SQL = f"""
SELECT {_LEDGER_COLS} FROM ledger
WHERE TRDATE BETWEEN {Q.ordinal(str(SAMPLE_START))} AND {Q.ordinal(str(SAMPLE_END))}
"""

PROJECT_STATEMENT_SQL = f"SELECT TRACCT, TRDATE, TRTIME, SEQ_NUMB, {Q.STATEMENT_SELECT} FROM {Q.LEDGER_ROWS}"

DEDUPE_LEDGER_SQL = f"SELECT DISTINCT {_LEDGER_COLS} FROM ledger"

ORDER_LEDGER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TRACCT, TRDATE, TRTIME, SEQ_NUMB) AS BIGINT) AS POS, TRACCT, TRDATE, TRTIME, SEQ_NUMB
FROM (SELECT DISTINCT TRACCT, TRDATE, TRTIME, SEQ_NUMB FROM ledger)
"""

NUMBER_LINES_SQL = """
SELECT TRACCT, TRDATE, TRTIME, SEQ_NUMB,
  CAST(row_number() OVER (PARTITION BY TRACCT ORDER BY TRDATE, TRTIME, SEQ_NUMB) AS BIGINT) AS NO
FROM (SELECT DISTINCT TRACCT, TRDATE, TRTIME, SEQ_NUMB FROM ledger)
"""

SPLIT_DEBIT_CREDIT_SQL = """
SELECT TRACCT, TRDATE, TRTIME, SEQ_NUMB,
  CAST(CASE WHEN GLSIGN = 'Db' THEN AMT ELSE 0 END AS DECIMAL(32,2)) AS DEBIT_CALC,
  CAST(CASE WHEN GLSIGN = 'Cr' THEN AMT ELSE 0 END AS DECIMAL(32,2)) AS KREDIT_CALC
FROM (SELECT DISTINCT TRACCT, TRDATE, TRTIME, SEQ_NUMB, AMT, GLSIGN FROM ledger)
"""

AUDIT_LEDGER_SQL = f"""
SELECT * FROM (
  SELECT TRACCT, TRDATE, TRTIME, SEQ_NUMB,
    list_filter([
      CASE WHEN TRTIME // 10000 > 23 OR (TRTIME // 100) % 100 > 59 OR TRTIME % 100 > 59 THEN 'bad_time' END,
      CASE WHEN GLSIGN IS NULL OR GLSIGN NOT IN ('Db', 'Cr') THEN 'bad_sign' END,
      CASE WHEN AMT IS NULL THEN 'null_amount' END,
      CASE WHEN GLSIGN IN ('Db', 'Cr') AND AMT IS NOT NULL AND (
             DEBIT IS DISTINCT FROM CAST(CASE WHEN GLSIGN = 'Db' THEN AMT ELSE 0 END AS DECIMAL(32,2))
          OR KREDIT IS DISTINCT FROM CAST(CASE WHEN GLSIGN = 'Cr' THEN AMT ELSE 0 END AS DECIMAL(32,2)))
           THEN 'split_mismatch' END], lambda x: x IS NOT NULL) AS PROBLEMS
  FROM (SELECT DISTINCT {_LEDGER_COLS} FROM ledger))
WHERE len(PROBLEMS) > 0
"""

_LEDGER_REASON = """CASE WHEN TRACCT IS NULL OR TRDATE IS NULL OR TRTIME IS NULL OR SEQ_NUMB IS NULL THEN 'null_key'
  WHEN abs(AMT) >= 1e30 OR abs(DEBIT) >= 1e30 OR abs(KREDIT) >= 1e30 THEN 'amount_range'
  WHEN abs(SEQ) >= 1e9 OR abs(SERIAL) >= 1e8 THEN 'seq_range' END"""

CONFORM_LEDGER_SQL = f"SELECT {_LEDGER_COLS} FROM ledger WHERE ({_LEDGER_REASON}) IS NULL"

QUARANTINE_LEDGER_SQL = f"""
SELECT * FROM (
  SELECT 'ledger' AS SOURCE, CAST(NULL AS BIGINT) AS UPDATE_SEQ, TRACCT, TRDATE, TRTIME, SEQ_NUMB, {_LEDGER_REASON} AS REASON FROM ledger
  UNION ALL
  SELECT 'ledger_updates', UPDATE_SEQ, TRACCT, TRDATE, TRTIME, SEQ_NUMB, {_LEDGER_REASON} FROM ledger_updates)
WHERE REASON IS NOT NULL
"""

UPSERT_TRANSACTIONS_SQL = f"SELECT {_LEDGER_COLS} FROM {Q.LEDGER_STATE}"

ORDINAL_TO_ISO_SQL = f"""
SELECT VALUE, {Q.iso('VALUE')} AS ISO FROM (SELECT TRDATE AS VALUE FROM ledger UNION SELECT TREFFD FROM ledger)
WHERE VALUE IS NOT NULL
"""

FORMAT_HHMMSS_SQL = f"SELECT DISTINCT TRTIME, {Q.hhmmss('TRTIME')} AS TEXT FROM ledger"

SIGN_LABEL_SQL = f"SELECT DISTINCT GLSIGN, {Q.sign('GLSIGN')} AS LABEL FROM ledger"

FORMAT_AMOUNT_SQL = f"SELECT DISTINCT AMT, {Q.amount('AMT')} AS TEXT FROM ledger"

LOAD_LEDGER_SQL = UPSERT_TRANSACTIONS_SQL

WRITE_CLUSTERED_LEDGER_SQL = SCAN_TRANSACTIONS_SQL
