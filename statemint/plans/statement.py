"""Single-account statements: the one a staff member asks for, and the largest one there is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.config import document_root, work_folder
from statemint.functions.text import csv_record
from statemint.operators.ledger import (
    STATEMENT_SOURCE_COLUMNS,
    filter_account,
    filter_period,
    parse_account,
    statement_columns,
    yyyymmdd_ordinal,
)
from statemint.operators import statements as S
from statemint.plans import sql as Q
from statemint.operators.numbering import number_rows
from statemint.sources import documents
from statemint.sources.schemas import LEDGER_KEY, REQUEST_KEY
from statemint.sources.tables import Tables

# The sample request shipped with the service: one account over a year end.
SAMPLE_ACCOUNT = "125900000000078"
SAMPLE_START = 20241230
BUSIEST_NAME = "busiest_account.csv"
SAMPLE_END = 20250102


def account_statement(tx: DataFrame, account: str | int, start: str | int, end: str | int) -> DataFrame:
    """The numbered, formatted statement of one account from ``start`` to ``end`` (``yyyyMMdd``, inclusive).

    Arguments are checked before any data is read. The account and date
    filters reach the Parquet scan; ledger copies count once; lines are
    numbered by date, time and sequence number.
    """
    parse_account(account)
    yyyymmdd_ordinal(start)
    yyyymmdd_ordinal(end)
    rows = filter_period(filter_account(tx, account), start, end).select(*STATEMENT_SOURCE_COLUMNS)
    numbered = number_rows(rows, [], LEDGER_KEY[1:], name="NO", distinct=True)
    return numbered.select("NO", *statement_columns())


def busiest_account(tx: DataFrame) -> int | None:
    """The account with the most distinct ledger rows; ties go to the smallest account number."""
    per_account = (
        tx.select(*LEDGER_KEY).distinct().groupBy("TRACCT").agg(F.count(F.lit(1)).alias("n"))
    )
    row = per_account.orderBy(F.desc("n"), F.asc("TRACCT")).select("TRACCT").first()
    return None if row is None else row["TRACCT"]


def busiest_account_statement(tx: DataFrame) -> DataFrame:
    """The whole-period statement of the busiest account, numbered across many tasks."""
    account = busiest_account(tx)
    chosen = tx.where(F.lit(False)) if account is None else filter_account(tx, account)
    rows = chosen.select(*STATEMENT_SOURCE_COLUMNS)
    numbered = number_rows(rows, [], LEDGER_KEY[1:], name="NO", distinct=True)
    return numbered.select("NO", *statement_columns())


def write_statement_csv(lines: DataFrame, documents_dir: str, name: str) -> DataFrame:
    """Write a numbered statement as one CSV file in line order; many tasks write its parts."""
    spark = lines.sparkSession
    staging = work_folder(spark, "staging")
    key = [F.lit(0).cast("bigint").alias(c) for c in REQUEST_KEY]
    records = lines.select(*key, F.col("NO").alias("SEQ"), F.concat(csv_record(*lines.columns), F.lit("\n")).alias("BODY"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        chunks = documents.stage_chunks(records.repartitionByRange(n, "SEQ"), staging, "csv")
        names = spark.range(1).select(*key, F.lit(name).alias("NAME"))
        return documents.publish(chunks, names, staging, documents_dir, "csv")
    finally:
        documents.remove_staging(spark, staging)


def account_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample account's statement over the year end, from the stored ledger."""
    return account_statement(Tables(spark, tables_dir).ledger, SAMPLE_ACCOUNT, SAMPLE_START, SAMPLE_END)


def busiest_account_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest account's statement over the ledger's whole period, also written as one CSV document."""
    lines = busiest_account_statement(Tables(spark, tables_dir).ledger)
    write_statement_csv(lines, f"{document_root(spark, tables_dir)}/reports", BUSIEST_NAME)
    return lines


def batch_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines of every stored request at once."""
    t = Tables(spark, tables_dir)
    return S.batch_statements(t.ledger, t.requests)


def statement_line_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count of every request, zero included."""
    t = Tables(spark, tables_dir)
    return S.statement_line_counts(t.ledger, t.requests)


def empty_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with valid dates and no ledger rows."""
    t = Tables(spark, tables_dir)
    return S.empty_requests(t.ledger, t.requests)


def request_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome every request would get if answered now."""
    t = Tables(spark, tables_dir)
    return S.request_outcomes(t.ledger, t.requests).select(*REQUEST_KEY, "FORMAT", "LINES", "OUTCOME")


def paginate_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PDF page of every statement line of every request."""
    t = Tables(spark, tables_dir)
    return S.paginate_lines(t.ledger, t.requests)


def statement_csv_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV text record of every statement line of every request."""
    t = Tables(spark, tables_dir)
    return S.statement_csv_lines(t.ledger, t.requests)


def statement_size_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based line estimate of each pending request."""
    t = Tables(spark, tables_dir)
    return S.statement_size_estimate(t.ledger, t.requests)


def yyyymmdd_to_ordinal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's date bounds as year-and-day-of-year integers."""
    req = Tables(spark, tables_dir).requests
    return S.with_bounds(req).select(*REQUEST_KEY, "START_ORD", "END_ORD")


# DuckDB queries stating the expected result of the jobs above.
ACCOUNT_STATEMENT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY TRDATE, TRTIME, SEQ_NUMB) AS BIGINT) AS NO, {Q.STATEMENT_SELECT}
FROM {Q.LEDGER_ROWS}
WHERE TRACCT = {SAMPLE_ACCOUNT} AND TRDATE BETWEEN {Q.ordinal(str(SAMPLE_START))} AND {Q.ordinal(str(SAMPLE_END))}
"""

BUSIEST_ACCOUNT_STATEMENT_SQL = f"""
WITH busiest AS (
  SELECT TRACCT FROM (SELECT DISTINCT TRACCT, TRDATE, TRTIME, SEQ_NUMB FROM ledger)
  GROUP BY TRACCT ORDER BY count(*) DESC, TRACCT LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY TRDATE, TRTIME, SEQ_NUMB) AS BIGINT) AS NO, {Q.STATEMENT_SELECT}
FROM {Q.LEDGER_ROWS} WHERE TRACCT = (SELECT TRACCT FROM busiest)
"""

BATCH_STATEMENTS_SQL = f"SELECT JOB_ID, NIP, NO, {Q.STATEMENT_SELECT} FROM {Q.REQUEST_LINES}"

STATEMENT_LINE_COUNTS_SQL = f"SELECT JOB_ID, NIP, LINES FROM {Q.REQUEST_COUNTS}"

EMPTY_REQUESTS_SQL = f"""
SELECT r.* FROM requests r JOIN {Q.REQUEST_COUNTS} c USING (JOB_ID, NIP)
WHERE c.LINES = 0 AND {Q.ordinal('r.START_DATE')} IS NOT NULL AND {Q.ordinal('r.END_DATE')} IS NOT NULL
"""

REQUEST_OUTCOMES_SQL = f"SELECT JOB_ID, NIP, FORMAT, LINES, OUTCOME FROM {Q.REQUEST_OUTCOMES}"

PAGINATE_LINES_SQL = f"""
SELECT JOB_ID, NIP, NO,
  CAST(CASE WHEN NO <= 25 THEN 1 ELSE 2 + (NO - 26) // 40 END AS INTEGER) AS PAGE,
  CAST(max(CASE WHEN NO <= 25 THEN 1 ELSE 2 + (NO - 26) // 40 END) OVER (PARTITION BY JOB_ID, NIP) AS INTEGER) AS PAGES
FROM {Q.REQUEST_LINES}
"""

STATEMENT_CSV_LINES_SQL = f"""
SELECT JOB_ID, NIP, NO,
  concat_ws(',', {Q.csv_field('NO')}, {Q.csv_field('TRACCT')}, {Q.csv_field(Q.iso('TRDATE'))},
            {Q.csv_field(Q.hhmmss('TRTIME'))}, {Q.csv_field('TRREMK')}, {Q.csv_field(Q.sign('GLSIGN'))},
            {Q.csv_field(Q.amount('AMT'))}) AS RECORD
FROM {Q.REQUEST_LINES}
"""

YYYYMMDD_TO_ORDINAL_SQL = f"""
SELECT JOB_ID, NIP, {Q.ordinal('START_DATE')} AS START_ORD, {Q.ordinal('END_DATE')} AS END_ORD FROM requests
"""
