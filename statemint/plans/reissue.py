"""Corrected statements for requests whose delivered documents later corrections made wrong.

Work is selected from the corrections, not from the documents: the days that
corrections touch are matched with the days that delivered statements cover,
and only the statements found this way are written again.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.config import document_root, work_folder
from statemint.functions.text import COMPLETED, DOCUMENT_FORMATS, normalize_format, report_name, sign_label
from statemint.operators.ledger import STATEMENT_SOURCE_COLUMNS, distinct_rows
from statemint.operators.statements import (
    bounds_valid,
    ledger_span,
    request_days,
    requested_ledger,
    statement_line_counts,
    with_bounds,
)
from statemint.operators.upsert import latest_corrections, upsert_transactions
from statemint.plans import sql as Q
from statemint.plans.fulfil import REPORT_ROOT, write_documents
from statemint.sources.schemas import LEDGER_KEY, REQUEST_COLUMNS, REQUEST_KEY
from statemint.sources.tables import Tables


@dataclass
class Reissue:
    """What a run found wrong and wrote again."""

    statements: DataFrame  # one row per corrected statement: key, ADDED, CHANGED, LINES, PATH
    requests_path: str  # the request table with the links of the corrected documents


def _shown(row: str) -> Column:
    """What a statement line shows of a ledger row; a missing text looks like an empty one."""
    texts = [F.coalesce(c, F.lit("")) for c in (F.col(f"{row}.TRREMK"), sign_label(F.col(f"{row}.GLSIGN")))]
    return F.struct(*texts, F.col(f"{row}.AMT"))


def visible_corrections(tx: DataFrame, updates: DataFrame) -> DataFrame:
    """How many statement lines corrections ``ADDED`` and ``CHANGED`` on each account and day.

    Only the ledger rows that a correction names are read beside it. Corrections
    that change nothing a statement shows do not count.
    """
    shown = [c for c in STATEMENT_SOURCE_COLUMNS if c not in LEDGER_KEY]
    new = latest_corrections(updates).select(*LEDGER_KEY, F.struct(*shown).alias("new"))
    named = tx.join(new.select(*LEDGER_KEY), LEDGER_KEY, "left_semi")
    old = distinct_rows(named, shown).select(*LEDGER_KEY, F.struct(*shown).alias("old"))
    added = F.col("old").isNull()
    changed = ~added & ~_shown("new").eqNullSafe(_shown("old"))
    return (
        new.join(old, LEDGER_KEY, "left").groupBy("TRACCT", "TRDATE")
        .agg(F.count_if(added).alias("ADDED"), F.count_if(changed).alias("CHANGED"))
        .where("ADDED + CHANGED > 0")
    )


def outdated_statements(tx: DataFrame, updates: DataFrame, requests: DataFrame) -> DataFrame:
    """Delivered statements that no longer show the corrected ledger, with their bounds, format and line counts."""
    # Corrections may add days before or after the stored ledger's.
    span = ledger_span(tx.select("TRDATE").union(updates.select("TRDATE")))
    delivered = with_bounds(requests.where(F.col("JOB_STATUS") == COMPLETED)).withColumn("FORMAT", normalize_format("TYPE"))
    delivered = delivered.where(bounds_valid() & F.col("FORMAT").isin(*DOCUMENT_FORMATS))
    corrections = visible_corrections(tx, updates).withColumnRenamed("TRACCT", "ACCTNO").checkpoint()
    touched = request_days(delivered, span).join(corrections, ["ACCTNO", "TRDATE"]).groupBy(*REQUEST_KEY).agg(
        F.sum("ADDED").alias("ADDED"), F.sum("CHANGED").alias("CHANGED")
    )
    outdated = delivered.join(touched, REQUEST_KEY).checkpoint()
    before = statement_line_counts(tx, outdated.drop("ADDED", "CHANGED"), span)
    return outdated.join(before, REQUEST_KEY).withColumn("LINES", F.col("LINES") + F.col("ADDED"))


def reissue_corrected_statements(
    spark: SparkSession, tables: Tables, documents_dir: str, now: _dt.datetime, requests_target: str
) -> Reissue:
    """Write corrected documents over the delivered ones that corrections made wrong, and link them.

    All other documents and requests stay as they are. The request table is
    written to ``requests_target`` after every document is in place.
    """
    tx, updates = tables.ledger, tables.ledger_updates
    name = report_name("JOB_ID", "NIP", "ACCTNO", "START_DATE", "END_DATE", "FORMAT")
    outdated = outdated_statements(tx, updates, tables.requests).withColumn("NAME", name).checkpoint()

    # Only the days of these statements are corrected.
    span = ledger_span(tx.select("TRDATE").union(updates.select("TRDATE")))
    days = request_days(outdated, span).select("ACCTNO", "TRDATE").distinct()
    parts = []
    for rows in (tx, updates):
        rows, wanted = requested_ledger(rows, days)
        parts.append(rows.join(wanted.withColumnRenamed("ACCTNO", "TRACCT"), ["TRACCT", "TRDATE"], "left_semi"))
    write_documents(tables, upsert_transactions(*parts), outdated, documents_dir, now, span=span)

    path = F.concat(F.lit(f"{REPORT_ROOT}/"), "NAME")
    links = outdated.select(*REQUEST_KEY, path.alias("PATH"))
    linked = tables.requests.join(links, REQUEST_KEY, "left").withColumn("LINK_DOWNLOAD", F.coalesce("PATH", "LINK_DOWNLOAD"))
    linked.select(*REQUEST_COLUMNS).write.mode("errorifexists").parquet(requests_target)
    return Reissue(outdated.select(*REQUEST_KEY, "ADDED", "CHANGED", "LINES", path.alias("PATH")), requests_target)


def reissue_corrected_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered statements that corrections made wrong; their documents are replaced at their link paths."""
    return reissue_corrected_statements(
        spark, Tables(spark, tables_dir), document_root(spark, tables_dir) + REPORT_ROOT,
        _dt.datetime.now(_dt.timezone.utc), work_folder(spark, "requests-reissued"),
    ).statements


_SHOWN = f"coalesce(TRREMK, '') AS text, coalesce({Q.sign('GLSIGN')}, '') AS kind, AMT"
# The expected result: statements from the ledger before and after its corrections, compared line by line.
REISSUE_CORRECTED_STATEMENTS_SQL = f"""
WITH wanted AS (
  SELECT *, {Q.fmt()} AS FORMAT, {Q.ordinal('START_DATE')} AS first, {Q.ordinal('END_DATE')} AS last
  FROM requests WHERE JOB_STATUS = 'COMPLETED' AND {Q.fmt()} IN ('PDF', 'CSV')),
compared AS (
  SELECT TRACCT, TRDATE, o.TRACCT IS NULL AS added,
    o.TRACCT IS NOT NULL AND (n.text <> o.text OR n.kind <> o.kind OR n.AMT IS DISTINCT FROM o.AMT) AS changed
  FROM (SELECT {', '.join(LEDGER_KEY)}, {_SHOWN} FROM {Q.LEDGER_STATE}) n
  LEFT JOIN (SELECT DISTINCT {', '.join(LEDGER_KEY)}, {_SHOWN} FROM ledger) o USING ({', '.join(LEDGER_KEY)}))
SELECT JOB_ID, NIP, count(*) FILTER (WHERE added) AS ADDED, count(*) FILTER (WHERE changed) AS CHANGED,
  count(*) AS LINES, {Q.report_link()} AS PATH
FROM wanted JOIN compared ON TRACCT = ACCTNO AND TRDATE BETWEEN first AND last
GROUP BY JOB_ID, NIP, ACCTNO, START_DATE, END_DATE, FORMAT
HAVING ADDED + CHANGED > 0
"""
