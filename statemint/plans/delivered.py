"""Statements as their requesters received them, whatever was corrected since.

A delivery is the change that completed a request. What the request asked for
at that moment follows from the changes up to then, and what the ledger held
follows from the corrections up to then, so a disputed statement can be shown
line by line without its document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statemint.functions.text import COMPLETED
from statemint.operators.ledger import STATEMENT_SOURCE_COLUMNS
from statemint.operators.numbering import number_rows
from statemint.operators.statements import ledger_span, request_days, requested_ledger
from statemint.plans import sql as Q
from statemint.sources.schemas import LEDGER_KEY, REQUEST_KEY
from statemint.sources.tables import Tables

ASKED = ["ACCTNO", "START_DATE", "END_DATE"]


def deliveries(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per delivery: ``DELIVERY``, ``DELIVERED_AT``, the request key and what it asked for by then.

    A column has the value of the latest change up to the delivery that names
    it, a NULL included; without one, that of the stored request.
    """
    until_now = Window.partitionBy(*REQUEST_KEY).orderBy("UPDATE_SEQ").rowsBetween(Window.unboundedPreceding, 0)
    # A struct tells "set to NULL" from "not named".
    latest = {c: F.last(F.when(F.array_contains("SET_FIELDS", c), F.struct(c)), ignorenulls=True).over(until_now) for c in ASKED}
    changes = changes.dropDuplicates(["UPDATE_SEQ"]).withColumns({f"NEW_{c}": value for c, value in latest.items()})
    completed = changes.where(F.array_contains("SET_FIELDS", "JOB_STATUS") & (F.col("JOB_STATUS") == COMPLETED)).drop(*ASKED)
    stored = requests.select(*REQUEST_KEY, *ASKED).dropDuplicates(REQUEST_KEY)
    return completed.join(stored, REQUEST_KEY, "left").select(
        F.col("UPDATE_SEQ").alias("DELIVERY"), F.col("UPDATED_AT").alias("DELIVERED_AT"), *REQUEST_KEY,
        *[F.when(F.col(f"NEW_{c}").isNotNull(), F.col(f"NEW_{c}.{c}")).otherwise(F.col(c)).alias(c) for c in ASKED],
    )


def statements_as_delivered(tx: DataFrame, corrections: DataFrame, delivered: DataFrame) -> DataFrame:
    """The numbered ledger rows of each delivery as they stood then.

    ``CORRECTION`` is the ``UPDATE_SEQ`` of the correction that a row comes
    from, NULL for a row of the stored ledger. Deliveries without an account
    or a real date for each bound have no lines.
    """
    delivery = ["DELIVERY", "DELIVERED_AT", *REQUEST_KEY]
    delivered = delivered.checkpoint()
    days = request_days(delivered, ledger_span(tx.select("TRDATE").union(corrections.select("TRDATE"))), delivery)

    def on_these_days(rows: DataFrame) -> DataFrame:
        rows, wanted = requested_ledger(rows, days)
        return rows.join(wanted.withColumnRenamed("ACCTNO", "TRACCT"), ["TRACCT", "TRDATE"])

    columns = [*delivery, *STATEMENT_SOURCE_COLUMNS, "CORRECTION"]
    line = ["DELIVERY", *LEDGER_KEY]
    newest = Window.partitionBy(*line).orderBy(F.desc("CORRECTION"))
    known = on_these_days(corrections.dropna(subset=LEDGER_KEY).withColumnRenamed("UPDATE_SEQ", "CORRECTION"))
    known = known.where("UPDATED_AT <= DELIVERED_AT").select(*columns).withColumn("_rank", F.row_number().over(newest))
    known = known.where("_rank = 1").drop("_rank")
    # Corrections are few beside the ledger: its rows are only checked against them, not sorted with them.
    untouched = on_these_days(tx).withColumn("CORRECTION", F.lit(None).cast("bigint")).select(*columns)
    untouched = untouched.join(known.select(*line), line, "left_anti")
    numbered = number_rows(untouched.unionByName(known), ["DELIVERY"], LEDGER_KEY[1:], distinct=True)
    return numbered.select("DELIVERY", *REQUEST_KEY, "NO", *STATEMENT_SOURCE_COLUMNS, "CORRECTION")


def statements_as_delivered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement with a recorded delivery, from the ledger as corrected by then."""
    t = Tables(spark, tables_dir)
    return statements_as_delivered(t.ledger, t.ledger_updates, deliveries(t.requests, t.request_updates))


def _asked(column: str) -> str:
    named = f"FILTER (WHERE list_contains(c.SET_FIELDS, '{column}'))"
    return f"CASE WHEN count(*) {named} > 0 THEN arg_max_null(c.{column}, c.UPDATE_SEQ) {named} ELSE any_value(r.{column}) END AS {column}"


_KEY = ", ".join(LEDGER_KEY)
_LINE = ", ".join(STATEMENT_SOURCE_COLUMNS)
# The expected result: all versions of each row up to the delivery, of which the last one counts.
STATEMENTS_AS_DELIVERED_SQL = f"""
WITH changes AS (SELECT DISTINCT * FROM request_updates),
delivered AS (
  SELECT d.UPDATE_SEQ AS DELIVERY, d.UPDATED_AT AS shown_at, d.JOB_ID, d.NIP, {', '.join(map(_asked, ASKED))}
  FROM changes d JOIN changes c ON c.JOB_ID = d.JOB_ID AND c.NIP = d.NIP AND c.UPDATE_SEQ <= d.UPDATE_SEQ
  LEFT JOIN (SELECT DISTINCT * FROM requests) r ON r.JOB_ID = d.JOB_ID AND r.NIP = d.NIP
  WHERE list_contains(d.SET_FIELDS, 'JOB_STATUS') AND d.JOB_STATUS = 'COMPLETED' GROUP BY ALL),
versions AS (
  SELECT DISTINCT {_LINE}, NULL::BIGINT AS CORRECTION, NULL::TIMESTAMPTZ AS since FROM ledger
  UNION ALL SELECT DISTINCT {_LINE}, UPDATE_SEQ, UPDATED_AT FROM ledger_updates),
lines AS (
  SELECT DELIVERY, JOB_ID, NIP, v.* EXCLUDE (since)
  FROM delivered JOIN versions v ON TRACCT = ACCTNO AND (since IS NULL OR since <= shown_at)
    AND TRDATE BETWEEN {Q.ordinal('START_DATE')} AND {Q.ordinal('END_DATE')}
  WHERE TRTIME IS NOT NULL AND SEQ_NUMB IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY DELIVERY, {_KEY} ORDER BY CORRECTION DESC NULLS LAST) = 1)
SELECT DELIVERY, JOB_ID, NIP, row_number() OVER (PARTITION BY DELIVERY ORDER BY TRDATE, TRTIME, SEQ_NUMB) AS NO,
  {_LINE}, CORRECTION FROM lines
"""
