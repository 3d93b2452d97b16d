"""Ledger loads and reports on small hand-made rows."""

from __future__ import annotations

import csv
import datetime as dt
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from statemint.functions.forms import parse_integer
from statemint.operators.statements import statement_line_counts
from statemint.plans import ledger_jobs, ledger_reports
from statemint.plans.statement import busiest_account_statement, write_statement_csv
from statemint.sources.schemas import LEDGER_SCHEMA, LEDGER_UPDATE_SCHEMA
from statemint.sources.tables import Tables

KEY = (1, 2025001, 90000)


def ledger_row(seq, **values):
    row = dict.fromkeys(LEDGER_SCHEMA.fieldNames()) | dict(zip(("TRACCT", "TRDATE", "TRTIME"), KEY, strict=True))
    return tuple((row | {"SEQ_NUMB": seq} | values).values())


def test_rows_beyond_the_declared_range_are_set_aside(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([ledger_row(1), ledger_row(2), ledger_row(3)], LEDGER_SCHEMA)
    # Stored wider than declared: one amount of 33 integer digits, one reference number of 10.
    rows = rows.withColumn("AMT", F.expr("cast(if(SEQ_NUMB = 1, repeat('9', 33), '5.25') as decimal(38,2))"))
    rows.withColumn("SEQ", F.expr("cast(if(SEQ_NUMB = 2, 1234567890, 7) as decimal(12,0))")).write.parquet(f"{folder}/ledger.parquet")
    spark.createDataFrame([], LEDGER_UPDATE_SCHEMA).write.parquet(f"{folder}/ledger_updates.parquet")
    reasons = {r.SEQ_NUMB: r.REASON for r in ledger_jobs.quarantine_ledger_job(spark, folder).collect()}
    assert reasons == {1: "amount_range", 2: "seq_range"}
    loaded = ledger_jobs.load_ledger_job(spark, folder)
    assert [(r.SEQ_NUMB, r.AMT) for r in loaded.collect()] == [(3, Decimal("5.25"))]
    assert [f.dataType for f in loaded.schema] == [f.dataType for f in LEDGER_SCHEMA]


def test_correction_log_names_what_changed(spark):
    ledger = spark.createDataFrame([ledger_row(1, AMT=Decimal("1.00"), TRREMK="a")] * 2, LEDGER_SCHEMA)
    at = dt.datetime(2025, 1, 2)
    updates = spark.createDataFrame(
        [(7, at, *ledger_row(1, AMT=Decimal("2.00"), TRREMK="a")), (9, at, *ledger_row(1, AMT=Decimal("2.00"), TRREMK="")),
         (9, at, *ledger_row(1, AMT=Decimal("2.00"), TRREMK="")), (8, at, *ledger_row(5, AMT=Decimal("3.00"))),
         (10, at, *ledger_row(None, AMT=Decimal("4.00")))],
        LEDGER_UPDATE_SCHEMA,
    )
    log = ledger_reports.correction_log(ledger, updates).orderBy("UPDATE_SEQ").collect()
    assert [(r.UPDATE_SEQ, r.CHANGED, r.OLD_AMT, r.NEW_AMT) for r in log] == [
        (7, ["AMT"], Decimal("1.00"), Decimal("2.00")), (8, None, None, Decimal("3.00")),
        (9, ["TRREMK"], Decimal("2.00"), Decimal("2.00")),
    ]


def test_busiest_statement_is_one_csv_file_in_order(spark):
    remarks = ["plain", 'with "quotes", and comma', "two\nlines", None] * 10
    ledger = spark.createDataFrame([ledger_row(i, TRREMK=t) for i, t in enumerate(remarks)], LEDGER_SCHEMA)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_statement_csv(busiest_account_statement(ledger), folder, "busiest.csv")
    with open(f"{folder}/busiest.csv", encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file)
    assert header[0] == "NO" and [int(r[0]) for r in rows] == list(range(1, 41))
    assert [r[4] for r in rows] == [t or "" for t in remarks]


@pytest.mark.parametrize(("typed", "value"), [(" 123 ", 123), ("123\n", None), ("123\t", None), ("12a", None), ("", None), (None, None)])
def test_form_fields_are_digits_only(spark, typed, value):
    row = spark.createDataFrame([(typed,)], "field string").select(parse_integer("field").alias("value")).first()
    assert row.value == value


def test_a_few_requests_read_only_their_part_of_the_ledger(spark, sf001):
    t = Tables(spark, sf001)
    few = t.requests.where("ACCTNO is not null and JOB_STATUS = 'SUBMITTED'").orderBy("JOB_ID", "NIP").limit(3)
    plan = statement_line_counts(t.ledger, few)._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.index("LeftSemi") :]
    assert re.search(r"DataFilters: \[.*TRACCT#\d+L >= \d+", scan), "account bounds must reach the ledger's scan"
    assert plan.index("REPARTITION_BY_COL") < plan.index("LeftSemi"), "other accounts must go before the shuffle"
