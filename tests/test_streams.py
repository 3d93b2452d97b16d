"""Streams give the batch result however input is split, including after a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from statemint.operators.requests import accepted_requests, parse_forms
from statemint.operators.statements import request_outcomes
from statemint.operators.upsert import latest_corrections, upsert_requests, upsert_transactions
from statemint.sources.tables import Tables
from statemint.streaming import balances as B
from statemint.streaming import jobs as ST
from statemint.streaming.batches import BatchLog

from .compare import assert_same, spark_rows


def _split(df, folder, name, parts):
    """Deliver ``df`` as ``parts`` single Parquet files into ``folder``, as an upstream system would."""
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=3)):
        written = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        piece.coalesce(1).write.mode("overwrite").parquet(written)
        part = next(f for f in os.listdir(written) if f.endswith(".parquet"))
        os.replace(os.path.join(written, part), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_request_updates_stream_restart_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    updates = t.request_updates
    first, second = updates.randomSplit([0.5, 0.5], seed=11)
    _split(first, inbox, "changes-a", 3)
    state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    ST.request_update_stream(spark, t.requests, inbox, "changes-*", state, files_per_batch=1)
    # The stream stops; more changes arrive (out of UPDATE_SEQ order); it restarts from its checkpoint.
    _split(second, inbox, "changes-b", 2)
    resumed = ST.request_update_stream(spark, t.requests, inbox, "changes-*", state, files_per_batch=2)
    assert spark_rows(resumed) == spark_rows(upsert_requests(t.requests, updates))


def test_ledger_updates_stream_restart_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = t.ledger_updates.randomSplit([0.6, 0.4], seed=5)
    _split(second, inbox, "fix-a", 2)  # newer and older corrections arrive in either order
    state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    ST.ledger_update_stream(spark, t.ledger, inbox, "fix-*", state, files_per_batch=1)
    _split(first, inbox, "fix-b", 2)
    resumed = ST.ledger_update_stream(spark, t.ledger, inbox, "fix-*", state, files_per_batch=1)
    assert spark_rows(resumed) == spark_rows(upsert_transactions(t.ledger, t.ledger_updates))


def test_form_stream_restart_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = t.raw_requests
    late, early = raw.randomSplit([0.3, 0.7], seed=2)
    _split(late, inbox, "forms-a", 2)
    state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    ST.submit_request_stream(spark, inbox, "forms-*", state, files_per_batch=1)
    _split(early, inbox, "forms-b", 2)
    resumed = ST.submit_request_stream(spark, inbox, "forms-*", state, files_per_batch=1)
    batch = accepted_requests(parse_forms(raw)).drop("submitted_at")
    assert spark_rows(resumed) == spark_rows(batch.select(*resumed.columns))
    rejected = spark.read.parquet(f"{state}/rejected").count()
    assert rejected == parse_forms(raw).where(~F.col("ACCEPTED")).count()
    stored = sorted(os.listdir(f"{state}/requests"))
    assert len(stored) == 2
    assert spark_rows(spark.read.parquet(f"{state}/requests/{stored[-1]}")) == spark_rows(resumed)


def _documents(folder):
    return {name: open(os.path.join(folder, name), "rb").read() for name in os.listdir(folder)}


def test_requests_are_answered_once_and_a_replay_leaves_the_same_documents(spark, odd):
    t = Tables(spark, odd)
    asked = t.requests.where("JOB_STATUS = 'SUBMITTED'").dropDuplicates(["JOB_ID", "NIP"])
    inbox, reports = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    _split(asked, inbox, "asked-a", 1)
    first = spark_rows(ST.fulfil_request_stream(spark, t, inbox, "asked-*", reports, state))
    assert sum(first.values()) == asked.count()
    documents = _documents(reports)
    assert documents
    # The stream stops after its work but before it notes the batch as done, so the batch is replayed.
    for name in os.listdir(f"{state}/checkpoint/commits"):
        os.remove(f"{state}/checkpoint/commits/{name}")
    _split(asked, inbox, "asked-b", 1)  # every request is delivered again
    again = ST.fulfil_request_stream(spark, t, inbox, "asked-*", reports, state)
    assert spark_rows(again) == first
    assert _documents(reports) == documents
    stored = spark.read.parquet(f"{state}/requests")
    assert spark_rows(stored.select("JOB_ID", "NIP", "JOB_STATUS", "LINK_DOWNLOAD")) == spark_rows(
        again.select("JOB_ID", "NIP", "JOB_STATUS", "LINK_DOWNLOAD")
    )


STREAMED = {
    "ledger_updates": (ST.ledger_update_stream_job, ST.LEDGER_UPDATE_STREAM_SQL),
    "request_updates": (ST.request_update_stream_job, ST.REQUEST_UPDATE_STREAM_SQL),
    "raw_requests": (ST.submit_request_stream_job, ST.SUBMIT_REQUEST_STREAM_SQL),
    "requests": (ST.fulfil_request_stream_job, ST.FULFIL_REQUEST_STREAM_SQL),
}


@pytest.mark.parametrize("table", STREAMED)
def test_a_table_of_several_files_streams_like_one_file(spark, odd, tmp_path, table):
    for name in os.listdir(odd):
        os.symlink(os.path.join(odd, name), tmp_path / name)
    os.remove(tmp_path / f"{table}.parquet")
    spark.read.parquet(f"{odd}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    job, sql = STREAMED[table]
    assert_same(job(spark, str(tmp_path)), sql, odd)


def test_a_long_stream_reads_one_snapshot_and_few_summaries(spark, tmp_path):
    def summary(batch):
        rows = [(batch, batch % 7, 2024360, 1, 1)]
        return spark.createDataFrame(rows, "UPDATE_SEQ long, TRACCT long, TRDATE int, TRTIME int, SEQ_NUMB long")

    schema = summary(0).schema
    log = BatchLog(spark, str(tmp_path / "log"), schema, latest_corrections, fold_after=4)
    for batch in range(30):
        log.write(batch, summary(batch))
    assert len(log._sources(None)) <= 6
    assert {r.TRACCT: r.UPDATE_SEQ for r in log.read().collect()} == {b % 7: b for b in range(23, 30)}
    # A batch that runs again finds what was known before it, and replaces its own summary.
    assert log.read(before=29).agg(F.max("UPDATE_SEQ")).first()[0] == 28
    log.write(29, summary(99))
    assert log.read().agg(F.max("UPDATE_SEQ")).first()[0] == 99
    # A snapshot that a crash left unfinished changes nothing.
    known = spark_rows(log.read())
    newest = sorted(os.listdir(tmp_path / "log-snapshots"))[-1]
    os.remove(tmp_path / "log-snapshots" / newest / "_SUCCESS")
    assert spark_rows(log.read()) == known


def test_daily_figures_stay_current_and_count_lines(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    first, second = t.ledger_updates.randomSplit([0.5, 0.5], seed=8)
    _split(second, inbox, "fix-a", 2)
    B.daily_balance_stream(spark, t.ledger, inbox, "fix-*", state)
    # The last batch runs again after a crash, and older corrections arrive late.
    for name in os.listdir(f"{state}/checkpoint/commits"):
        os.remove(f"{state}/checkpoint/commits/{name}")
    _split(first.unionByName(second.limit(50)), inbox, "fix-b", 3)
    # The ledger is not counted again.
    monkeypatch.setattr(B, "daily_figures", None)
    found = B.daily_balance_stream(spark, t.ledger, inbox, "fix-*", state, files_per_batch=1)
    assert_same(found, B.DAILY_BALANCE_STREAM_SQL, sf001)
    # Outcomes from stored figures equal those from the corrected ledger, and read no ledger row.
    daily = B.stored_figures(spark, state)
    from_figures = request_outcomes(None, t.requests, daily=daily)
    assert spark_rows(from_figures) == spark_rows(request_outcomes(upsert_transactions(t.ledger, t.ledger_updates), t.requests))
