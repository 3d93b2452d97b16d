"""Structured Streaming jobs over arriving files.

Each stream reads new files from a folder, and a ``foreachBatch`` step
reduces every micro-batch to a small per-key summary in a
:class:`~statemint.streaming.batches.BatchLog`. The checkpoint folder
records which batches committed, so a restart neither loses nor repeats
input. The current table is the stored starting state combined with what the
log holds by an order-independent rule (latest ``UPDATE_SEQ`` or
``submitted_at`` wins), so the result does not depend on how input was
split into batches or on the order files arrived in.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemint.config import document_root, stream_folder
from statemint.operators.requests import parse_forms, pending_requests
from statemint.operators.upsert import (
    apply_request_changes,
    combine_request_changes,
    latest_corrections,
    latest_request_changes,
    upsert_transactions,
)
from statemint.plans import fulfil as _fulfil
from statemint.plans import ledger_jobs as _ledger
from statemint.plans import request_jobs as _requests
from statemint.plans.fulfil import REPORT_ROOT, fulfil_requests
from statemint.sources.files import exists
from statemint.sources.schemas import (
    LEDGER_COLUMNS,
    LEDGER_UPDATE_SCHEMA,
    RAW_REQUEST_SCHEMA,
    REQUEST_COLUMNS,
    REQUEST_KEY,
    REQUEST_SCHEMA,
    REQUEST_UPDATE_SCHEMA,
)
from statemint.sources.tables import Tables
from statemint.streaming.batches import BatchLog


def file_stream(spark: SparkSession, schema: T.StructType, folder: str, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of what matches ``pattern`` in ``folder``: single files, and folders of files, as they appear."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make a name without wildcards a pattern too; Spark takes a plain path for a folder.
    return reader.parquet(f"{folder}/{{{pattern}}}")


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def run_to_end(stream: DataFrame, handle, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` when rerun."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- ledger corrections -----------------------------------------------------


def ledger_update_stream(
    spark: SparkSession,
    ledger: DataFrame,
    updates_folder: str,
    pattern: str,
    state: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the ledger current from arriving corrections; returns the current ledger.

    Each batch keeps only its latest correction per key. The result is the
    upsert of the starting ledger with every batch's winners, which picks
    the greatest ``UPDATE_SEQ`` per key whatever order batches came in.
    """
    changes = BatchLog(spark, f"{state}/changes", LEDGER_UPDATE_SCHEMA, latest_corrections)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes.write(batch_id, latest_corrections(batch))

    stream = file_stream(spark, LEDGER_UPDATE_SCHEMA, updates_folder, pattern, files_per_batch)
    run_to_end(stream, handle, f"{state}/checkpoint")
    return upsert_transactions(ledger, changes.read())


def ledger_update_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after streaming in its stored corrections."""
    t = Tables(spark, tables_dir)
    return ledger_update_stream(
        spark, t.ledger, tables_dir, "ledger_updates.parquet", stream_folder(spark, "ledger-stream", tables_dir)
    ).select(*LEDGER_COLUMNS)


# --- request queue changes --------------------------------------------------

def _change_schema() -> T.StructType:
    fields = [T.StructField(k, T.LongType()) for k in REQUEST_KEY]
    for f in REQUEST_SCHEMA.fields:
        if f.name not in REQUEST_KEY:
            fields.append(
                T.StructField(
                    f.name,
                    T.StructType([T.StructField("seq", T.LongType()), T.StructField("v", f.dataType)]),
                )
            )
    return T.StructType(fields)


def request_update_stream(
    spark: SparkSession,
    requests: DataFrame,
    updates_folder: str,
    pattern: str,
    state: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the queue current from arriving partial changes; returns the current queue."""
    changes = BatchLog(spark, f"{state}/changes", _change_schema(), combine_request_changes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes.write(batch_id, latest_request_changes(batch))

    stream = file_stream(spark, REQUEST_UPDATE_SCHEMA, updates_folder, pattern, files_per_batch)
    run_to_end(stream, handle, f"{state}/checkpoint")
    return apply_request_changes(requests, changes.read())


def request_update_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queue after streaming in its stored changes."""
    t = Tables(spark, tables_dir)
    return request_update_stream(
        spark, t.requests, tables_dir, "request_updates.parquet", stream_folder(spark, "request-stream", tables_dir)
    )


# --- request forms ----------------------------------------------------------

_SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("JOB_ID", T.LongType()),
        T.StructField("NIP", T.LongType()),
        T.StructField(
            "w",
            T.StructType(
                [
                    T.StructField("submitted_at", T.TimestampType()),
                    T.StructField("ACCTNO", T.LongType()),
                    T.StructField("START_DATE", T.IntegerType()),
                    T.StructField("END_DATE", T.IntegerType()),
                    T.StructField("TYPE", T.StringType()),
                    T.StructField("REQ_DATE", T.IntegerType()),
                ]
            ),
        ),
    ]
)


def _latest_submission(forms: DataFrame) -> DataFrame:
    return forms.groupBy(*REQUEST_KEY).agg(F.max("w").alias("w"))


def submit_request_stream(
    spark: SparkSession,
    forms_folder: str,
    pattern: str,
    state: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Accept arriving forms into the queue; rejected forms go to a quarantine folder per batch.

    The queue after this run is stored as a new table under ``requests`` in
    the state folder, the newest one last by name, and returned.
    """
    accepted = BatchLog(spark, f"{state}/accepted", _SUBMISSION_SCHEMA, _latest_submission)
    rejected_root = f"{state}/rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        forms = parse_forms(batch)
        forms.where(~F.col("ACCEPTED")).write.mode("overwrite").parquet(_batch_path(rejected_root, batch_id))
        winners = _latest_submission(
            forms.where("ACCEPTED").select(
                *REQUEST_KEY,
                F.struct("submitted_at", "ACCTNO", "START_DATE", "END_DATE", "TYPE", "REQ_DATE").alias("w"),
            )
        )
        accepted.write(batch_id, winners)

    stream = file_stream(spark, RAW_REQUEST_SCHEMA, forms_folder, pattern, files_per_batch)
    run_to_end(stream, handle, f"{state}/checkpoint")
    queue = accepted.read().select(
        *REQUEST_KEY,
        F.col("w.ACCTNO").alias("ACCTNO"),
        F.col("w.START_DATE").alias("START_DATE"),
        F.col("w.END_DATE").alias("END_DATE"),
        F.lit("SUBMITTED").alias("JOB_STATUS"),
        F.col("w.REQ_DATE").alias("REQ_DATE"),
        F.lit(None).cast("string").alias("LINK_DOWNLOAD"),
        F.col("w.TYPE").alias("TYPE"),
    ).select(*REQUEST_COLUMNS)
    stored = f"{state}/requests/{time.time_ns():020d}"
    queue.write.parquet(stored)
    return spark.read.parquet(stored)


def submit_request_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queue built from streaming in the stored request forms."""
    return submit_request_stream(spark, tables_dir, "raw_requests.parquet", stream_folder(spark, "form-stream", tables_dir))


# --- answering requests -----------------------------------------------------

_OUTCOME_SCHEMA = (
    T.StructType().add("JOB_ID", "long").add("NIP", "long").add("JOB_STATUS", "string").add("LINES", "long")
    .add("FORMAT", "string").add("LINK_DOWNLOAD", "string")
)


def fulfil_request_stream(
    spark: SparkSession,
    tables: Tables,
    requests_folder: str,
    pattern: str,
    documents_dir: str,
    state: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Answer requests as they arrive, each once; returns the outcomes so far.

    A request delivered again, in the same batch or a later one, keeps its
    first answer. Each batch's outcomes are stored under ``outcomes`` and its
    answered requests, with their new status and link, under ``requests``. A
    replayed batch prints the time at which it first ran, so that its
    documents come out the same.
    """
    outcomes = BatchLog(spark, f"{state}/outcomes", _OUTCOME_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        answered = outcomes.read(before=batch_id).select(*REQUEST_KEY)
        fresh = pending_requests(batch).dropDuplicates(REQUEST_KEY).join(answered, REQUEST_KEY, "left_anti").checkpoint()
        run = fulfil_requests(spark, tables, documents_dir, _first_run(spark, state, batch_id), requests=fresh)
        answers = run.outcomes.select(*REQUEST_KEY, "JOB_STATUS", "LINK_DOWNLOAD")
        completed = fresh.drop("JOB_STATUS", "LINK_DOWNLOAD").join(answers, REQUEST_KEY).select(*REQUEST_COLUMNS)
        completed.write.mode("overwrite").parquet(_batch_path(f"{state}/requests", batch_id))
        outcomes.write(batch_id, run.outcomes)

    stream = file_stream(spark, REQUEST_SCHEMA, requests_folder, pattern, files_per_batch)
    run_to_end(stream, handle, f"{state}/checkpoint")
    return outcomes.read()


def _first_run(spark: SparkSession, state: str, batch_id: int) -> _dt.datetime:
    """When the batch was first handled; stored, so that a replay sees the same time."""
    path = _batch_path(f"{state}/started", batch_id)
    if not exists(f"{path}/_SUCCESS"):
        now = spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("at"))
        now.write.mode("overwrite").parquet(path)
    micros = spark.read.parquet(path).first()["at"]
    return _dt.datetime.fromtimestamp(micros // 1_000_000, _dt.timezone.utc)


def fulfil_request_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of answering the stored requests as a stream; documents lie at their link paths."""
    return fulfil_request_stream(
        spark, Tables(spark, tables_dir), tables_dir, "requests.parquet",
        document_root(spark, tables_dir) + REPORT_ROOT, stream_folder(spark, "fulfil-stream", tables_dir),
    )


# DuckDB queries of the expected result: a stream's final table equals one batch run over all input.

LEDGER_UPDATE_STREAM_SQL = _ledger.UPSERT_TRANSACTIONS_SQL
REQUEST_UPDATE_STREAM_SQL = _requests.UPSERT_REQUESTS_SQL
SUBMIT_REQUEST_STREAM_SQL = _requests.SUBMIT_REQUEST_STREAM_SQL
FULFIL_REQUEST_STREAM_SQL = _fulfil.FULFIL_REQUESTS_SQL
