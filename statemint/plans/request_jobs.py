"""Request queue jobs: intake, tracking, routing, validation and upserts.

Each ``*_job(spark, tables_dir)`` reads the stored tables from
``tables_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.config import work_folder
from statemint.functions.dates import (
    date_to_yyyymmdd,
    epoch_job_id,
    generated_stamp,
    range_label,
)
from statemint.functions.text import download_link, job_label, normalize_format, report_path
from statemint.operators import requests as R
from statemint.plans import sql as Q
from statemint.operators.upsert import apply_request_changes, latest_request_changes, upsert_requests
from statemint.sources.schemas import REQUEST_COLUMNS, REQUEST_KEY
from statemint.sources.sinks import write_aside
from statemint.sources.tables import Tables

# Public root under which statement documents are linked.
REPORT_ROOT = "/reports"


def scan_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request queue with its declared schema."""
    return Tables(spark, tables_dir).requests


def pending_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests still waiting to be answered."""
    return R.pending_requests(Tables(spark, tables_dir).requests)


def newest_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All requests ranked newest first."""
    return R.newest_requests(Tables(spark, tables_dir).requests)


def lookup_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for the job ids that received updates, as the tracking page finds them."""
    t = Tables(spark, tables_dir)
    return R.lookup_requests(t.requests, t.request_updates.select("JOB_ID"))


def tracking_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff status table of every request."""
    return R.tracking_view(Tables(spark, tables_dir).requests)


def track_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking view of the updated jobs after their updates are applied."""
    t = Tables(spark, tables_dir)
    current = upsert_requests(t.requests, t.request_updates)
    return R.tracking_view(R.lookup_requests(current, t.request_updates.select("JOB_ID")))


def route_by_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's document route."""
    return R.route_by_format(Tables(spark, tables_dir).requests)


def conform_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of every stored request; invalid rows are written to a quarantine folder."""
    checked = R.conform_requests(Tables(spark, tables_dir).requests)
    write_aside(checked.where(~F.col("VALID")), "request-quarantine")
    return checked.select(*REQUEST_KEY, "VALID", "REASON")


def validate_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cannot be answered as asked, with every reason."""
    t = Tables(spark, tables_dir)
    return R.validate_requests(t.requests, t.accounts)


def submit_requests(spark: SparkSession, raw: DataFrame, queue: DataFrame, target: str) -> DataFrame:
    """Store accepted forms into a new copy of the queue at ``target``; quarantine the rest.

    Returns the per-form outcome. Accepted forms are upserted by key with the
    latest ``submitted_at`` winning; an overwritten request keeps its link.
    """
    forms = R.parse_forms(raw)
    write_aside(forms.where(~F.col("ACCEPTED")), "form-quarantine")
    accepted = R.accepted_requests(forms)
    changes = accepted.select(
        *REQUEST_KEY,
        *[
            F.struct(F.col("submitted_at").alias("seq"), F.col(c).alias("v")).alias(c)
            if c != "LINK_DOWNLOAD"
            else F.lit(None).cast("struct<seq:timestamp,v:string>").alias(c)
            for c in REQUEST_COLUMNS
            if c not in REQUEST_KEY
        ],
    )
    apply_request_changes(queue, changes).write.mode("errorifexists").parquet(target)
    return R.submit_requests(raw)


def submit_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed forms turned into stored requests or rejections with a reason."""
    t = Tables(spark, tables_dir)
    return submit_requests(spark, t.raw_requests, t.requests, work_folder(spark, "requests-submitted"))


def assign_job_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted forms with sequential job ids after the largest stored one."""
    t = Tables(spark, tables_dir)
    return R.assign_job_ids(t.raw_requests, t.requests)


def upsert_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queue with its partial updates applied."""
    t = Tables(spark, tables_dir)
    return apply_request_changes(t.requests, latest_request_changes(t.request_updates))


def request_receipt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message each form's requester sees."""
    return R.request_receipt(Tables(spark, tables_dir).raw_requests)


def normalize_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's normalised document format."""
    req = Tables(spark, tables_dir).requests
    return req.select(*REQUEST_KEY, normalize_format("TYPE").alias("FORMAT"))


def range_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's date-range text."""
    req = Tables(spark, tables_dir).requests
    return req.select(*REQUEST_KEY, range_label("START_DATE", "END_DATE").alias("RANGE"))


def download_link_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's visible download link."""
    req = Tables(spark, tables_dir).requests
    return req.select(*REQUEST_KEY, download_link("JOB_STATUS", "LINK_DOWNLOAD").alias("LINK"))


def report_path_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's document path under the report root."""
    req = Tables(spark, tables_dir).requests
    fmt = normalize_format("TYPE")
    return req.select(
        *REQUEST_KEY,
        report_path(REPORT_ROOT, "JOB_ID", "NIP", "ACCTNO", "START_DATE", "END_DATE", fmt).alias("PATH"),
    )


def job_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's run label."""
    req = Tables(spark, tables_dir).requests
    fmt = normalize_format("TYPE")
    return req.select(
        *REQUEST_KEY, job_label("JOB_ID", "NIP", "ACCTNO", "START_DATE", "END_DATE", fmt).alias("LABEL")
    )


def epoch_job_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock-based job id of each distinct submission instant."""
    raw = Tables(spark, tables_dir).raw_requests
    return raw.select("submitted_at").distinct().select("submitted_at", epoch_job_id("submitted_at").alias("JOB_ID"))


def date_to_yyyymmdd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC submission day of each distinct submission instant."""
    raw = Tables(spark, tables_dir).raw_requests
    return raw.select("submitted_at").distinct().select("submitted_at", date_to_yyyymmdd("submitted_at").alias("REQ_DATE"))


def generated_stamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'Generated:' stamp for each distinct update instant."""
    upd = Tables(spark, tables_dir).request_updates
    return upd.select("UPDATED_AT").distinct().select("UPDATED_AT", generated_stamp("UPDATED_AT").alias("STAMP"))


# DuckDB queries stating the expected result of the jobs above.
_REQ_COLS = ", ".join(REQUEST_COLUMNS)
_RANGE = "coalesce(CAST(START_DATE AS VARCHAR), '-') || ' - ' || coalesce(CAST(END_DATE AS VARCHAR), '-')"
_LINK = "CASE WHEN JOB_STATUS = 'COMPLETED' AND length(LINK_DOWNLOAD) > 0 THEN LINK_DOWNLOAD ELSE '-' END"
_TRACKING = f"JOB_ID, NIP, ACCTNO, {_RANGE} AS RANGE, JOB_STATUS, TYPE, {_LINK} AS LINK"

SCAN_REQUESTS_SQL = f"SELECT {_REQ_COLS} FROM requests"
PENDING_REQUESTS_SQL = f"SELECT {_REQ_COLS} FROM requests WHERE JOB_STATUS = 'SUBMITTED'"
NEWEST_REQUESTS_SQL = f"SELECT CAST(row_number() OVER (ORDER BY JOB_ID DESC, NIP) AS BIGINT) AS RANK, {_REQ_COLS} FROM requests"
LOOKUP_REQUESTS_SQL = """
SELECT JOB_ID, NIP, ACCTNO, START_DATE, END_DATE, JOB_STATUS, LINK_DOWNLOAD, TYPE FROM requests
WHERE JOB_ID IN (SELECT JOB_ID FROM request_updates)
"""
TRACKING_VIEW_SQL = f"SELECT {_TRACKING} FROM requests"
TRACK_REQUESTS_SQL = f"SELECT {_TRACKING} FROM {Q.REQUEST_STATE} WHERE JOB_ID IN (SELECT JOB_ID FROM request_updates)"
UPSERT_REQUESTS_SQL = f"SELECT {_REQ_COLS} FROM {Q.REQUEST_STATE}"
ROUTE_BY_FORMAT_SQL = f"""
SELECT JOB_ID, NIP, CASE WHEN {Q.fmt()} IN ('PDF', 'CSV') THEN {Q.fmt()} ELSE 'INVALID' END AS ROUTE FROM requests
"""
CONFORM_REQUESTS_SQL = """
SELECT JOB_ID, NIP, REASON IS NULL AS VALID, REASON FROM (
  SELECT JOB_ID, NIP, CASE WHEN JOB_ID IS NULL OR NIP IS NULL THEN 'null_key' WHEN length(TYPE) > 3 THEN 'type_length' END AS REASON
  FROM requests)
"""
VALIDATE_REQUESTS_SQL = f"""
SELECT * FROM (
  SELECT JOB_ID, NIP, list_filter([
    CASE WHEN {Q.ordinal('START_DATE')} IS NULL THEN 'start_date' END,
    CASE WHEN {Q.ordinal('END_DATE')} IS NULL THEN 'end_date' END,
    CASE WHEN {Q.ordinal('START_DATE')} IS NOT NULL AND {Q.ordinal('END_DATE')} IS NOT NULL AND START_DATE > END_DATE THEN 'reversed' END,
    CASE WHEN ACCTNO IS NULL OR ACCTNO NOT IN (SELECT ACCTNO FROM accounts WHERE ACCTNO IS NOT NULL) THEN 'account' END,
    CASE WHEN {Q.fmt()} NOT IN ('PDF', 'CSV') THEN 'format' END], lambda x: x IS NOT NULL) AS REASONS
  FROM requests)
WHERE len(REASONS) > 0
"""
_FORM_OK = f"({Q.form_reason()}) IS NULL"
SUBMIT_REQUESTS_SQL = f"""
SELECT submitted_at, {Q.epoch_ms('submitted_at')} AS JOB_ID,
  CASE WHEN {_FORM_OK} THEN {Q.int_field('nip')} END AS NIP,
  CASE WHEN {_FORM_OK} THEN {Q.int_field('acctno')} END AS ACCTNO,
  CASE WHEN {_FORM_OK} THEN CAST({Q.int_field('start_date')} AS INTEGER) END AS START_DATE,
  CASE WHEN {_FORM_OK} THEN CAST({Q.int_field('end_date')} AS INTEGER) END AS END_DATE,
  CASE WHEN {_FORM_OK} THEN {Q.fmt('type')} END AS TYPE,
  CASE WHEN {_FORM_OK} THEN 'SUBMITTED' END AS JOB_STATUS,
  {Q.utc_yyyymmdd('submitted_at')} AS REQ_DATE,
  {_FORM_OK} AS ACCEPTED,
  {Q.form_reason()} AS REASON
FROM raw_requests
"""
REQUEST_RECEIPT_SQL = f"""
SELECT submitted_at, nip,
  CASE WHEN {_FORM_OK} THEN 'NIP ' || nip || ' successfully requested document (' || {Q.fmt('type')}
       || '). Your job ID is ' || CAST({Q.epoch_ms('submitted_at')} AS VARCHAR) || '.'
       ELSE 'Error: invalid ' || {Q.form_reason()} END AS RECEIPT
FROM raw_requests
"""
ASSIGN_JOB_IDS_SQL = f"""
SELECT submitted_at, nip, acctno, start_date, end_date, type,
  CAST((SELECT coalesce(max(JOB_ID), 0) FROM requests)
       + row_number() OVER (ORDER BY submitted_at, nip NULLS FIRST, acctno NULLS FIRST, start_date NULLS FIRST,
                                     end_date NULLS FIRST, type NULLS FIRST) AS BIGINT) AS JOB_ID
FROM (SELECT DISTINCT submitted_at, nip, acctno, start_date, end_date, type FROM raw_requests WHERE {_FORM_OK})
"""
SUBMIT_REQUEST_STREAM_SQL = f"""
SELECT JOB_ID, NIP, w.ACCTNO AS ACCTNO, w.START_DATE AS START_DATE, w.END_DATE AS END_DATE,
  'SUBMITTED' AS JOB_STATUS, w.REQ_DATE AS REQ_DATE, CAST(NULL AS VARCHAR) AS LINK_DOWNLOAD, w.TYPE AS TYPE
FROM (
  SELECT JOB_ID, NIP, max({{'submitted_at': submitted_at, 'ACCTNO': ACCTNO, 'START_DATE': START_DATE,
                           'END_DATE': END_DATE, 'TYPE': TYPE, 'REQ_DATE': REQ_DATE}}) AS w
  FROM ({SUBMIT_REQUESTS_SQL}) WHERE ACCEPTED GROUP BY JOB_ID, NIP)
"""
NORMALIZE_FORMAT_SQL = f"SELECT JOB_ID, NIP, {Q.fmt()} AS FORMAT FROM requests"
RANGE_LABEL_SQL = f"SELECT JOB_ID, NIP, {_RANGE} AS RANGE FROM requests"
DOWNLOAD_LINK_SQL = f"SELECT JOB_ID, NIP, {_LINK} AS LINK FROM requests"
REPORT_PATH_SQL = f"SELECT JOB_ID, NIP, {Q.report_link(REPORT_ROOT).replace('FORMAT', Q.fmt())} AS PATH FROM requests"
JOB_LABEL_SQL = f"""
SELECT JOB_ID, NIP, CAST(JOB_ID AS VARCHAR) || '_' || CAST(NIP AS VARCHAR) || '_' || CAST(ACCTNO AS VARCHAR) || '_'
  || CAST(START_DATE AS VARCHAR) || '_' || CAST(END_DATE AS VARCHAR) || '_' || {Q.fmt()} AS LABEL FROM requests
"""
EPOCH_JOB_ID_SQL = f"SELECT DISTINCT submitted_at, {Q.epoch_ms('submitted_at')} AS JOB_ID FROM raw_requests"
DATE_TO_YYYYMMDD_SQL = f"SELECT DISTINCT submitted_at, {Q.utc_yyyymmdd('submitted_at')} AS REQ_DATE FROM raw_requests"
GENERATED_STAMP_SQL = """
SELECT DISTINCT UPDATED_AT,
  'Generated: ' || strftime(CAST(to_timestamp(floor(epoch_us(UPDATED_AT) / 1000000)) AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS STAMP
FROM request_updates
"""
