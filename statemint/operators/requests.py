"""The statement request queue: intake of forms, tracking, routing and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.functions.dates import is_real_yyyymmdd, range_label
from statemint.functions.forms import form_fields, receipt_text
from statemint.functions.text import (
    DOCUMENT_FORMATS,
    SUBMITTED,
    download_link,
    normalize_format,
    route_for_format,
)
from statemint.operators.numbering import number_rows
from statemint.sources.schemas import REQUEST_COLUMNS, REQUEST_KEY, RAW_REQUEST_SCHEMA

_BIGINT_MAX = 2**63 - 1
RAW_COLUMNS = [f.name for f in RAW_REQUEST_SCHEMA.fields]


def pending_requests(req: DataFrame) -> DataFrame:
    """Requests whose status is exactly ``SUBMITTED``."""
    return req.where(F.col("JOB_STATUS") == F.lit(SUBMITTED))


def newest_requests(req: DataFrame, k: int | None = None) -> DataFrame:
    """Requests newest first (``JOB_ID`` descending, then ``NIP``) with ``RANK``; top ``k`` when given."""
    keyed = req.withColumn("_newest_first", -F.col("JOB_ID"))
    ranked = number_rows(keyed, [], ["_newest_first", "NIP"], name="RANK").drop("_newest_first")
    if k is not None:
        ranked = ranked.where(F.col("RANK") <= F.lit(k))
    return ranked.select("RANK", *REQUEST_COLUMNS)


def lookup_requests(req: DataFrame, job_ids: DataFrame) -> DataFrame:
    """Requests whose ``JOB_ID`` is among ``job_ids`` (a one-column table); every requester of an id."""
    ids = job_ids.select(F.col(job_ids.columns[0]).alias("JOB_ID")).where(F.col("JOB_ID").isNotNull())
    return req.join(ids.distinct(), "JOB_ID", "left_semi").select(
        *[c for c in REQUEST_COLUMNS if c != "REQ_DATE"]
    )


def tracking_view(req: DataFrame) -> DataFrame:
    """The status table shown to staff; the link only for completed requests."""
    return req.select(
        *REQUEST_KEY,
        "ACCTNO",
        range_label("START_DATE", "END_DATE").alias("RANGE"),
        "JOB_STATUS",
        "TYPE",
        download_link("JOB_STATUS", "LINK_DOWNLOAD").alias("LINK"),
    )


def route_by_format(req: DataFrame) -> DataFrame:
    """``ROUTE`` PDF, CSV or INVALID by case-insensitive document type (absent means PDF)."""
    return req.select(*REQUEST_KEY, route_for_format(normalize_format("TYPE")).alias("ROUTE"))


def conform_requests(req: DataFrame) -> DataFrame:
    """``VALID`` and ``REASON`` (``null_key``, ``type_length``) of every stored request."""
    reason = F.when(F.col("JOB_ID").isNull() | F.col("NIP").isNull(), F.lit("null_key")).when(
        F.length("TYPE") > 3, F.lit("type_length")
    )
    return req.withColumn("REASON", reason).withColumn("VALID", F.col("REASON").isNull())


# Reasons a stored request cannot be answered as asked, in reporting order.
REQUEST_PROBLEMS = ("start_date", "end_date", "reversed", "account", "format")


def validate_requests(req: DataFrame, acct: DataFrame) -> DataFrame:
    """Requests with at least one problem and ``REASONS`` listing every one."""
    known = acct.select("ACCTNO").where(F.col("ACCTNO").isNotNull()).distinct().withColumn("_known", F.lit(True))
    with_account = req.where(F.col("ACCTNO").isNotNull()).join(known, "ACCTNO", "left").unionByName(
        req.where(F.col("ACCTNO").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    )
    start_ok = is_real_yyyymmdd("START_DATE")
    end_ok = is_real_yyyymmdd("END_DATE")
    flags = [
        F.when(~start_ok, F.lit("start_date")),
        F.when(~end_ok, F.lit("end_date")),
        F.when(start_ok & end_ok & (F.col("START_DATE") > F.col("END_DATE")), F.lit("reversed")),
        F.when(F.col("_known").isNull(), F.lit("account")),
        F.when(~normalize_format("TYPE").isin(*DOCUMENT_FORMATS), F.lit("format")),
    ]
    return (
        with_account.withColumn("REASONS", F.filter(F.array(*flags), lambda x: x.isNotNull()))
        .where(F.size("REASONS") > 0)
        .select(*REQUEST_KEY, "REASONS")
    )


def parse_forms(raw: DataFrame) -> DataFrame:
    """Typed request forms: parsed request columns, ``ACCEPTED`` and the first failing check.

    The form's own text fields are kept as ``form_<field>`` (column names
    are case-insensitive, so ``acctno`` and ``ACCTNO`` cannot coexist).
    """
    f = form_fields()
    accepted = f["reason"].isNull()
    return raw.select(
        "submitted_at",
        *[F.col(c).alias(f"form_{c}") for c in RAW_COLUMNS if c != "submitted_at"],
        f["job_id"].alias("JOB_ID"),
        F.when(accepted, f["nip"]).alias("NIP"),
        F.when(accepted, f["acctno"]).alias("ACCTNO"),
        F.when(accepted, f["start"]).alias("START_DATE"),
        F.when(accepted, f["end"]).alias("END_DATE"),
        F.when(accepted, f["type"]).alias("TYPE"),
        F.when(accepted, F.lit(SUBMITTED)).alias("JOB_STATUS"),
        f["req_date"].alias("REQ_DATE"),
        accepted.alias("ACCEPTED"),
        f["reason"].alias("REASON"),
    )


def submit_requests(raw: DataFrame) -> DataFrame:
    """One row per form: the request it becomes, or NULL request fields and a reason."""
    return parse_forms(raw).select(
        "submitted_at", "JOB_ID", "NIP", "ACCTNO", "START_DATE", "END_DATE", "TYPE",
        "JOB_STATUS", "REQ_DATE", "ACCEPTED", "REASON",
    )


def accepted_requests(forms: DataFrame) -> DataFrame:
    """Accepted forms as queue rows, one per key: the latest ``submitted_at`` wins.

    ``forms`` is the output of :func:`parse_forms`. The winner per key is a
    max over a struct led by ``submitted_at``, which Spark pre-aggregates
    map-side, so a requester who submits most forms never lands in one task
    with all of them.
    """
    latest = (
        forms.where("ACCEPTED")
        .groupBy(*REQUEST_KEY)
        .agg(
            F.max(
                F.struct("submitted_at", "ACCTNO", "START_DATE", "END_DATE", "TYPE", "REQ_DATE")
            ).alias("w")
        )
    )
    return latest.select(
        *REQUEST_KEY,
        F.col("w.ACCTNO").alias("ACCTNO"),
        F.col("w.START_DATE").alias("START_DATE"),
        F.col("w.END_DATE").alias("END_DATE"),
        F.lit(SUBMITTED).alias("JOB_STATUS"),
        F.col("w.REQ_DATE").alias("REQ_DATE"),
        F.lit(None).cast("string").alias("LINK_DOWNLOAD"),
        F.col("w.TYPE").alias("TYPE"),
        F.col("w.submitted_at").alias("submitted_at"),
    )


def request_receipt(raw: DataFrame) -> DataFrame:
    """The confirmation or error text a requester sees for each form."""
    f = form_fields()
    return raw.select(
        "submitted_at", "nip", receipt_text(F.col("nip"), f["type"], f["job_id"], f["reason"]).alias("RECEIPT")
    )


def assign_job_ids(raw: DataFrame, req: DataFrame) -> DataFrame:
    """Accepted distinct forms with increasing ``JOB_ID`` after the largest stored one.

    Ranked by ``submitted_at`` then the form's text fields (NULL first); the
    job fails rather than wrap past the bigint range.
    """
    text = [c for c in RAW_COLUMNS if c != "submitted_at"]
    accepted = (
        parse_forms(raw)
        .where("ACCEPTED")
        .select("submitted_at", *[F.col(f"form_{c}").alias(c) for c in text])
        .distinct()
    )
    top = req.agg(F.max("JOB_ID").alias("m")).first()["m"] or 0
    ranked = number_rows(accepted, [], RAW_COLUMNS, name="_rank")
    headroom = F.lit(_BIGINT_MAX - top)
    job_id = F.when(
        F.col("_rank") <= headroom, F.lit(top) + F.col("_rank")
    ).otherwise(F.raise_error(F.lit("job id would exceed the bigint range")).cast("bigint"))
    return ranked.select(*RAW_COLUMNS, job_id.alias("JOB_ID"))
