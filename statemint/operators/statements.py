"""Statements for a whole table of requests at once.

A request asks for one account's ledger rows from ``START_DATE`` to
``END_DATE``. Instead of a range join, each request is expanded to the
ledger days it covers (clipped to the ledger's own span), which turns the
match into an equi-join on ``(account, day)``. That join shuffles on both
columns, so the busiest account's rows spread over its 30 days and AQE can
split any day that is still too large. Only the requested part of the ledger
is touched: the outermost requested accounts and days are literal bounds that
reach the Parquet scan. Line counts shuffle just the keys of requested
account days, and the small count table is joined to the requests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemint.functions.dates import ordinal_to_date, yyyymmdd_to_ordinal
from statemint.functions.text import (
    COMPLETED,
    DOCUMENT_FORMATS,
    FAILED,
    NO_DATA,
    csv_record,
    normalize_format,
)
from statemint.operators.ledger import STATEMENT_SOURCE_COLUMNS, statement_columns
from statemint.operators.numbering import number_rows
from statemint.sources.schemas import LEDGER_KEY, REQUEST_KEY

# Lines per PDF page: the first page also carries the customer block.
FIRST_PAGE_LINES = 25
PAGE_LINES = 40
# Requested account days that are broadcast to the ledger's tasks (about 10 MB); more are joined by a shuffle.
BROADCAST_DAYS = 200_000


@dataclass(frozen=True)
class LedgerSpan:
    """The smallest and largest posting date of a ledger and whether all are real days."""

    first: int | None
    last: int | None
    all_real_days: bool


def ledger_span(tx: DataFrame) -> LedgerSpan:
    """One pass over the ``TRDATE`` column: its bounds and whether every value is a real day."""
    row = tx.agg(
        F.min("TRDATE").alias("first"),
        F.max("TRDATE").alias("last"),
        F.max((ordinal_to_date("TRDATE").isNull() & F.col("TRDATE").isNotNull()).cast("int")).alias("bad"),
    ).first()
    return LedgerSpan(row["first"], row["last"], not row["bad"])


def with_bounds(req: DataFrame) -> DataFrame:
    """Add ``START_ORD``/``END_ORD`` (``yyyyDDD``; NULL for a bound that is not a real 8-digit date)."""
    return req.withColumn("START_ORD", yyyymmdd_to_ordinal("START_DATE")).withColumn(
        "END_ORD", yyyymmdd_to_ordinal("END_DATE")
    )


def bounds_valid() -> Column:
    return F.col("START_ORD").isNotNull() & F.col("END_ORD").isNotNull()


def request_days(req: DataFrame, span: LedgerSpan, keep: Sequence[str] = REQUEST_KEY) -> DataFrame:
    """``(*keep, ACCTNO, TRDATE)`` for every ledger day a request covers.

    Only requests with valid bounds and an account expand; a reversed range
    expands to nothing. When every ledger date is a real day the expansion
    walks calendar days, otherwise every integer between the clipped bounds,
    so the match is exactly ``TRDATE BETWEEN START_ORD AND END_ORD``.
    """
    if span.first is None:
        return req.where(F.lit(False)).select(*keep, "ACCTNO", F.lit(0).alias("TRDATE"))
    b = with_bounds(req) if "START_ORD" not in req.columns else req
    lo = F.greatest(F.col("START_ORD"), F.lit(span.first))
    hi = F.least(F.col("END_ORD"), F.lit(span.last))
    if span.all_real_days:
        days = F.transform(
            F.sequence(ordinal_to_date(lo), ordinal_to_date(hi), F.expr("INTERVAL 1 DAY")),
            lambda d: (F.year(d) * 1000 + F.dayofyear(d)).cast("int"),
        )
    else:
        days = F.sequence(lo, hi)
    return (
        b.where(bounds_valid() & F.col("ACCTNO").isNotNull() & (lo <= hi))
        .select(*keep, "ACCTNO", F.explode(days).alias("TRDATE"))
    )


def requested_ledger(tx: DataFrame, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ledger between the outermost requested accounts and days, and ``days`` ready to join it.

    One pass over the requests finds the bounds and counts the days, so the
    days are only broadcast when their real number is small.
    """
    b = days.agg(
        F.min("ACCTNO").alias("a"), F.max("ACCTNO").alias("z"),
        F.min("TRDATE").alias("first"), F.max("TRDATE").alias("last"), F.count(F.lit(1)).alias("n"),
    ).first()
    inside = F.col("TRACCT").between(b["a"], b["z"]) & F.col("TRDATE").between(b["first"], b["last"])
    return tx.where(inside), days.hint("broadcast" if b["n"] <= BROADCAST_DAYS else "merge")


def daily_line_counts(tx: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct ledger rows of each requested ``(TRACCT, TRDATE)``; copies share a key, so keys are counted."""
    wanted = days.select(F.col("ACCTNO").alias("TRACCT"), "TRDATE")
    return (
        tx.select(*LEDGER_KEY)
        .join(wanted, ["TRACCT", "TRDATE"], "left_semi")
        # By the whole key, so that no busy account or day meets in one task.
        .repartition(*LEDGER_KEY)
        .distinct()
        .groupBy("TRACCT", "TRDATE")
        .agg(F.count(F.lit(1)).alias("DAY_LINES"))
    )


def statement_line_counts(
    tx: DataFrame, req: DataFrame, span: LedgerSpan | None = None, daily: DataFrame | None = None
) -> DataFrame:
    """``LINES`` per request, zero included (invalid bounds, reversed ranges, unknown accounts).

    With ``daily``, stored counts ``(TRACCT, TRDATE, LINES)`` of the current ledger, no ledger row is read.
    """
    if daily is None:
        tx, days = requested_ledger(tx, request_days(req, span or ledger_span(tx)))
        counts = daily_line_counts(tx, days)
    else:
        daily, days = requested_ledger(daily, request_days(req, span or ledger_span(daily)))
        counts = daily.select("TRACCT", "TRDATE", F.col("LINES").alias("DAY_LINES"))
    per_request = (
        days.join(counts.withColumnRenamed("TRACCT", "ACCTNO"), ["ACCTNO", "TRDATE"])
        .groupBy(*REQUEST_KEY)
        .agg(F.sum("DAY_LINES").alias("LINES"))
    )
    return (
        req.select(*REQUEST_KEY)
        .join(per_request, REQUEST_KEY, "left")
        .select(*REQUEST_KEY, F.coalesce("LINES", F.lit(0)).cast("bigint").alias("LINES"))
    )


def request_outcomes(
    tx: DataFrame, req: DataFrame, span: LedgerSpan | None = None, daily: DataFrame | None = None
) -> DataFrame:
    """``FORMAT``, ``LINES`` and ``OUTCOME`` of every request, by the fixed failure precedence.

    FAILED for a missing or impossible bound (``LINES`` NULL), then NO_DATA
    for no lines, then FAILED for a format other than PDF or CSV, else
    COMPLETED. Other request columns are carried through. ``daily`` is as in
    :func:`statement_line_counts`.
    """
    b = with_bounds(req).withColumn("FORMAT", normalize_format("TYPE"))
    counts = statement_line_counts(tx, b, span, daily)
    joined = b.join(counts, REQUEST_KEY, "left")
    lines = F.when(bounds_valid(), F.col("LINES")).cast("bigint")
    outcome = (
        F.when(~bounds_valid(), F.lit(FAILED))
        .when(F.col("LINES") == 0, F.lit(NO_DATA))
        .when(~F.col("FORMAT").isin(*DOCUMENT_FORMATS), F.lit(FAILED))
        .otherwise(F.lit(COMPLETED))
    )
    return joined.withColumn("OUTCOME", outcome).withColumn("LINES", lines)


def empty_requests(tx: DataFrame, req: DataFrame) -> DataFrame:
    """Requests with valid bounds that match no ledger row; all nine columns."""
    counts = statement_line_counts(tx, req)
    return (
        with_bounds(req)
        .where(bounds_valid())
        .join(counts.where(F.col("LINES") == 0).select(*REQUEST_KEY), REQUEST_KEY, "left_semi")
        .drop("START_ORD", "END_ORD")
    )


def statement_lines(
    tx: DataFrame,
    req: DataFrame,
    span: LedgerSpan | None = None,
    with_total: bool = False,
    columns: Sequence[str] = STATEMENT_SOURCE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Numbered ledger rows of every request: request key, ``NO`` and the ledger's ``columns``.

    Ledger copies are removed inside the numbering shuffle; a ledger row in
    several overlapping requests appears once in each. ``columns`` must hold
    the ledger key; ``keep`` names request columns to carry along.
    """
    tx, days = requested_ledger(tx, request_days(req, span or ledger_span(tx), [*REQUEST_KEY, *keep]))
    matched = days.join(
        tx.select(*columns).withColumnRenamed("TRACCT", "ACCTNO"), ["ACCTNO", "TRDATE"]
    ).withColumnRenamed("ACCTNO", "TRACCT")
    return number_rows(
        matched.select(*REQUEST_KEY, *keep, *columns),
        REQUEST_KEY,
        LEDGER_KEY[1:],
        name="NO",
        total="LINES" if with_total else None,
        distinct=True,
    )


def batch_statements(tx: DataFrame, req: DataFrame) -> DataFrame:
    """Formatted statement lines of every request, numbered per request."""
    lines = statement_lines(tx, req)
    return lines.select(*REQUEST_KEY, "NO", *statement_columns())


def page_of(no: Column | str, first: int = FIRST_PAGE_LINES, per_page: int = PAGE_LINES) -> Column:
    """Page of line ``no``: page 1 holds ``first`` lines, later pages ``per_page``."""
    no = F.col(no) if isinstance(no, str) else no
    return F.when(no <= first, F.lit(1)).otherwise(
        F.lit(2) + F.floor((no - first - 1) / per_page)
    ).cast("int")


def paginate_lines(
    tx: DataFrame, req: DataFrame, first: int = FIRST_PAGE_LINES, per_page: int = PAGE_LINES
) -> DataFrame:
    """Page of every statement line and the statement's page count."""
    lines = statement_lines(tx, req, with_total=True, columns=LEDGER_KEY)
    return lines.select(
        *REQUEST_KEY,
        "NO",
        page_of("NO", first, per_page).alias("PAGE"),
        page_of("LINES", first, per_page).alias("PAGES"),
    )


def statement_csv_lines(tx: DataFrame, req: DataFrame) -> DataFrame:
    """The CSV text record of every statement line."""
    lines = statement_lines(tx, req)
    return lines.select(*REQUEST_KEY, "NO", csv_record(F.col("NO"), *statement_columns()).alias("RECORD"))


def statement_disclosures(tx: DataFrame, req: DataFrame, acct: DataFrame) -> DataFrame:
    """Who received which account's data: one row per account and requester with a delivered ledger row.

    Delivered statements are ``COMPLETED`` requests with valid bounds.
    Requests for the same period are folded first; a ledger row in several
    overlapping statements counts once in ``LINES_SEEN``. ``CIFNO`` is NULL
    for an unknown account or owner.
    """
    who, period = ["ACCTNO", "NIP"], ["START_ORD", "END_ORD"]
    delivered = with_bounds(req.where(F.col("JOB_STATUS") == COMPLETED)).groupBy(*who, *period).agg(
        F.count(F.lit(1)).alias("REQUESTS"), F.min("REQ_DATE").alias("FIRST"), F.max("REQ_DATE").alias("LAST")
    )
    tx, days = requested_ledger(tx, request_days(delivered, ledger_span(tx), ["NIP", *period, "REQUESTS", "FIRST", "LAST"]))
    seen = days.join(daily_line_counts(tx, days).withColumnRenamed("TRACCT", "ACCTNO"), ["ACCTNO", "TRDATE"])
    lines = (
        seen.groupBy(*who, "TRDATE").agg(F.max("DAY_LINES").alias("DAY_LINES"))
        .groupBy(*who).agg(F.sum("DAY_LINES").alias("LINES_SEEN"))
    )
    statements = seen.select(*who, *period, "REQUESTS", "FIRST", "LAST").distinct().groupBy(*who).agg(
        F.sum("REQUESTS").alias("REQUESTS"), F.min("FIRST").alias("FIRST_REQ_DATE"), F.max("LAST").alias("LAST_REQ_DATE")
    )
    owners = acct.groupBy("ACCTNO").agg(F.min("CIFNO").alias("CIFNO"))
    return statements.join(lines, who).join(owners, "ACCTNO", "left").select(
        *who, "CIFNO", "REQUESTS", "LINES_SEEN", "FIRST_REQ_DATE", "LAST_REQ_DATE"
    )


def daily_line_sketches(tx: DataFrame) -> DataFrame:
    """A HyperLogLog sketch of ledger keys per ``(TRACCT, TRDATE)``, built map-side."""
    key_hash = F.xxhash64(*LEDGER_KEY)
    return tx.groupBy("TRACCT", "TRDATE").agg(F.hll_sketch_agg(key_hash, 12).alias("SKETCH"))


def statement_size_estimate(tx: DataFrame, req: DataFrame) -> DataFrame:
    """Estimated line count of each pending request with valid bounds.

    Ledger rows are never shuffled: each task folds its rows into per-day
    sketches, copies included only once because the sketch counts distinct
    keys. A request's days are then merged and estimated.
    """
    span = ledger_span(tx)
    pending = with_bounds(req.where(F.col("JOB_STATUS") == "SUBMITTED")).where(bounds_valid())
    tx, days = requested_ledger(tx, request_days(pending, span))
    estimates = (
        days.join(daily_line_sketches(tx).withColumnRenamed("TRACCT", "ACCTNO"), ["ACCTNO", "TRDATE"])
        .groupBy(*REQUEST_KEY)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("SKETCH")).alias("EST"))
    )
    return (
        pending.select(*REQUEST_KEY)
        .join(estimates, REQUEST_KEY, "left")
        .select(*REQUEST_KEY, F.coalesce(F.col("EST"), F.lit(0)).cast("double").alias("EST_LINES"))
    )
