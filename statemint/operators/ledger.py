"""Ledger operators: selection, statement formatting, de-duplication, ordering and audits."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.functions.dates import format_hhmmss, ordinal_to_iso
from statemint.functions.text import format_amount, sign_label, split_credit, split_debit
from statemint.operators.numbering import number_rows, number_rows_by_cell
from statemint.sources.schemas import DECIMAL_LIMITS, LEDGER_COLUMNS, LEDGER_KEY, LEDGER_SCHEMA

# Columns a statement line is made from.
STATEMENT_SOURCE_COLUMNS = [*LEDGER_KEY, "TRREMK", "GLSIGN", "AMT"]

_BIGINT_MAX = 2**63 - 1


def parse_account(account: str | int) -> int:
    """An account number given as text; surrounding white space is ignored, anything else is an error."""
    text = str(account).strip()
    if not text.isascii() or not text.isdigit():
        raise ValueError(f"account number must be digits, got {account!r}")
    value = int(text)
    if value > _BIGINT_MAX:
        raise ValueError(f"account number {account!r} does not fit a bigint")
    return value


def yyyymmdd_ordinal(value: str | int) -> int:
    """A ``yyyyMMdd`` bound as ``yyyyDDD``; raises unless it is a real 8-digit date."""
    text = str(value).strip()
    if len(text) != 8 or not text.isascii() or not text.isdigit():
        raise ValueError(f"date bound must be 8 digits yyyyMMdd, got {value!r}")
    try:
        day = _dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError as exc:
        raise ValueError(f"date bound {value!r} is not a real date") from exc
    return day.year * 1000 + day.timetuple().tm_yday


def filter_account(tx: DataFrame, account: str | int) -> DataFrame:
    """Ledger rows of one account; the equality reaches the Parquet scan."""
    return tx.where(F.col("TRACCT") == F.lit(parse_account(account)).cast("bigint"))


def filter_period(tx: DataFrame, start: str | int, end: str | int) -> DataFrame:
    """Ledger rows posted from ``start`` to ``end`` (``yyyyMMdd``) inclusive.

    Bounds are converted to ordinals so the stored column is compared bare
    and both comparisons are pushed into the scan. A reversed range is empty.
    """
    lo, hi = yyyymmdd_ordinal(start), yyyymmdd_ordinal(end)
    return tx.where((F.col("TRDATE") >= F.lit(lo)) & (F.col("TRDATE") <= F.lit(hi)))


def distinct_rows(tx: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Re-delivered ledger rows counted once.

    Rows with equal keys are copies, so distinct over the key plus the
    columns a caller needs equals distinct over all 24 columns, while only
    those columns are read and shuffled. The hash aggregate combines copies
    map-side before the shuffle.
    """
    cols = list(dict.fromkeys([*LEDGER_KEY, *(columns or LEDGER_COLUMNS)]))
    return tx.select(*cols).distinct()


def dedupe_ledger(tx: DataFrame) -> DataFrame:
    """One row per ledger key with all 24 columns."""
    return tx.select(*LEDGER_COLUMNS).distinct()


def statement_columns() -> list:
    """The six formatted statement columns after ``NO``."""
    return [
        F.col("TRACCT").alias("NOMOR_REKENING"),
        ordinal_to_iso("TRDATE").alias("TANGGAL_TRANSAKSI"),
        format_hhmmss("TRTIME").alias("JAM_TRANSAKSI"),
        F.col("TRREMK").alias("DESKRIPSI_TRANSAKSI"),
        sign_label("GLSIGN").alias("JENIS_TRANSAKSI"),
        format_amount("AMT").alias("NOMINAL"),
    ]


def project_statement(tx: DataFrame, keep: Sequence[str] = LEDGER_KEY) -> DataFrame:
    """Each ledger row as the statement's labelled columns, carrying ``keep`` through."""
    return tx.select(*[F.col(c) for c in keep], *statement_columns())


def order_ledger(tx: DataFrame) -> DataFrame:
    """Distinct ledger keys with ``POS`` 1..n over the whole table in key order."""
    return number_rows(tx.select(*LEDGER_KEY), [], LEDGER_KEY, name="POS", distinct=True).select("POS", *LEDGER_KEY)


def number_lines(tx: DataFrame) -> DataFrame:
    """``NO`` 1..n within each account by date, time and sequence.

    An account's minutes are numbered apart from each other, so a busy account spreads over many tasks.
    """
    minute = F.expr("TRTIME div 100")
    rows = number_rows_by_cell(tx.select(*LEDGER_KEY), ["TRACCT"], [F.col("TRDATE"), minute], LEDGER_KEY[1:])
    return rows.select(*LEDGER_KEY, "NO")


def split_debit_credit(tx: DataFrame) -> DataFrame:
    """Recompute the debit and credit columns from ``AMT`` and the sign code."""
    rows = distinct_rows(tx, ["AMT", "GLSIGN"])
    return rows.select(
        *LEDGER_KEY,
        split_debit("AMT", "GLSIGN").alias("DEBIT_CALC"),
        split_credit("AMT", "GLSIGN").alias("KREDIT_CALC"),
    )


# Audit checks in reporting order.
AUDIT_CHECKS = ("bad_time", "bad_sign", "null_amount", "split_mismatch")


def audit_problems() -> F.Column:
    """The implausibility flags of a ledger row, in :data:`AUDIT_CHECKS` order."""
    t = F.col("TRTIME")
    sign = F.col("GLSIGN")
    amt = F.col("AMT")
    bad_time = (F.floor(t / 10000) > 23) | ((F.floor(t / 100) % 100) > 59) | ((t % 100) > 59)
    known_sign = sign.isin("Db", "Cr")
    bad_sign = sign.isNull() | ~known_sign
    mismatch = (
        known_sign
        & amt.isNotNull()
        & (
            ~F.col("DEBIT").eqNullSafe(split_debit(amt, sign))
            | ~F.col("KREDIT").eqNullSafe(split_credit(amt, sign))
        )
    )
    flags = [
        F.when(F.coalesce(bad_time, F.lit(False)), F.lit("bad_time")),
        F.when(F.coalesce(bad_sign, F.lit(False)), F.lit("bad_sign")),
        F.when(amt.isNull(), F.lit("null_amount")),
        F.when(F.coalesce(mismatch, F.lit(False)), F.lit("split_mismatch")),
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def audit_ledger(tx: DataFrame) -> DataFrame:
    """Distinct ledger rows with at least one problem, all columns plus ``PROBLEMS``."""
    return (
        dedupe_ledger(tx)
        .withColumn("PROBLEMS", audit_problems())
        .where(F.size("PROBLEMS") > 0)
    )


def _fits(c: str, digits: int, scale: int) -> F.Column:
    value = F.col(c)
    return value.isNull() | value.try_cast(f"decimal({digits + scale},{scale})").isNotNull()


def constraint_reason(scales: dict[str, int] | None = None) -> F.Column:
    """The first declared constraint a ledger row breaks, or NULL.

    ``null_key``: a key column is NULL; ``amount_range``: an amount has more
    than 30 integer digits; ``seq_range``: ``SEQ`` beyond 9 or ``SERIAL``
    beyond 8 digits. Works on the declared types and on wider source types.
    """
    scales = scales or {f.name: getattr(f.dataType, "scale", 0) for f in LEDGER_SCHEMA.fields}
    null_key = F.lit(False)
    for k in LEDGER_KEY:
        null_key = null_key | F.col(k).isNull()
    amounts_ok = F.lit(True)
    for c in ("AMT", "DEBIT", "KREDIT"):
        amounts_ok = amounts_ok & _fits(c, DECIMAL_LIMITS[c], scales.get(c, 2))
    seq_ok = _fits("SEQ", DECIMAL_LIMITS["SEQ"], 0) & _fits("SERIAL", DECIMAL_LIMITS["SERIAL"], 0)
    return (
        F.when(null_key, F.lit("null_key"))
        .when(~amounts_ok, F.lit("amount_range"))
        .when(~seq_ok, F.lit("seq_range"))
    )


def conform_ledger(tx: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Ledger rows that satisfy the declared constraints, typed as declared; repeats kept.

    ``also`` names further columns to pass through.
    """
    declared = {f.name: f.dataType for f in LEDGER_SCHEMA.fields}
    return tx.where(constraint_reason().isNull()).select(
        *also, *[F.col(c).try_cast(declared[c]).alias(c) for c in LEDGER_COLUMNS]
    )
