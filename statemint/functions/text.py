"""Printable text of statement values and request fields.

Each function is a ``Column -> Column`` built from Spark's own expressions,
so formatting stays on the JVM and is exact for the ledger's
``decimal(32,2)`` amounts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats a statement document can be produced in.
DOCUMENT_FORMATS = ("PDF", "CSV")
DEFAULT_FORMAT = "PDF"

# Outcomes a fulfilment run records for a request.
COMPLETED = "COMPLETED"
SUBMITTED = "SUBMITTED"
FAILED = "FAILED"
NO_DATA = "NO_DATA"

# Leading and trailing white space (spaces, tabs, line breaks).
_OUTER_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sign_label(c: Column | str) -> Column:
    """``Db`` -> ``DEBIT``, ``Cr`` -> ``CREDIT``, exact match only; other codes pass through."""
    c = _col(c)
    return F.when(c == "Db", F.lit("DEBIT")).when(c == "Cr", F.lit("CREDIT")).otherwise(c)


def format_amount(c: Column | str) -> Column:
    """``1234567.89`` -> ``'Rp. 1,234,567.89'``; exact at full decimal precision, NULL stays NULL."""
    return F.concat(F.lit("Rp. "), F.format_number(_col(c), 2))


def or_dash(c: Column | str) -> Column:
    """The value as text, or ``'-'`` when it is missing; dates print as ``yyyy-MM-dd``."""
    return F.coalesce(_col(c).cast("string"), F.lit("-"))


def date_or_dash(c: Column | str) -> Column:
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd"), F.lit("-"))


def join_address(a1: Column | str, a2: Column | str, a3: Column | str) -> Column:
    """One-line address: non-NULL parts joined by single spaces, outer white space removed, ``'-'`` if blank.

    An empty middle part still contributes its separator, so ``a``, ``''``,
    ``c`` gives ``'a  c'``.
    """
    joined = F.concat_ws(" ", _col(a1), _col(a2), _col(a3))
    stripped = F.regexp_replace(joined, _OUTER_SPACE, "")
    return F.coalesce(F.nullif(stripped, F.lit("")), F.lit("-"))


def normalize_format(c: Column | str) -> Column:
    """Upper-cased document type, untrimmed; ``PDF`` when the type is absent."""
    return F.upper(F.coalesce(_col(c), F.lit(DEFAULT_FORMAT)))


def route_for_format(fmt: Column | str) -> Column:
    """``PDF``, ``CSV`` or ``INVALID`` for a normalised format."""
    fmt = _col(fmt)
    return F.when(fmt.isin(*DOCUMENT_FORMATS), fmt).otherwise(F.lit("INVALID"))


def download_link(status: Column | str, link: Column | str) -> Column:
    """The stored link only when the status is exactly ``COMPLETED`` and the link is non-empty."""
    link = _col(link)
    return F.when((_col(status) == COMPLETED) & (F.length(link) > 0), link).otherwise(F.lit("-"))


def report_name(job_id, nip, acctno, start, end, fmt) -> Column:
    """``report_<job>_<nip>_<account>_<start>_<end>.<ext>``; NULL when a part is missing."""
    parts = [_col(c).cast("string") for c in (job_id, nip, acctno, start, end)]
    return F.concat(
        F.lit("report_"),
        parts[0], F.lit("_"), parts[1], F.lit("_"), parts[2], F.lit("_"),
        parts[3], F.lit("_"), parts[4], F.lit("."), F.lower(_col(fmt)),
    )


def report_path(root: str, job_id, nip, acctno, start, end, fmt) -> Column:
    """``<root>/report_<job>_<nip>_<account>_<start>_<end>.<pdf or csv>``."""
    return F.concat(F.lit(root.rstrip("/") + "/"), report_name(job_id, nip, acctno, start, end, fmt))


def job_label(job_id, nip, acctno, start, end, fmt) -> Column:
    """``<job>_<nip>_<account>_<start>_<end>_<FORMAT>``; NULL when a part is missing."""
    parts = [_col(c).cast("string") for c in (job_id, nip, acctno, start, end)] + [_col(fmt)]
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit("_"), p)
    return out


def split_debit(amt: Column | str, sign: Column | str) -> Column:
    """The amount on the debit side: ``AMT`` for sign ``Db``, else 0.00."""
    return F.when(_col(sign) == "Db", _col(amt)).otherwise(F.lit(0)).cast("decimal(32,2)")


def split_credit(amt: Column | str, sign: Column | str) -> Column:
    """The amount on the credit side: ``AMT`` for sign ``Cr``, else 0.00."""
    return F.when(_col(sign) == "Cr", _col(amt)).otherwise(F.lit(0)).cast("decimal(32,2)")


def csv_field(c: Column | str) -> Column:
    """One CSV field: quoted with inner quotes doubled when it holds a comma, quote, CR or LF.

    NULL and empty values give an empty field; white space is kept.
    """
    text = _col(c).cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_record(*cols: Column | str) -> Column:
    """Fields joined by commas after :func:`csv_field` quoting."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
