"""Checks and conversions of typed request forms.

A form is a set of text fields. Each check is a column expression, so a
malformed form yields a reason instead of failing the batch it arrives in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statemint.functions.dates import date_to_yyyymmdd, epoch_job_id, is_real_yyyymmdd
from statemint.functions.text import normalize_format

# Order in which form checks are reported; the first failing one is the reason.
FORM_CHECKS = ("nip", "acctno", "start_date", "end_date", "dates", "type")

MAX_TYPE_LENGTH = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str) -> Column:
    """The field as a bigint when, trimmed of spaces, it is ASCII digits that fit; else NULL."""
    t = F.btrim(_col(c), F.lit(" "))
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint"))


def form_fields(prefix: str = "") -> dict[str, Column]:
    """Parsed values and the first failing check of a raw request form.

    Returns columns ``nip``, ``acctno``, ``start``, ``end``, ``type`` and
    ``reason`` computed from the raw text columns.
    """
    nip = parse_integer(f"{prefix}nip")
    acctno = parse_integer(f"{prefix}acctno")
    start = parse_integer(f"{prefix}start_date")
    end = parse_integer(f"{prefix}end_date")
    fmt = normalize_format(f"{prefix}type")
    start_int = F.when(start.between(0, 2_147_483_647), start.cast("int"))
    end_int = F.when(end.between(0, 2_147_483_647), end.cast("int"))
    reason = (
        F.when(nip.isNull(), F.lit("nip"))
        .when(acctno.isNull(), F.lit("acctno"))
        .when(start.isNull(), F.lit("start_date"))
        .when(end.isNull(), F.lit("end_date"))
        .when(~(is_real_yyyymmdd(start_int) & is_real_yyyymmdd(end_int)), F.lit("dates"))
        .when(F.length(fmt) > MAX_TYPE_LENGTH, F.lit("type"))
    )
    return {
        "nip": nip,
        "acctno": acctno,
        "start": start_int,
        "end": end_int,
        "type": fmt,
        "reason": reason,
        "job_id": epoch_job_id(f"{prefix}submitted_at"),
        "req_date": date_to_yyyymmdd(f"{prefix}submitted_at"),
    }


def receipt_text(nip_as_typed: Column | str, fmt: Column, job_id: Column, reason: Column) -> Column:
    """The confirmation a requester sees, or ``'Error: invalid <field>'``."""
    ok = F.concat(
        F.lit("NIP "),
        _col(nip_as_typed),
        F.lit(" successfully requested document ("),
        fmt,
        F.lit("). Your job ID is "),
        job_id.cast("string"),
        F.lit("."),
    )
    return F.when(reason.isNull(), ok).otherwise(F.concat(F.lit("Error: invalid "), reason))
