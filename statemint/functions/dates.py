"""Date and time encodings of the ledger and the request queue.

The ledger stores dates as ``yyyyDDD`` integers (year * 1000 + day of year)
and times as ``HHmmss`` integers; requests store calendar dates as
``yyyyMMdd`` integers. All conversions are built-in column expressions, so
they run inside whole-stage code generation and never throw on bad input:
an impossible value becomes NULL instead of failing a whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymmdd_to_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` integer as a date; NULL unless it is a real 8-digit date."""
    c = _col(c)
    return F.when(
        c.between(10_000_101, 99_991_231),
        F.try_to_date(c.cast("string"), "yyyyMMdd"),
    )


def date_to_ordinal(d: Column | str) -> Column:
    """A date as the ledger's ``yyyyDDD`` integer (31 December of a leap year is ``yyyy366``)."""
    d = _col(d)
    return (F.year(d) * 1000 + F.dayofyear(d)).cast("int")


def yyyymmdd_to_ordinal(c: Column | str) -> Column:
    """``20250421`` -> ``2025111``; NULL for anything that is not a real 8-digit date."""
    return date_to_ordinal(yyyymmdd_to_date(c))


def is_real_yyyymmdd(c: Column | str) -> Column:
    """True when the value is a real 8-digit calendar date, false otherwise (never NULL)."""
    return yyyymmdd_to_date(c).isNotNull()


def ordinal_to_date(c: Column | str) -> Column:
    """A ``yyyyDDD`` integer as a date; NULL when the day is 0 or beyond the year's length.

    The value is parsed, not added to 1 January, so ``2025366`` never rolls
    into 2026.
    """
    c = _col(c)
    return F.when(
        c.between(1_000_001, 9_999_366),
        F.try_to_date(c.cast("string"), "yyyyDDD"),
    )


def ordinal_to_iso(c: Column | str) -> Column:
    """``2025111`` -> ``'2025-04-21'``; NULL for impossible days."""
    return F.date_format(ordinal_to_date(c), "yyyy-MM-dd")


def format_hhmmss(c: Column | str) -> Column:
    """``93005`` -> ``'09:30:05'`` by splitting digit groups, without validation.

    ``9999`` gives ``'00:99:99'``; NULL stays NULL.
    """
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(c / 10000).cast("int"),
            (F.floor(c / 100) % 100).cast("int"),
            (c % 100).cast("int"),
        ),
    )


def epoch_job_id(ts: Column | str) -> Column:
    """A timestamp as whole epoch milliseconds, fractions dropped (floor)."""
    return F.unix_millis(_col(ts))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the instant's UTC date, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts))


def date_to_yyyymmdd(ts: Column | str) -> Column:
    """The UTC calendar date of an instant as a ``yyyyMMdd`` integer."""
    d = utc_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_clock_text(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, fractions of a second dropped."""
    ts = _col(ts)
    micros = F.unix_micros(ts)
    day_micros = micros - utc_day_number(ts).cast("long") * F.lit(MICROS_PER_DAY)
    seconds = F.floor(day_micros / F.lit(MICROS_PER_SECOND)).cast("long")
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d",
            F.date_format(utc_date(ts), "yyyy-MM-dd"),
            F.floor(seconds / 3600).cast("int"),
            (F.floor(seconds / 60) % 60).cast("int"),
            (seconds % 60).cast("int"),
        ),
    )


def generated_stamp(ts: Column | str) -> Column:
    """``'Generated: yyyy-MM-dd HH:mm:ss'`` for the moment a document was made (UTC)."""
    return F.concat(F.lit("Generated: "), utc_clock_text(ts))


def range_label(start: Column | str, end: Column | str) -> Column:
    """``'20250401 - 20250421'`` as stored, a NULL side shown as ``'-'``."""
    return F.concat(
        F.coalesce(_col(start).cast("string"), F.lit("-")),
        F.lit(" - "),
        F.coalesce(_col(end).cast("string"), F.lit("-")),
    )
