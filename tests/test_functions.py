"""Golden values of the column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from statemint.functions import dates as D
from statemint.functions import text as X


def one(spark, expr, schema, *values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_yyyymmdd_to_ordinal(spark):
    got = one(spark, D.yyyymmdd_to_ordinal, "d int", 20250421, 20241231, 20250101, 20250230, 2025421, 20241301, None)
    assert got == [2025111, 2024366, 2025001, None, None, None, None]


def test_ordinal_to_iso_never_rolls_over(spark):
    got = one(spark, D.ordinal_to_iso, "o int", 2024060, 2025060, 2024366, 2025366, 2025000)
    assert got == ["2024-02-29", "2025-03-01", "2024-12-31", None, None]


def test_format_hhmmss_splits_digits(spark):
    got = one(spark, D.format_hhmmss, "t int", 0, 93005, 235959, 9999, 236000, None)
    assert got == ["00:00:00", "09:30:05", "23:59:59", "00:99:99", "23:60:00", None]


def test_sign_label_is_exact(spark):
    got = one(spark, X.sign_label, "s string", "Db", "Cr", "DB", " Db", "Rv", None)
    assert got == ["DEBIT", "CREDIT", "DB", " Db", "Rv", None]


def test_format_amount_exact_at_full_precision(spark):
    values = ["0", "1234567.89", "-1234.5", "123456789012345678901234567890.99", None]
    df = spark.createDataFrame([(v,) for v in values], "s string").select(F.col("s").cast("decimal(32,2)").alias("a"))
    got = [r[0] for r in df.select(X.format_amount("a")).collect()]
    assert got == [
        "Rp. 0.00",
        "Rp. 1,234,567.89",
        "Rp. -1,234.50",
        "Rp. 123,456,789,012,345,678,901,234,567,890.99",
        None,
    ]


def test_join_address_keeps_inner_space_and_dashes_blank(spark):
    rows = [("a", "b", "c"), ("a", "", "c"), ("", "", ""), ("a", None, "c"), (None, None, None), ("\t x ", " ", "\n")]
    df = spark.createDataFrame(rows, "a1 string, a2 string, a3 string")
    got = [r[0] for r in df.select(X.join_address("a1", "a2", "a3")).collect()]
    assert got == ["a b c", "a  c", "-", "a c", "-", "x"]


def test_normalize_format_and_route(spark):
    got = one(spark, X.normalize_format, "t string", "csv", None, "Pdf", "", " pdf")
    assert got == ["CSV", "PDF", "PDF", "", " PDF"]


def test_download_link_only_when_completed(spark):
    df = spark.createDataFrame(
        [("COMPLETED", "/x"), ("COMPLETED", ""), ("SUBMITTED", "/x"), ("completed", "/x"), (None, "/x")],
        "s string, l string",
    )
    assert [r[0] for r in df.select(X.download_link("s", "l")).collect()] == ["/x", "-", "-", "-", "-"]


def test_report_path_and_job_label(spark):
    df = spark.createDataFrame([(1, 2, 3, 20250401, 20250421, "CSV"), (1, 2, None, 20250401, 20250421, "PDF")],
                               "j long, n long, a long, s int, e int, f string")
    paths = [r[0] for r in df.select(X.report_path("/r", "j", "n", "a", "s", "e", "f")).collect()]
    labels = [r[0] for r in df.select(X.job_label("j", "n", "a", "s", "e", "f")).collect()]
    assert paths == ["/r/report_1_2_3_20250401_20250421.csv", None]
    assert labels == ["1_2_3_20250401_20250421_CSV", None]


def test_csv_field_quoting(spark):
    got = one(spark, X.csv_field, "s string", 'rent, "April"', "plain", "", None, "two\nlines", "  padded ")
    assert got == ['"rent, ""April"""', "plain", "", "", '"two\nlines"', "  padded "]


def test_utc_stamp_and_day_ignore_session_zone(spark):
    ts = dt.datetime(2025, 1, 31, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        row = df.select(D.generated_stamp("ts"), D.date_to_yyyymmdd("ts"), D.epoch_job_id("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == "Generated: 2025-01-31 23:59:59"
    assert row[1] == 20250131
    assert row[2] == int(ts.timestamp() * 1000)


def test_split_debit_credit_law(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), "Db"), (Decimal("5.50"), "Cr"), (None, "Db"), (Decimal("1.00"), "Rv"), (Decimal("2.00"), None)],
        "amt decimal(32,2), s string",
    )
    got = [(r[0], r[1]) for r in df.select(X.split_debit("amt", "s"), X.split_credit("amt", "s")).collect()]
    zero = Decimal("0.00")
    assert got == [(Decimal("10.00"), zero), (zero, Decimal("5.50")), (None, zero), (zero, zero), (zero, zero)]
