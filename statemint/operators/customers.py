"""Customer lookups and the customer block printed on a statement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.functions.text import date_or_dash, join_address, or_dash
from statemint.sources.schemas import CUSTOMER_STATEMENT_COLUMNS, REQUEST_KEY

HEADER_COLUMNS = ["NAMA_LENGKAP", "TANGGAL_LAHIR", "ALAMAT", "JENIS_PEKERJAAN"]


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` that keeps NULL-key rows out of the shuffle.

    NULL keys never match, but a plain join would still hash all of them to
    one partition; they bypass the join and get NULL right-hand columns.
    """
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull())
    for c in right.columns:
        if c != key:
            unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    return matched.unionByName(unmatched)


def lookup_customer(cust: DataFrame, cifno: str) -> DataFrame:
    """Zero or one customer row whose ``CIFNO`` equals ``cifno`` exactly; the filter reaches the scan."""
    return first_customer_row(cust.where(F.col("CIFNO") == F.lit(cifno)))


def first_customer_row(cust: DataFrame) -> DataFrame:
    """At most one row per ``CIFNO``, all its columns taken from one stored row."""
    return cust.select(*CUSTOMER_STATEMENT_COLUMNS).dropDuplicates(["CIFNO"])


def header_fields() -> list:
    """Printable header: name, birth date, one-line address and occupation, ``'-'`` when missing."""
    return [
        or_dash("NAMA_LENGKAP").alias("NAMA_LENGKAP"),
        date_or_dash("TANGGAL_LAHIR").alias("TANGGAL_LAHIR"),
        join_address("ALAMAT_ID1", "ALAMAT_ID2", "ALAMAT_ID3").alias("ALAMAT"),
        or_dash("JENIS_PEKERJAAN").alias("JENIS_PEKERJAAN"),
    ]


def customer_header(cust: DataFrame) -> DataFrame:
    """Every customer's header fields as printable text."""
    return cust.select("CIFNO", *header_fields())


def resolve_account_owner(acct: DataFrame, cust: DataFrame) -> DataFrame:
    """Each account's owner ``CIFNO``, whether that customer exists, and the owner's name."""
    owners = first_customer_row(cust).select("CIFNO", "NAMA_LENGKAP", F.lit(True).alias("FOUND"))
    joined = left_join_on_key(acct.select("ACCTNO", "CIFNO"), owners, "CIFNO")
    return joined.select(
        "ACCTNO", "CIFNO", F.coalesce("FOUND", F.lit(False)).alias("FOUND"), "NAMA_LENGKAP"
    )


def attach_customer(req: DataFrame, acct: DataFrame, cust: DataFrame) -> DataFrame:
    """Each request with its account owner's ``CIFNO`` and six customer columns; never more rows."""
    links = acct.select("ACCTNO", "CIFNO").dropDuplicates(["ACCTNO"])
    with_owner = left_join_on_key(req.select(*REQUEST_KEY, "ACCTNO"), links, "ACCTNO")
    with_customer = left_join_on_key(with_owner, first_customer_row(cust), "CIFNO")
    return with_customer.select(*REQUEST_KEY, *CUSTOMER_STATEMENT_COLUMNS)


def statement_headers(req: DataFrame, acct: DataFrame, cust: DataFrame) -> DataFrame:
    """The customer block of each request's statement, ``'-'`` for anything missing."""
    return attach_customer(req, acct, cust).select(*REQUEST_KEY, *header_fields())
