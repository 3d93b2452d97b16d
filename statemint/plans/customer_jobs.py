"""Customer jobs: scans, lookups and the statement's customer block.

Each ``*_job(spark, tables_dir)`` reads the stored tables from
``tables_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statemint.functions.dates import date_to_ordinal
from statemint.functions.text import date_or_dash, join_address, or_dash
from statemint.operators import customers as C
from statemint.plans import sql as Q
from statemint.sources.tables import Tables

# Customer key looked up by the sample point lookup.
SAMPLE_CIFNO = "AA00000000"


def scan_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven statement columns of the wide customer table."""
    return Tables(spark, tables_dir).customers


def lookup_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample customer's statement fields, if that customer exists."""
    return C.lookup_customer(Tables(spark, tables_dir).customers, SAMPLE_CIFNO)


def customer_header_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's printable header."""
    return C.customer_header(Tables(spark, tables_dir).customers)


def first_customer_row_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer row per key."""
    return C.first_customer_row(Tables(spark, tables_dir).customers)


def resolve_account_owner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's owner and whether that customer exists."""
    t = Tables(spark, tables_dir)
    return C.resolve_account_owner(t.accounts, t.customers)


def attach_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with its account owner's customer fields."""
    t = Tables(spark, tables_dir)
    return C.attach_customer(t.requests, t.accounts, t.customers)


def statement_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer block printed on each request's statement."""
    t = Tables(spark, tables_dir)
    return C.statement_headers(t.requests, t.accounts, t.customers)


def join_address_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's one-line address."""
    cust = Tables(spark, tables_dir).customers
    return cust.select("CIFNO", join_address("ALAMAT_ID1", "ALAMAT_ID2", "ALAMAT_ID3").alias("ALAMAT"))


def or_dash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, birth date and occupation of each customer, dashes for missing values."""
    cust = Tables(spark, tables_dir).customers
    return cust.select(
        "CIFNO",
        or_dash("NAMA_LENGKAP").alias("NAMA_LENGKAP"),
        date_or_dash("TANGGAL_LAHIR").alias("TANGGAL_LAHIR"),
        or_dash("JENIS_PEKERJAAN").alias("JENIS_PEKERJAAN"),
    )


def date_to_ordinal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's birth date as a year-and-day-of-year integer."""
    cust = Tables(spark, tables_dir).customers
    return cust.select("CIFNO", date_to_ordinal("TANGGAL_LAHIR").alias("ORD"))


# DuckDB queries stating the expected result of the jobs above.
_CUST = "CIFNO, NAMA_LENGKAP, TANGGAL_LAHIR, ALAMAT_ID1, ALAMAT_ID2, ALAMAT_ID3, JENIS_PEKERJAAN"
_HEADER = (
    f"{Q.dash('NAMA_LENGKAP')} AS NAMA_LENGKAP, {Q.date_dash('TANGGAL_LAHIR')} AS TANGGAL_LAHIR, "
    f"{Q.address()} AS ALAMAT, {Q.dash('JENIS_PEKERJAAN')} AS JENIS_PEKERJAAN"
)
SCAN_CUSTOMERS_SQL = f"SELECT {_CUST} FROM demography"
LOOKUP_CUSTOMER_SQL = f"SELECT {_CUST} FROM demography WHERE CIFNO = '{SAMPLE_CIFNO}'"
FIRST_CUSTOMER_ROW_SQL = f"SELECT {_CUST} FROM demography"
CUSTOMER_HEADER_SQL = f"SELECT CIFNO, {_HEADER} FROM demography"
JOIN_ADDRESS_SQL = f"SELECT CIFNO, {Q.address()} AS ALAMAT FROM demography"
OR_DASH_SQL = f"""
SELECT CIFNO, {Q.dash('NAMA_LENGKAP')} AS NAMA_LENGKAP, {Q.date_dash('TANGGAL_LAHIR')} AS TANGGAL_LAHIR,
  {Q.dash('JENIS_PEKERJAAN')} AS JENIS_PEKERJAAN FROM demography
"""
DATE_TO_ORDINAL_SQL = """
SELECT CIFNO, CAST(year(TANGGAL_LAHIR) * 1000 + dayofyear(TANGGAL_LAHIR) AS INTEGER) AS ORD FROM demography
"""
RESOLVE_ACCOUNT_OWNER_SQL = """
SELECT a.ACCTNO, a.CIFNO, d.CIFNO IS NOT NULL AS FOUND, d.NAMA_LENGKAP
FROM accounts a LEFT JOIN demography d ON d.CIFNO = a.CIFNO
"""
_ATTACHED = """
(SELECT r.JOB_ID, r.NIP, a.CIFNO, d.NAMA_LENGKAP, d.TANGGAL_LAHIR, d.ALAMAT_ID1, d.ALAMAT_ID2, d.ALAMAT_ID3,
        d.JENIS_PEKERJAAN
 FROM requests r LEFT JOIN accounts a ON a.ACCTNO = r.ACCTNO LEFT JOIN demography d ON d.CIFNO = a.CIFNO)
"""
ATTACH_CUSTOMER_SQL = f"SELECT * FROM {_ATTACHED}"
STATEMENT_HEADERS_SQL = f"SELECT JOB_ID, NIP, {_HEADER} FROM {_ATTACHED}"
