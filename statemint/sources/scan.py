"""Typed, lazy readers of the statement service's tables.

Readers apply the declared schemas of :mod:`statemint.sources.schemas`; none
infers types from data. Every reader is lazy, so Catalyst prunes columns and
pushes filters on key columns into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemint.sources.schemas import (
    ACCOUNT_SCHEMA,
    CUSTOMER_STATEMENT_SCHEMA,
    LEDGER_SCHEMA,
    LEDGER_UPDATE_SCHEMA,
    RAW_REQUEST_SCHEMA,
    REQUEST_SCHEMA,
    REQUEST_UPDATE_SCHEMA,
)

DEFAULT_FORMAT = "parquet"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, schema: T.StructType, path: str, fmt: str) -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(path)


def scan_transactions(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The ledger with its declared 24 columns; a column missing from the files reads as typed NULL."""
    return _read(spark, LEDGER_SCHEMA, path, fmt)


def scan_stored(spark: SparkSession, path: str, declared: T.StructType, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """A table's declared columns with the types they are stored in, for checks before a cast.

    A column missing from the files reads as NULL of its declared type.
    """
    stored = spark.read.format(fmt).load(path)
    present = {c.lower() for c in stored.columns}
    return stored.select(
        *[F.col(f.name) if f.name.lower() in present else F.lit(None).cast(f.dataType).alias(f.name) for f in declared.fields]
    )


def scan_ledger_updates(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Ledger corrections: delivery sequence, delivery time and a full ledger row."""
    return _read(spark, LEDGER_UPDATE_SCHEMA, path, fmt)


def scan_requests(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The statement request queue with its nine declared columns."""
    return _read(spark, REQUEST_SCHEMA, path, fmt)


def scan_request_updates(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Partial changes to the request queue."""
    return _read(spark, REQUEST_UPDATE_SCHEMA, path, fmt)


def scan_raw_requests(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Request forms as typed, all fields text."""
    return _read(spark, RAW_REQUEST_SCHEMA, path, fmt)


def scan_accounts(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The account-to-owner link: ``ACCTNO`` and the owner's ``CIFNO``."""
    return _read(spark, ACCOUNT_SCHEMA, path, fmt)


def scan_customers(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The wide customer table, requiring the seven columns a statement uses.

    The stored schema is read from file metadata; a missing statement column
    fails the job with its name. The seven columns are cast to their declared
    types and the other columns pass through unchanged, so a caller that
    selects the seven reads only those from storage.
    """
    stored = spark.read.format(fmt).load(path)
    present = set(stored.columns)
    missing = [f.name for f in CUSTOMER_STATEMENT_SCHEMA.fields if f.name not in present]
    if missing:
        raise ValueError(f"customer table at {path} lacks statement columns: {', '.join(missing)}")
    declared = {f.name: f.dataType for f in CUSTOMER_STATEMENT_SCHEMA.fields}
    return stored.select(
        *[
            F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c)
            for c in stored.columns
        ]
    )


def scan_customer_statement_fields(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Only the seven statement columns of the customer table."""
    return scan_customers(spark, path, fmt).select(*[f.name for f in CUSTOMER_STATEMENT_SCHEMA.fields])
