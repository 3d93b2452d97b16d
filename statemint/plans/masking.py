"""A copy of the bank's tables for tests, without real customers, accounts or staff.

Keys become pseudonyms, the same in every table, so joins find the same
rows. Texts keep their shape: letters become x and digits 0. Amounts, dates of
postings and codes stay.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statemint.config import work_folder
from statemint.sources import scan
from statemint.sources.tables import Tables

SECRET_CONF = "spark.statemint.masking.secret"
FIRST_PSEUDONYM = 10**14
# A table of pseudonyms with so many rows (about 30 MB) is broadcast, a larger one joined by a shuffle.
BROADCAST_PSEUDONYMS = 1_000_000


def masked_text(c: Column | str) -> Column:
    """The text with each letter as x and each decimal digit as 0; all else stays."""
    return F.regexp_replace(F.regexp_replace(c, r"\p{L}", "x"), r"\p{Nd}", "0")


def _drawn(value: str, secret: str, attempt: int) -> Column:
    """A number of 15 digits that only the secret leads to."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:{attempt}:"), F.col(value)), 256)
    digest = F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % (9 * FIRST_PSEUDONYM) + FIRST_PSEUDONYM


def pseudonyms(originals: DataFrame, secret: str) -> DataFrame:
    """``ORIGINAL`` and ``PSEUDONYM``, both text, for every distinct value of the one column given; NULL has none.

    Different values have different pseudonyms, and no pseudonym is itself one of
    the values. The few values whose number is taken draw again.
    """
    values = originals.toDF("ORIGINAL").select(F.col("ORIGINAL").cast("string")).dropna().distinct().checkpoint()
    open_, settled, attempt = values, [], 0
    while True:
        drawn = open_.withColumn("PSEUDONYM", _drawn("ORIGINAL", secret, attempt).cast("string"))
        first = Window.partitionBy("PSEUDONYM").orderBy("ORIGINAL")
        drawn = drawn.withColumn("_rank", F.row_number().over(first))
        taken = reduce(DataFrame.union, [s.select("PSEUDONYM") for s in settled], values.toDF("PSEUDONYM"))
        free = drawn.where("_rank = 1").drop("_rank").join(taken, "PSEUDONYM", "left_anti")
        settled.append(free.select("ORIGINAL", "PSEUDONYM").checkpoint())
        open_ = open_.join(settled[-1], "ORIGINAL", "left_anti").checkpoint()
        if open_.isEmpty():
            return reduce(DataFrame.union, settled)
        attempt += 1


def _replaced(rows: DataFrame, column: str, known: DataFrame, otherwise: Column | None = None) -> DataFrame:
    """The rows with the column's values as pseudonyms; those without one become ``otherwise``."""
    kind, order = rows.schema[column].dataType, rows.columns
    found = known.select(F.col("ORIGINAL").alias("_original"), F.col("PSEUDONYM").alias("_pseudonym"))
    joined = rows.join(found, F.col(column).cast("string") == F.col("_original"), "left")
    value = F.col("_pseudonym") if otherwise is None else F.coalesce("_pseudonym", otherwise)
    return joined.withColumn(column, value.cast(kind)).select(*order)


def _all_values(*columns: DataFrame) -> DataFrame:
    """The values of several one-column tables, each table's repeated ones dropped first."""
    return reduce(DataFrame.union, [c.select(F.col(c.columns[0]).cast("string")).distinct() for c in columns])


def masked_tables(
    ledger: DataFrame, accounts: DataFrame, customers: DataFrame, requests: DataFrame, secret: str
) -> dict[str, DataFrame]:
    """All rows and columns of the four tables, by table name, with pseudonyms and masked texts."""

    def sized(known: DataFrame) -> DataFrame:
        return known.hint("broadcast" if known.count() <= BROADCAST_PSEUDONYMS else "merge")

    numbers = _all_values(ledger.select("TRACCT"), accounts.select("ACCTNO"), requests.select("ACCTNO"))
    account = sized(pseudonyms(numbers, secret + ":account"))
    customer = sized(pseudonyms(_all_values(accounts.select("CIFNO"), customers.select("CIFNO")), secret + ":customer"))
    staff = sized(pseudonyms(requests.select("NIP"), secret + ":staff"))

    lines = ledger.withColumns({c: masked_text(c) for c in ("TRREMK", "TRUSER")})
    lines = _replaced(_replaced(lines, "EFTACC", account, masked_text("EFTACC")), "TRACCT", account)
    owners = _replaced(_replaced(accounts, "ACCTNO", account), "CIFNO", customer)
    asked = _replaced(_replaced(requests, "ACCTNO", account), "NIP", staff)
    people = {}
    for field in customers.schema:
        if field.dataType.typeName() == "string" and field.name != "CIFNO":
            people[field.name] = masked_text(field.name)
        elif field.dataType.typeName() in ("date", "timestamp", "timestamp_ntz"):
            people[field.name] = F.date_trunc("year", field.name).cast(field.dataType)
    return {
        "ledger": lines, "accounts": owners, "demography": _replaced(customers.withColumns(people), "CIFNO", customer),
        "requests": asked.withColumn("LINK_DOWNLOAD", masked_text("LINK_DOWNLOAD")),
    }


def write_masked_copy(spark: SparkSession, tables: Tables, target: str, secret: str) -> Tables:
    """Write the masked tables to a new folder and return them.

    With the same secret and tables, pseudonyms are the same again. The secret
    is part of the query plans, so keep Spark's event logs of this job as safe as the tables.
    """
    customers = scan.scan_customers(spark, tables.path("demography"))
    masked = masked_tables(tables.ledger, tables.accounts, customers, tables.requests, secret)
    for name, rows in masked.items():
        rows.write.mode("errorifexists").parquet(scan.table_path(target, name))
    return Tables(spark, target)


def masked_bank_copy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked copies of the bank's tables; returns the masked ledger with each account's owner.

    ``spark.statemint.masking.secret`` names the secret behind the pseudonyms; without it each run draws its own.
    """
    secret = spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)
    copy = write_masked_copy(spark, Tables(spark, tables_dir), work_folder(spark, "masked"), secret)
    owners = copy.accounts.groupBy(F.col("ACCTNO").alias("TRACCT")).agg(F.min("CIFNO").alias("CIFNO"))
    return copy.ledger.join(owners, "TRACCT", "left").select(
        "TRACCT", "CIFNO", "TRDATE", "TRTIME", "SEQ_NUMB", "AMT", "GLSIGN", "EFTACC", "TRREMK", "TRUSER"
    )
