"""Keyed upserts for the ledger and the request queue on plain columnar files.

Without a table format that supports ``MERGE``, an upsert is a new
DataFrame: the stored rows combined with the changes by a rule that does
not depend on the order changes arrive in (latest ``UPDATE_SEQ`` wins), so
applying the same changes twice, or in several batches, gives the same
table. Callers write the result to a new location, never over its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statemint.sources.schemas import (
    LEDGER_COLUMNS,
    LEDGER_KEY,
    REQUEST_COLUMNS,
    REQUEST_KEY,
    REQUEST_VALUE_COLUMNS,
)


def ledger_key_complete() -> F.Column:
    cond = F.lit(True)
    for k in LEDGER_KEY:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_corrections(updates: DataFrame) -> DataFrame:
    """The correction with the greatest ``UPDATE_SEQ`` of each ledger key; those lacking part of the key are left out."""
    latest_first = Window.partitionBy(*LEDGER_KEY).orderBy(F.col("UPDATE_SEQ").desc())
    ranked = updates.where(ledger_key_complete()).withColumn("_rank", F.row_number().over(latest_first))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def upsert_transactions(tx: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per ledger key: the correction with the greatest ``UPDATE_SEQ``, else the ledger row.

    Corrections lacking part of the key are ignored. Ledger rows and
    corrections are shuffled once, by key, and the winner is picked by a
    per-key top-1 that Spark also applies map-side before the shuffle.
    """
    base = tx.select(*LEDGER_COLUMNS, F.lit(None).cast("bigint").alias("_version"))
    changes = updates.where(ledger_key_complete()).select(
        *LEDGER_COLUMNS, F.col("UPDATE_SEQ").alias("_version")
    )
    latest_first = Window.partitionBy(*LEDGER_KEY).orderBy(F.col("_version").desc_nulls_last())
    return (
        base.unionByName(changes)
        .withColumn("_rank", F.row_number().over(latest_first))
        .where(F.col("_rank") == 1)
        .select(*LEDGER_COLUMNS)
    )


def latest_request_changes(updates: DataFrame) -> DataFrame:
    """Per request key and column, the value set by the latest change naming that column.

    Each column becomes a struct ``(UPDATE_SEQ, value)`` or NULL when no
    change names it. The max over such structs is associative and
    idempotent, so partial results from separate batches combine by the
    same aggregate.
    """
    named = [
        F.max(
            F.when(
                F.array_contains("SET_FIELDS", c), F.struct(F.col("UPDATE_SEQ").alias("seq"), F.col(c).alias("v"))
            )
        ).alias(c)
        for c in REQUEST_VALUE_COLUMNS
    ]
    return updates.groupBy(*REQUEST_KEY).agg(*named)


def combine_request_changes(changes: DataFrame) -> DataFrame:
    """Merge several outputs of :func:`latest_request_changes` into one."""
    return changes.groupBy(*REQUEST_KEY).agg(*[F.max(c).alias(c) for c in REQUEST_VALUE_COLUMNS])


def apply_request_changes(req: DataFrame, changes: DataFrame) -> DataFrame:
    """The queue after applying per-column latest changes; new keys start all NULL."""
    r = req.select(*REQUEST_COLUMNS).alias("r")
    c = changes.alias("c")
    joined = r.join(
        c, (F.col("r.JOB_ID") == F.col("c.JOB_ID")) & (F.col("r.NIP") == F.col("c.NIP")), "full_outer"
    )
    values = [
        F.when(F.col(f"c.{col}").isNotNull(), F.col(f"c.{col}.v")).otherwise(F.col(f"r.{col}")).alias(col)
        for col in REQUEST_VALUE_COLUMNS
    ]
    return joined.select(
        F.coalesce("r.JOB_ID", "c.JOB_ID").alias("JOB_ID"),
        F.coalesce("r.NIP", "c.NIP").alias("NIP"),
        *values,
    ).select(*REQUEST_COLUMNS)


def upsert_requests(req: DataFrame, updates: DataFrame) -> DataFrame:
    """Partial upserts: each change overwrites only the columns its ``SET_FIELDS`` names."""
    return apply_request_changes(req, latest_request_changes(updates))
