"""Clustered ledgers: files of a chosen size, each with its own range of the key."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from statemint.operators.upsert import upsert_transactions
from statemint.plans.ledger_jobs import generate_ledger_job, load_ledger_job, write_clustered_ledger_job
from statemint.sources.schemas import ACCOUNT_SCHEMA, LEDGER_KEY, LEDGER_SCHEMA, LEDGER_UPDATE_SCHEMA
from statemint.sources.sinks import file_count, write_clustered
from statemint.sources.tables import Tables


def test_files_hold_separate_key_ranges_in_order(spark, sf001, tmp_path):
    ledger = Tables(spark, sf001).ledger
    wanted = file_count(ledger, 200_000)
    assert wanted > 3 and file_count(ledger) == 1
    path = write_clustered(ledger, str(tmp_path / "ledger"), LEDGER_KEY, file_bytes=200_000)
    ranges = []
    for file in sorted((tmp_path / "ledger").glob("*.parquet")):
        keys = [tuple(row.values()) for row in pq.read_table(file, columns=LEDGER_KEY).to_pylist()]
        assert keys == sorted(keys)
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "SNAPPY"
        ranges.append((keys[0], keys[-1]))
    assert abs(len(ranges) - wanted) <= 1
    assert all(before[1] <= after[0] for before, after in zip(ranges, ranges[1:], strict=False))
    assert spark.read.parquet(path).count() == ledger.count()


def test_synthetic_ledger_has_files_for_its_rows(spark, tmp_path):
    accounts = spark.range(1, 1001).selectExpr("id AS ACCTNO", "CAST(NULL AS STRING) AS CIFNO")
    assert accounts.columns == ACCOUNT_SCHEMA.names
    accounts.write.parquet(f"{tmp_path}/accounts.parquet")
    ledger = generate_ledger_job(spark, str(tmp_path))
    assert ledger.count() == 50_000
    assert len(ledger.inputFiles()) == 1


def test_no_task_sorts_a_large_part_of_the_table(spark):
    # Spark takes a number for 8 bytes: 256 MB in all.
    assert file_count(spark.range(32 << 20)) == 4


def test_corrected_ledger_is_dealt_out_like_a_stored_one(spark):
    columns = [F.col("id").cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields]
    ledger = spark.range(1_000_000).select(*columns)
    corrected = upsert_transactions(ledger, ledger.withColumn("UPDATE_SEQ", F.col("SEQ_NUMB")))
    assert file_count(corrected) >= 2 * file_count(ledger) - 1 >= 5


def test_ledger_that_compresses_well_is_dealt_out_by_its_rows(spark, tmp_path):
    same = [F.lit(1).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields if f.name != "TRACCT"]
    rows = spark.range(1_100_000).select(F.col("id").alias("TRACCT"), *same)
    rows.select(*LEDGER_SCHEMA.names).write.parquet(f"{tmp_path}/ledger.parquet")
    spark.createDataFrame([], LEDGER_UPDATE_SCHEMA).write.parquet(f"{tmp_path}/ledger_updates.parquet")
    assert file_count(Tables(spark, str(tmp_path)).ledger) == 1
    for job in (load_ledger_job, write_clustered_ledger_job):
        stored = job(spark, str(tmp_path))
        sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
        assert len(sizes) == 3 and sum(sizes) == 1_100_000
        assert max(sizes) < 500_000
