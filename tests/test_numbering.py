"""Distributed line numbers equal a single ordered pass, also for one group spanning many partitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from statemint.operators.numbering import number_rows, number_rows_by_cell


def test_hot_group_numbered_like_row_number(spark):
    # One hot account holding most rows, a few small ones, and copies of some rows.
    hot = spark.range(0, 5000).select(F.lit(1).alias("acct"), (F.col("id") % 7).alias("day"), F.col("id").alias("seq"))
    small = spark.range(0, 50).select((F.col("id") % 5 + 2).alias("acct"), F.lit(0).alias("day"), F.col("id").alias("seq"))
    copies = hot.where(F.col("seq") % 100 == 0)
    rows = hot.unionByName(small).unionByName(copies)
    got = number_rows(rows, ["acct"], ["day", "seq"], name="NO", num_partitions=16, distinct=True, total="N")
    want = rows.distinct().withColumn(
        "NO", F.row_number().over(Window.partitionBy("acct").orderBy("day", "seq"))
    ).withColumn("N", F.count(F.lit(1)).over(Window.partitionBy("acct")))
    assert sorted(got.select("acct", "day", "seq", "NO", "N").collect()) == sorted(want.collect())


def test_global_position_without_groups(spark):
    rows = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    got = number_rows(rows, [], ["k"], name="POS", num_partitions=9)
    assert all(r["POS"] == r["k"] + 1 for r in got.collect())


def test_numbers_by_cell_need_no_stored_rows(spark):
    hot = spark.range(0, 5000).select(F.lit(1).alias("acct"), (F.col("id") % 977).alias("time"), F.col("id").alias("seq"))
    rows = hot.union(hot.limit(90)).union(hot.where("seq < 40").withColumn("acct", F.col("seq") % 5 + 2))
    got = number_rows_by_cell(rows, ["acct"], [F.expr("time div 10")], ["time", "seq"])
    want = rows.distinct().withColumn("NO", F.row_number().over(Window.partitionBy("acct").orderBy("time", "seq")))
    assert sorted(got.select("acct", "time", "seq", "NO").collect()) == sorted(want.collect())
    assert "Scan ExistingRDD" not in got._jdf.queryExecution().toString()
