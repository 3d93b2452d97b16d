"""Checkpoints that keep no shuffle files."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from statemint.config import SHUFFLE_CLEANUP_CONF, stored


def _shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name for top in folders for _, _, names in os.walk(top.getPath()) for name in names if name.startswith("shuffle_")}


def test_stored_rows_keep_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP_CONF)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
    rows = stored(counts)
    until = time.time() + 20
    while (left := _shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting
    for again in (rows, counts, counts):
        assert sorted(map(tuple, again.collect())) == [(digit, 100) for digit in range(10)]
