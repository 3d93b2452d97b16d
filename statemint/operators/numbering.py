"""Gap-free line numbers that scale past one task per group.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a
group to one task. A statement of the busiest account holds a tenth of the
ledger, so that one task would sort a tenth of the data alone. Instead rows
are range-partitioned on ``g + o`` (a hot group spreads over many balanced
partitions), sorted within partitions, and numbered by position; a small
table of per-partition run lengths then supplies each run's offset.

Where columns are known that cut a group into small cells in its own order,
such as the hours of an account's postings, the cells' row counts supply the
offsets and no row needs to be stored first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statemint.config import checkpoint_dir

# monotonically_increasing_id() keeps the partition index above bit 33 and the
# row's position within its partition below.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    name: str = "NO",
    num_partitions: int | None = None,
    total: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``name``: 1..n within each ``partition_by`` group in ``order_by`` order.

    Equivalent to ``row_number()`` over ``partitionBy(partition_by)
    .orderBy(order_by)``. Order keys must be unique within a group for the
    numbers to be reproducible; group columns must not be NULL. With no
    ``partition_by`` the number is a global position. ``total`` names an
    optional column with the group's row count. ``distinct`` drops repeated
    rows inside the range shuffle, so copies cost no extra exchange.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    partition_by = list(partition_by)
    keys = [*partition_by, *order_by]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    # Materialise positions once so every later use sees the same values,
    # even if executors are lost and stages rerun.
    ranged = df.repartitionByRange(n, *keys)
    if distinct:
        ranged = ranged.distinct()
    tagged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row_id", _POSITION_BITS))
        .checkpoint(eager=True)
    )

    runs = tagged.groupBy(*partition_by, "_part").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_run")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs = runs.withColumn("_before", F.coalesce(F.sum("_run").over(earlier), F.lit(0)))
    if total:
        runs = runs.withColumn(total, F.sum("_run").over(Window.partitionBy(*partition_by)))

    return (
        tagged.join(runs.drop("_run"), [*partition_by, "_part"])
        .withColumn(name, F.col("_row_id") - F.col("_first_id") + F.col("_before") + F.lit(1))
        .drop("_row_id", "_part", "_first_id", "_before")
    )


def number_rows_by_cell(df: DataFrame, partition_by: Sequence[str], cell: Sequence[Column], order_by: Sequence[str], name: str = "NO") -> DataFrame:
    """Add ``name``: 1..n within each ``partition_by`` group in ``order_by`` order, without storing the rows first.

    ``cell`` holds expressions that never decrease along ``order_by`` within a
    group. A cell's rows meet in one task; its first number follows from the counts of
    the cells before it. Copies of a row are dropped on the way. Group
    columns and cells must not be NULL.
    """
    group = list(partition_by)
    cells = [f"_cell{i}" for i in range(len(cell))]
    rows = df.select("*", *[c.alias(n) for c, n in zip(cell, cells, strict=True)])
    # Copies share a cell, so one exchange serves to drop them, to count and to number.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(n, *group, *cells).distinct()
    earlier = Window.partitionBy(*group).orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*group, *cells).agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select(*group, *cells, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, *cells).orderBy(*order_by)
    numbered = rows.withColumn("_at", F.row_number().over(within)).join(starts, [*group, *cells])
    return numbered.withColumn(name, F.col("_before") + F.col("_at")).drop(*cells, "_before", "_at")
