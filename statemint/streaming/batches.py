"""What a stream has learned so far, stored batch by batch and folded into snapshots.

Every micro-batch writes a small summary under its own number, so a batch that
runs again after a stop replaces what it wrote before. From time to time all
summaries of finished batches are folded into one snapshot. A read opens the
newest whole snapshot and the few summaries after it, however long the stream
has been running.

A snapshot counts once Spark has marked it as written. One that a crash left
unfinished is ignored and the summaries it was made from are still there, so
nothing is lost. Summaries and snapshots that a newer snapshot covers are no longer
read; whoever looks after the storage may delete them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from statemint.sources.files import child_names, exists

# Summaries that pile up before they are folded.
FOLD_AFTER = 32


def _numbers(folder: str, prefix: str) -> list[int]:
    """The numbers in the names of the folder's children, ascending."""
    return [int(name.removeprefix(prefix)) for name in child_names(folder) if name.startswith(prefix)]


@dataclass(frozen=True)
class BatchLog:
    """The summaries under ``root``; ``combine`` makes one table of several summaries' rows.

    Combining must not depend on how rows are spread over summaries, and its
    result must be a summary again.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    fold_after: int = FOLD_AFTER

    def _summary(self, batch: int) -> str:
        return f"{self.root}/batch={batch:012d}"

    def _snapshot(self, batch: int) -> str:
        """Where the snapshot of all batches before this one lies."""
        return f"{self.root}-snapshots/before={batch:012d}"

    def _sources(self, before: int | None) -> list[str]:
        """The newest whole snapshot, if any, and the summaries after it."""
        end = float("inf") if before is None else before
        snapshots = [n for n in _numbers(f"{self.root}-snapshots", "before=") if n <= end]
        newest = [n for n in snapshots if exists(f"{self._snapshot(n)}/_SUCCESS")][-1:]
        later = [n for n in _numbers(self.root, "batch=") if max(newest, default=0) <= n < end]
        return [*map(self._snapshot, newest), *map(self._summary, later)]

    def started(self) -> bool:
        return bool(self._sources(0))

    def start(self, rows: DataFrame) -> None:
        """Store what is known before the first batch."""
        rows.write.mode("overwrite").parquet(self._snapshot(0))

    def read(self, before: int | None = None) -> DataFrame:
        """Everything learned so far, or by the batches before a given one."""
        folders = self._sources(before)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.combine(self.spark.read.schema(self.schema).parquet(*folders))

    def write(self, batch: int, summary: DataFrame) -> None:
        """Store a batch's summary in place of an earlier attempt's, after folding the batches before it if they are many.

        Only finished batches are folded: when this one runs again, it still finds what was known before it.
        """
        if len(self._sources(batch)) > self.fold_after:
            self.read(batch).write.mode("overwrite").parquet(self._snapshot(batch))
        summary.write.mode("overwrite").parquet(self._summary(batch))
