"""Writers of stored tables: clustered ledgers, quarantines and review sets.

Every writer targets a new folder and refuses to overwrite an existing one,
so a job never replaces the table it is reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from statemint.config import work_folder

# One task sorts the rows of a file, which take several times as many bytes there as in the file.
FILE_BYTES = 64 << 20
# A ledger row takes about 150 bytes on its way to that task, however well the stored rows compress.
ROWS_PER_FILE = 500_000


def file_count(df: DataFrame, file_bytes: int = FILE_BYTES) -> int:
    """How many files of about ``file_bytes`` the table needs, by Spark's own estimate of its size.

    For stored tables that is the size of their files, also after filters and
    unions, so a result may take somewhat fewer bytes but never far more. For
    joins Spark multiplies the sizes of both sides: give their number of files instead.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(1, -(-size // file_bytes))


def files_for_rows(rows: int) -> int:
    """How many files a ledger of so many rows needs."""
    return max(1, -(-rows // ROWS_PER_FILE))


def write_clustered(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    num_files: int | None = None,
    file_bytes: int = FILE_BYTES,
) -> str:
    """Store ``df`` as Snappy Parquet range-partitioned and sorted by ``key``.

    Each file holds one contiguous key range in key order, so Parquet
    min/max statistics let account and date filters skip whole files and
    row groups; a hot account simply spans several files. The number of files
    grows with the table unless ``num_files`` fixes it.
    """
    n = num_files or file_count(df, file_bytes)
    (
        df.repartitionByRange(n, *key)
        .sortWithinPartitions(*key)
        .write.mode("errorifexists")
        .option("compression", "snappy")
        .parquet(path)
    )
    return path


def write_aside(df: DataFrame, purpose: str) -> str:
    """Write rows set aside (quarantined or flagged) to a new shared folder; returns its path."""
    path = work_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return path
