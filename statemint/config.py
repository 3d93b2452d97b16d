"""Where jobs keep intermediate and written tables.

Jobs never pick a machine-local folder: they read the shared checkpoint
folder that the cluster names in ``spark.checkpoint.dir`` (or that was set on
the SparkContext) and create uniquely named folders beneath it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
DOCUMENTS_CONF = "spark.statemint.documents.dir"
STREAMS_CONF = "spark.statemint.streams.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/statemint/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a checkpoint; the shuffle files that led to it go as soon as it is written.

    Otherwise Spark keeps them until the driver happens to collect its garbage,
    and a job of many steps holds those of all steps on disk at once.
    """
    checkpoint_dir(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_CONF, "false")
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # The setting holds for queries made under it, so ``df`` itself stays as it is.
        return df.select("*").checkpoint()
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, before)


def stream_folder(spark: SparkSession, purpose: str, tables_dir: str) -> str:
    """Where a stream over these tables keeps its progress and results.

    Under the folder that ``spark.statemint.streams.dir`` names it is the same
    on every run, so the stream resumes where it stopped. Without that setting
    it is a new work folder, and the stream starts from the beginning.
    """
    configured = spark.conf.get(STREAMS_CONF, None)
    if not configured:
        return work_folder(spark, purpose)
    return f"{configured.rstrip('/')}/{_tables_id(tables_dir)}/{purpose}"


def _tables_id(tables_dir: str) -> str:
    return hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def document_root(spark: SparkSession, tables_dir: str) -> str:
    """The lasting folder under which documents of these tables lie at their link paths.

    ``spark.statemint.documents.dir`` names it; without that setting it is a
    folder for these tables beside the shared checkpoints, the same on every run.
    """
    configured = spark.conf.get(DOCUMENTS_CONF, None)
    if configured:
        return configured.rstrip("/")
    session_folder = checkpoint_dir(spark).rstrip("/")
    shared = session_folder.rsplit("/", 1)[0]
    return f"{shared}/statemint-documents/{_tables_id(tables_dir)}"
