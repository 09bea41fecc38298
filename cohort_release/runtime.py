"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate tables are cut from their lineage with reliable checkpoints or
written tables under the folder the cluster names in ``spark.checkpoint.dir``,
never under a machine-local temporary folder, so a lost executor only costs a
re-read of stored files.
"""

from __future__ import annotations

import contextlib
import contextvars
import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set: a cluster job must be told where shared storage is.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can read"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/cohort_release/{purpose}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under the shared checkpoint folder where every run over ``source`` keeps what must not change."""
    return f"{checkpoint_dir(spark)}/cohort_release/{purpose}/{hashlib.sha256(source.encode()).hexdigest()[:32]}"


# Folder that materialized tables of the current run go to, when a run owns one.
_scratch_root: contextvars.ContextVar[str | None] = contextvars.ContextVar("scratch_root", default=None)


@contextlib.contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A folder for the intermediate tables of one run, removed when the run ends.

    Only for runs that consume every intermediate table before they return
    (such as one wave release); the folder is created here, so removing it
    never touches data the run did not make.
    """
    root = new_work_dir(spark, f"scratch-{purpose}")
    token = _scratch_root.set(root)
    try:
        yield root
    finally:
        _scratch_root.reset(token)
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared checkpoint folder
    and continue from the stored copy, cutting the lineage.

    Used where a result is read by several later steps, or where later steps
    need the exact same rows (partition ids, generated values) on every retry.
    Unlike an eager ``checkpoint()``, which computes its input once to count it
    and again to save it, the write computes it once, and the stored copy gives
    the optimizer real sizes for later join decisions. ``rows_per_file`` keeps tables of
    very large rows in small files, so that later tasks read few rows each.
    """
    scratch = _scratch_root.get()
    path = f"{scratch}/{uuid.uuid4().hex}" if scratch else new_work_dir(df.sparkSession, "tables")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.parquet(path)
