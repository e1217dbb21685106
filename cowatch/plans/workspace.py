"""Materialize intermediate results to shared storage so they survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    current = sc.getCheckpointDir()
    if configured:
        if (
            current is None
            or posixpath.normpath(urlparse(configured).path or "/") not in current
        ):
            sc.setCheckpointDir(configured)
    elif current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cowatch-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    shared_checkpoint_dir(frame.sparkSession)
    with _shuffle_cleanup(frame.sparkSession):
        # The cleanup setting only applies to DataFrames created while it is enabled.
        return frame.select("*").checkpoint()


def write_through(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Round-trip through Parquet in shared storage to truncate lineage and reset the size estimate.

    A checkpoint inherits its plan's estimate. A loop that joins a DataFrame with one derived from
    it squares that estimate on every iteration, until planning takes longer than execution. Loops
    should pass a ``path`` in a temporary directory so that each iteration's output is cleaned up.
    """
    spark = frame.sparkSession
    path = path or scratch_path(spark, "table")
    with _shuffle_cleanup(spark):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on job completion, unless the session already configures it.

    Shuffle files are not needed once the result is saved. They would otherwise fill executor disks
    until garbage collection happened to free them.
    """
    if spark.conf.get(CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP_SETTING)
