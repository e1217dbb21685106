"""Python worker setup for running the operators."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from cowatch.plans.shipping import ship_package

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A text batch grows tenfold during processing, outside Spark-managed memory.
BATCH_BYTES = 8 * 1024 * 1024
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    ship_package(spark)


def vocabulary_path(filename: str) -> str:
    """Return the path to ``filename`` under the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file so executors don't need a local copy."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
