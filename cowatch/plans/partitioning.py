"""Partitioning helpers for stages whose input size is a poor estimate of their cost."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_SORT = 1_000_000


def task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, raised to the default parallelism to avoid idle cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def tasks_for(
    spark: SparkSession, num_rows: int, rows_per_task: int = ROWS_PER_SORT
) -> int:
    """Return the task count for ``rows_per_task``, rounded up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(num_rows / (rows_per_task * num_cores)), 1)


def repartition_for_fanout(frame: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` before a step that expands each row into many.

    Adaptive query execution (AQE) sizes tasks by their input and would coalesce these rows into a
    few huge tasks. An explicit partition count prevents this.
    """
    return frame.repartition(task_count(frame.sparkSession), *keys)


@contextmanager
def cached_by(frame: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache ``frame``, partitioned and sorted by ``key``, for repeated reads within the context.

    Caching preserves lineage, so lost partitions are recomputed.
    """
    cached = repartition_for_fanout(frame, key).sortWithinPartitions(key).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
