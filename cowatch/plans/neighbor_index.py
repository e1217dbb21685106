"""Index for joining user-movie rows to every neighbour of each movie."""

import math
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.plans.broadcast import fits_broadcast, join_strategy
from cowatch.plans.partitioning import task_count
from cowatch.plans.shipping import ship_package
from cowatch.plans.workspace import materialize

# Each row fans out to hundreds, so tasks are kept small enough for the aggregation hash table to
# fit in the CPU cache. On large inputs the task count is capped and each task takes more rows.
ROWS_PER_TASK = 3_000
MAX_TASKS_PER_PARTITION = 64
# Shards are larger because each needs its own copy of the neighbour lists it uses. Their aggregates
# still fit in task memory.
ROWS_PER_SHARD = 100_000
# Users with more than HEAVY_USER_ROWS rows are scored in parts of about CELLS_PER_PART cells each.
HEAVY_USER_ROWS = 2_000
CELLS_PER_PART = 2_000_000

SHARD = "_shard"
PART = "_part"


class NeighborIndex:
    """A sparse ``movie_a`` by ``movie_b`` matrix, stored as one neighbour list per ``movie_a``.

    Joining ratings to the matrix fans each row out to hundreds, so the result must never be
    shuffled. :meth:`expand` sends the lists to the users' partitions instead: all rows for a user
    and ``movie_b`` are produced in one task and can be aggregated locally. The fan-out is not
    partitioned by movie, so popular movies do not cause skew.
    """

    def __init__(self, cells: DataFrame):
        self._lists = materialize(_packed(cells, "movie_a"))
        self._is_small = fits_broadcast(self._lists)

    def cells(self) -> DataFrame:
        """Return the table that the index was built from."""
        return self._lists.select("movie_a", F.inline("_neighbors"))

    @cached_property
    def arrays(self) -> Broadcast | None:
        """The matrix as broadcast CSR arrays for Python workers, or None if empty or too large.

        Movies are indexed by their position in ``ids``. ``starts`` holds the row offsets and
        ``columns`` holds the ``movie_b`` indices. All other values are stored as doubles.
        """
        if not self._is_small:
            return None
        cells = (
            self.cells()
            .toArrow()
            .sort_by([("movie_a", "ascending"), ("movie_b", "ascending")])
        )
        if not len(cells):
            return None
        values = {name: cells[name].to_numpy() for name in cells.column_names}
        movie_a = values.pop("movie_a")
        movie_b = values.pop("movie_b")
        movie_ids = np.union1d(movie_a, movie_b)
        ship_package(self._lists.sparkSession)
        return self._lists.sparkSession.sparkContext.broadcast(
            {
                "ids": movie_ids.astype(np.int64),
                "starts": np.append(np.searchsorted(movie_a, movie_ids), len(movie_a)),
                "columns": np.searchsorted(movie_ids, movie_b).astype(np.int32),
                **{name: column.astype(np.float64) for name, column in values.items()},
            }
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the matrix cells on ``movie_a`` and ``movie_b``."""
        cells = self.cells().hint("broadcast" if self._is_small else "merge")
        return df.join(cells, ["movie_a", "movie_b"])

    def expand(self, df: DataFrame) -> DataFrame:
        """Inner join ``df``, which must contain ``user_id``, to the matrix cells on ``movie_a``.

        Group the result by :func:`user_grouping_key` to avoid a shuffle.
        """
        spark, num_rows = df.sparkSession, df.count()
        if not self._is_small:
            return self._ship_lists(
                df, max(task_count(spark), num_rows // ROWS_PER_SHARD)
            )
        num_partitions = max(
            math.ceil(num_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
        )
        num_partitions = min(
            num_partitions, MAX_TASKS_PER_PARTITION * task_count(spark)
        )
        by_user = df.repartition(num_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
        joined = by_user.join(F.broadcast(self._lists), "movie_a")
        return joined.select(*df.columns, F.inline("_neighbors"))

    def _ship_lists(self, df: DataFrame, num_shards: int) -> DataFrame:
        """Join by shuffling each neighbour list once to every user shard that rated its movie."""
        df, neighbor_lists = self._split_heavy_users(df)
        join_keys = neighbor_lists.drop("_neighbors").columns
        shard_hash = F.hash("user_id").cast("long") + (
            F.col(PART) if PART in join_keys else 0
        )
        return (
            df.groupBy(
                F.pmod(shard_hash, F.lit(num_shards)).cast("int").alias(SHARD),
                *join_keys,
            )
            .agg(F.collect_list(F.struct(df.drop(*join_keys).columns)).alias("_raters"))
            .join(neighbor_lists.hint("merge"), join_keys)
            .repartitionById(num_shards, SHARD)
            .select(SHARD, *join_keys, "_neighbors", F.inline("_raters"))
            .select(SHARD, *df.columns, F.inline("_neighbors"))
        )

    def _split_heavy_users(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Replicate the rows of any users with very long histories once per candidate part.

        Returns the rows and the neighbour lists to join them to. Part 0 denotes the full list.
        """
        num_cells = self._lists.agg(F.sum(F.size("_neighbors"))).first()[0] or 0
        num_parts = math.ceil(num_cells / CELLS_PER_PART)
        if num_parts <= 1:
            return df, self._lists
        row_counts = df.groupBy("user_id").agg(F.count("*").alias("_rows"))
        heavy_users = materialize(row_counts.where(F.col("_rows") > HEAVY_USER_ROWS))
        if heavy_users.isEmpty():
            return df, self._lists
        all_parts = F.sequence(F.lit(1), F.lit(num_parts))
        user_parts = F.when(F.isnotnull("_rows"), all_parts).otherwise(F.lit([0]))
        flagged = df.join(
            heavy_users.hint(join_strategy(heavy_users)), "user_id", "left"
        )
        cells_with_part = self.cells().withColumn(
            PART, F.pmod(F.hash("movie_b"), F.lit(num_parts)) + 1
        )
        return (
            flagged.select(*df.columns, F.explode(user_parts).alias(PART)),
            self._lists.withColumn(PART, F.lit(0)).unionByName(
                _packed(cells_with_part, "movie_a", PART)
            ),
        )


class CellLookup:
    """Task-local lookup of individual cells in :attr:`NeighborIndex.arrays`."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._arrays = arrays
        self._movies = pd.Index(arrays["ids"])
        row_indices = np.repeat(np.arange(len(self._movies)), np.diff(arrays["starts"]))
        self._cells = pd.Index(self._key(row_indices, arrays["columns"]))

    def numbers(self, movie_ids: np.ndarray) -> np.ndarray:
        """Map movie ids to matrix indices, using -1 for unknown movies."""
        return self._movies.get_indexer(movie_ids)

    def values(
        self, name: str, row_indices: np.ndarray, col_indices: np.ndarray
    ) -> np.ndarray:
        """Return field ``name`` at the given matrix indices, using 0 for missing cells."""
        positions = self._cells.get_indexer(self._key(row_indices, col_indices))
        return np.where(positions < 0, 0.0, self._arrays[name][positions])

    def _key(self, row_indices: np.ndarray, col_indices: np.ndarray) -> np.ndarray:
        # Pad the stride by one so index -1 cannot collide with the previous row's last column.
        return row_indices * (len(self._movies) + 1) + col_indices


def user_grouping_key(expanded: DataFrame) -> list[str]:
    """Return the columns that group expanded rows by user without a shuffle.

    If they include ``PART``, each heavy user spans several groups with disjoint candidates.
    """
    return [name for name in (SHARD, PART, "user_id") if name in expanded.columns]


def _packed(cells: DataFrame, *key_cols: str) -> DataFrame:
    neighbor = F.struct(cells.drop(*key_cols).columns)
    return cells.groupBy(*key_cols).agg(F.collect_list(neighbor).alias("_neighbors"))
