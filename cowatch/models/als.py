"""Block-partitioned alternating least squares (ALS) that avoids skew from popular movies.

The values are partitioned into blocks by user. Each block solves for its user factors with the
movie factors fixed, then computes partial sums of each movie's normal equations. The partial sums
are merged and solved once per movie, so the model does not depend on the block size.
Blocks are stored in packed binary form, and a worker unpacks only one batch of users at a time.
Multiple objectives can share the same passes over the data, with their factors concatenated.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pandas import Index
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.vectors import random_vector, l2_normalize
from cowatch.models.linear_algebra import gram
from cowatch.plans.batches import rebatch_by_key
from cowatch.plans.broadcast import join_strategy
from cowatch.plans.shipping import ship_package
from cowatch.plans.workspace import materialize, write_through
from cowatch.sources.folders import temporary_folder

VALUES_PER_BLOCK = 1_000_000
VALUES_PER_BATCH = 200_000
MOVIES_PER_SOLVER = 20_000
MATMUL_BATCH_ROWS = 4_096
MATMUL_BATCH_GROUPS = 512
_PACKED_SCHEMA = (
    "block int, user_ids binary, lengths binary, movie_ids binary, values binary"
)
_SUMS_SCHEMA = "solver int, movie_id long, sums array<double>"


@dataclass(frozen=True)
class Objective:
    """Squared error with L2 regularization scaled by each user's or movie's number of values.

    Setting ``confidence`` enables implicit feedback: missing pairs count as zeros with weight 1,
    and observed pairs have weight ``1 + confidence`` (Hu, Koren and Volinsky, 2008).
    """

    rank: int
    regularization: float
    confidence: float | None = None

    @property
    def width(self) -> int:
        """The length of the packed normal equations for one user or movie."""
        return (self.rank + 1) * (self.rank + 2) // 2 + 1

    def sums(self, factors: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Build the normal equations for users or movies with the same number of ``values``.

        ``factors`` holds the other side's fixed factors. Each output row is the upper triangle of
        a sum of outer products, followed by the number of values.
        """
        i, j = _upper_triangle_indices(self.rank + 1)
        design = np.dstack([factors, values])
        products = design.transpose(0, 2, 1) @ design
        return np.column_stack([products[:, i, j], np.full(*values.shape)])

    def best(
        self, factors: np.ndarray, values: np.ndarray, gram_matrix: np.ndarray | None
    ) -> np.ndarray:
        """Solve for the optimal factors of users or movies with the same number of ``values``.

        Most have fewer values than factors. The Woodbury identity then gives the same solution
        from a system with one equation per value.
        """
        count = values.shape[1]
        if count >= self.rank or self.regularization <= 0:
            return self.solve(self.sums(factors, values), gram_matrix)
        if self.confidence is None:
            weight = 1
            rhs_scale = 1
            scaled_factors = factors / (self.regularization * count)
        else:
            inverse = np.linalg.inv(
                gram_matrix + self.regularization * count * np.eye(self.rank)
            )
            weight = self.confidence
            rhs_scale = 1 + self.confidence
            scaled_factors = factors @ inverse
        lhs = np.eye(count) + weight * np.einsum(
            "oik,ojk->oij", scaled_factors, factors
        )
        coefficients = np.linalg.solve(lhs, values[..., None])[..., 0]
        return rhs_scale * np.einsum("oi,oik->ok", coefficients, scaled_factors)

    def solve(self, sums: np.ndarray, gram_matrix: np.ndarray | None) -> np.ndarray:
        """Solve packed normal equations. ``gram_matrix`` covers all factors of the fixed side."""
        i, j = _upper_triangle_indices(self.rank + 1)
        packed_indices = np.empty((self.rank + 1, self.rank + 1), int)
        packed_indices[i, j] = packed_indices[j, i] = np.arange(len(i))
        lhs = sums[:, packed_indices[:-1, :-1]]
        rhs = sums[:, packed_indices[:-1, -1:]]
        if self.confidence is not None:
            lhs = gram_matrix + self.confidence * lhs
            rhs = (1 + self.confidence) * rhs
        penalty = self.regularization * sums[:, -1, None, None] * np.eye(self.rank)
        return np.linalg.solve(lhs + penalty, rhs)[..., 0]


class FactorProblem:
    """ALS input with one ``value`` per user-movie pair, prepared once and reused across fits."""

    def __init__(self, values: DataFrame, values_per_block: int = VALUES_PER_BLOCK):
        self._spark = values.sparkSession
        ship_package(self._spark)
        values = materialize(values.select("user_id", "movie_id", "value"))
        parallelism = self._spark.sparkContext.defaultParallelism
        self._blocks = max(parallelism, math.ceil(values.count() / values_per_block))
        values = values.withColumn(
            "block", F.pmod(F.hash("user_id"), F.lit(self._blocks))
        )
        sorted_values = self._in_blocks(values).sortWithinPartitions(
            "user_id", "movie_id"
        )
        self._packed = sorted_values.mapInArrow(
            partial(_pack_block, size=VALUES_PER_BATCH), _PACKED_SCHEMA
        )
        self._routes = materialize(values.select("block", "movie_id").distinct())

    def fit(self, objective: Objective, iterations: int) -> tuple[DataFrame, DataFrame]:
        """Fit one objective and return the user and movie ``factors``."""
        return self.fit_together([objective], iterations)

    def fit_together(
        self, objectives: Sequence[Objective], iterations: int
    ) -> tuple[DataFrame, DataFrame]:
        """Fit all objectives and return their user and movie ``factors``, concatenated in order."""
        initial_vectors = (
            l2_normalize(random_vector("movie_id", objective.rank))
            for objective in objectives
        )
        initial_factors = F.concat(*initial_vectors).alias("factors")
        movies = materialize(
            self._routes.select("movie_id")
            .distinct()
            .select("movie_id", initial_factors)
        )
        num_movies = movies.count()
        strategy = join_strategy(movies)
        num_solvers = max(
            min(self._blocks, num_movies), math.ceil(num_movies / MOVIES_PER_SOLVER), 1
        )
        blocks = self._in_blocks(self._packed).persist()
        try:
            blocks.count()
            with temporary_folder(self._spark) as temp_dir:
                for iteration in range(iterations):
                    block_fn = partial(_compute_block_sums, solvers=num_solvers)
                    sums = self._per_block(
                        blocks,
                        movies.hint(strategy),
                        objectives,
                        block_fn,
                        _SUMS_SCHEMA,
                    )
                    updated_movies = sums.repartitionById(
                        num_solvers, "solver"
                    ).mapInArrow(
                        partial(_solve_movies, objectives),
                        "movie_id long, factors array<double>",
                    )
                    movies = write_through(updated_movies, f"{temp_dir}/{iteration}")
                movies = materialize(movies)
            return materialize(self.solve_users(movies, *objectives)), movies
        finally:
            blocks.unpersist()

    def solve_users(self, movies: DataFrame, *objectives: Objective) -> DataFrame:
        """Solve for user ``factors``. ``movies`` must hold fixed factors for every input movie."""
        blocks = self._in_blocks(self._packed)
        hinted_movies = movies.hint(join_strategy(movies))
        schema = "user_id long, factors array<double>"
        return self._per_block(
            blocks, hinted_movies, objectives, _solve_block_users, schema
        )

    def _per_block(
        self,
        blocks: DataFrame,
        movies: DataFrame,
        objectives: Sequence[Objective],
        block_fn: Callable[["_Block"], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each user block with its movie factors and apply ``block_fn`` to it."""
        is_explicit = all(objective.confidence is None for objective in objectives)
        gram_matrix = None if is_explicit else gram(movies, "factors")

        def process_block(packed: pa.Table, factors: pa.Table) -> pa.Table:
            return block_fn(_Block(packed, factors, objectives, gram_matrix))

        block_factors = self._in_blocks(self._routes.join(movies, "movie_id"))
        return (
            blocks.groupBy("block")
            .cogroup(block_factors.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        # Re-alias the columns to avoid ambiguity when cogrouping DataFrames with shared lineage.
        return df.toDF(*df.columns).repartitionById(self._blocks, "block")


class _Block:
    """A block's packed values and its fixed movie factors, sorted by movie id."""

    def __init__(
        self,
        packed: pa.Table,
        movies: pa.Table,
        objectives: Sequence[Objective],
        gram_matrix: np.ndarray | None,
    ):
        movies = movies.sort_by("movie_id")
        self.packed, self.background = packed, gram_matrix
        self.parts = list(
            zip(
                objectives,
                _lengths_to_slices([o.rank for o in objectives]),
                strict=True,
            )
        )
        self.movie_ids = movies["movie_id"].to_numpy()
        self.fixed = _matrix(movies["factors"].combine_chunks())

    def batches(self) -> Iterator["_Batch"]:
        """Lazily unpack each batch and solve for its user factors."""
        return (_Batch(self, row) for row in range(len(self.packed)))


class _Batch:
    """A batch of users' values and solved factors, with zero-based user and movie indices."""

    def __init__(self, block: _Block, row: int):
        def unpack_column(name: str, dtype: type = np.int64) -> np.ndarray:
            return np.frombuffer(block.packed[name][row].as_buffer(), dtype)

        self.user_ids = unpack_column("user_ids")
        self.values = unpack_column("values", np.float64)
        self.users = np.repeat(np.arange(len(self.user_ids)), unpack_column("lengths"))
        self.movies = Index(block.movie_ids).get_indexer(unpack_column("movie_ids"))
        if self.movies.min() < 0:
            raise ValueError("every movie of these users needs factors")
        self.user_factors = np.empty((len(self.user_ids), block.fixed.shape[1]))
        for user_indices, value_indices in _group_by_size(self.users):
            factors = block.fixed[self.movies[value_indices]]
            values = self.values[value_indices]
            for objective, dims in block.parts:
                gram_matrix = (
                    None if block.background is None else block.background[dims, dims]
                )
                self.user_factors[user_indices, dims] = objective.best(
                    factors[..., dims], values, gram_matrix
                )


def _pack_block(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Pack a block, already sorted by user, into binary rows of about ``size`` values each."""
    for batch in rebatch_by_key(batches, "user_id", size):
        user_ids, lengths = np.unique(batch["user_id"].to_numpy(), return_counts=True)
        arrays = {
            "user_ids": user_ids.astype(np.int64),
            "lengths": lengths.astype(np.int64),
            "movie_ids": batch["movie_id"].to_numpy().astype(np.int64),
            "values": batch["value"].to_numpy().astype(np.float64),
        }
        row = {name: [array.tobytes()] for name, array in arrays.items()}
        yield pa.record_batch({"block": batch["block"][:1]} | row)


def _group_by_size(group_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-sized groups as their ids and a matrix of their value indices."""
    order = np.sort(group_ids * len(group_ids) + np.arange(len(group_ids))) % len(
        group_ids
    )
    counts = np.bincount(group_ids)
    offsets = np.cumsum(counts) - counts
    for count in np.unique(counts[counts > 0]):
        same_size_ids = np.flatnonzero(counts == count)
        batch_size = min(math.ceil(MATMUL_BATCH_ROWS / count), MATMUL_BATCH_GROUPS)
        for ids in (
            same_size_ids[i : i + batch_size]
            for i in range(0, len(same_size_ids), batch_size)
        ):
            yield ids, order[offsets[ids, None] + np.arange(count)]


def _solve_block_users(block: _Block) -> pa.Table:
    return pa.concat_tables(
        pa.table({"user_id": batch.user_ids, "factors": _rows(batch.user_factors)})
        for batch in block.batches()
    )


def _compute_block_sums(block: _Block, solvers: int) -> pa.Table:
    """Compute a block's partial sums of each movie's normal equations.

    Every solver also gets the block's user Gram matrix, in a row with a null ``movie_id``.
    """
    movie_ids, user_gram = block.movie_ids, 0
    sums = np.zeros(
        (len(movie_ids), sum(objective.width for objective, _ in block.parts))
    )
    for batch in block.batches():
        for movie_indices, value_indices in _group_by_size(batch.movies):
            for start in range(0, value_indices.shape[1], MATMUL_BATCH_ROWS):
                chunk = value_indices[:, start : start + MATMUL_BATCH_ROWS]
                factors, values = (
                    batch.user_factors[batch.users[chunk]],
                    batch.values[chunk],
                )
                chunk_sums = [
                    objective.sums(factors[..., dims], values)
                    for objective, dims in block.parts
                ]
                sums[movie_indices] += np.hstack(chunk_sums)
        user_gram += batch.user_factors.T @ batch.user_factors
    user_gram = np.tile(user_gram.ravel(), (solvers, 1))
    return pa.table(
        {
            "solver": np.append(hash_array(movie_ids) % solvers, range(solvers)).astype(
                np.int32
            ),
            "movie_id": pa.concat_arrays(
                [pa.array(movie_ids), pa.nulls(solvers, pa.int64())]
            ),
            "sums": pa.concat_arrays([_rows(sums), _rows(user_gram)]),
        }
    )


def _solve_movies(
    objectives: Sequence[Objective], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for movie_id, sums in zip(
            batch["movie_id"].to_pylist(), batch["sums"], strict=True
        ):
            totals[movie_id] = totals.get(movie_id, 0) + sums.values.to_numpy()
    flat_gram = totals.pop(None, None)
    if totals:
        factor_slices = _lengths_to_slices([objective.rank for objective in objectives])
        equation_slices = _lengths_to_slices(
            [objective.width for objective in objectives]
        )
        user_gram, sums = flat_gram.reshape(factor_slices[-1].stop, -1), np.stack(
            list(totals.values())
        )
        factors = [
            objective.solve(sums[:, equation_slice], user_gram[dims, dims])
            for objective, equation_slice, dims in zip(
                objectives, equation_slices, factor_slices, strict=True
            )
        ]
        yield pa.record_batch(
            {"movie_id": list(totals), "factors": _rows(np.hstack(factors))}
        )


def _lengths_to_slices(lengths: Sequence[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(accumulate(lengths, initial=0))]


@cache
def _upper_triangle_indices(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(size)


def _matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rows(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
