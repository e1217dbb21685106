"""Top-N retrieval of unseen movies by factor dot product, using blocked matrix multiplication."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.operators.ranking import LIST_SIZE, top_n
from cowatch.operators.recommend import LIST_COLUMNS
from cowatch.plans.workspace import materialize

USERS_PER_BLOCK = 50_000
MOVIES_PER_SHARD = 25_000
MATMUL_BATCH_USERS = 64
# Quantizing factors makes dot products exact, so scores don't depend on the block's other users.
QUANTIZATION_STEP = 2.0**-22


def top_n_by_factors(
    users: DataFrame,
    movies: DataFrame,
    seen_sets: DataFrame,
    n: int = LIST_SIZE,
    movies_per_shard: int = MOVIES_PER_SHARD,
) -> DataFrame:
    """Rank the movies not in each user's seen ``movies``, breaking ties by lower movie id.

    Each task multiplies a bounded block of users by a bounded shard of movies and returns only
    the top ``n`` per user. The remaining scores are never materialized as rows.
    """
    users = materialize(users.join(seen_sets, "user_id"))
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(users.count() / USERS_PER_BLOCK), parallelism)
    num_shards = max(math.ceil(movies.count() / movies_per_shard), 1)

    def get_tile_top_n(block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if block.empty or shard.empty:
            return pd.DataFrame()
        shard = shard.sort_values("movie_id")
        movie_ids = pd.Index(shard["movie_id"])
        user_factors, movie_factors = (
            np.round(np.stack(pdf["factors"]) / QUANTIZATION_STEP) * QUANTIZATION_STEP
            for pdf in (block, shard)
        )
        seen, results = block["movies"].to_numpy(), []
        for start in range(0, len(block), MATMUL_BATCH_USERS):
            batch_slice = slice(start, start + MATMUL_BATCH_USERS)
            scores = user_factors[batch_slice] @ movie_factors.T
            rows = np.arange(len(scores))
            seen_rows = np.repeat(rows, [len(ids) for ids in seen[batch_slice]])
            seen_columns = movie_ids.get_indexer(np.concatenate(seen[batch_slice]))
            scores[seen_rows[seen_columns >= 0], seen_columns[seen_columns >= 0]] = (
                -np.inf
            )
            for _ in range(n):
                top_columns = scores.argmax(axis=1)
                results.append((start + rows, top_columns, scores[rows, top_columns]))
                scores[rows, top_columns] = -np.inf
        user_indices, movie_indices, top_scores = map(
            np.concatenate, zip(*results, strict=True)
        )
        id_columns = {
            "user_id": block["user_id"].to_numpy()[user_indices],
            "movie_id": movie_ids[movie_indices],
        }
        return pd.DataFrame({**id_columns, "score": top_scores})[
            np.isfinite(top_scores)
        ]

    block_start = _hash_bucket("user_id", num_blocks) * num_shards
    user_tiles = F.sequence(block_start, block_start + num_shards - 1)
    movie_tiles = F.sequence(
        _hash_bucket("movie_id", num_shards),
        F.lit(num_blocks * num_shards - 1),
        F.lit(num_shards),
    )
    users_by_tile, movies_by_tile = (
        df.withColumn("tile", F.explode(tiles))
        .repartitionById(num_blocks * num_shards, "tile")
        .groupBy("tile")
        for df, tiles in ((users, user_tiles), (movies, movie_tiles))
    )
    schema = "user_id bigint, movie_id bigint, score double"
    candidates = users_by_tile.cogroup(movies_by_tile).applyInPandas(
        get_tile_top_n, schema
    )
    return top_n(candidates, n).select(*LIST_COLUMNS)


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(num_buckets))
