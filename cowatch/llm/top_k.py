"""Exact top-k search by inner product.

Candidates are never shuffled: each of their partitions is a shard. Queries are broadcast
sequentially in blocks of a fixed byte size. Each task multiplies the block by its shard tile by
tile and keeps only the top k per query, and these partial results are merged by tree aggregation.
No other scores are materialized as rows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cowatch.llm.vectors import is_finite, iter_matrices_by_length
from cowatch.llm.workers import prepare_workers
from cowatch.plans.ordering import with_running_total
from cowatch.plans.workspace import materialize, scratch_path

BLOCK_BYTES = 32 * 1024 * 1024
TILE_QUERIES = 256
TILE_CANDIDATES = 4096
FAN_IN = 8
INT64_INFO = np.iinfo(np.int64)


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by lowest id. Candidates with the query's own id or a different dimension are
    skipped, so a query may get fewer than ``k`` results. Queries are deduplicated, but candidates
    are not. Rows with a null id, a null vector, or a null or non-finite vector component are
    ignored.

    If both sides have integer embeddings, scores are exact longs that saturate on overflow.
    Otherwise they are doubles.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    spark = queries.sparkSession
    prepare_workers(spark)
    dtype = (
        "long"
        if _has_integer_embeddings(queries) and _has_integer_embeddings(candidates)
        else "double"
    )
    corpus = _filter_valid_vectors(candidates, dtype)
    num_shards = corpus.rdd.getNumPartitions()
    blocks = _in_blocks(
        _filter_valid_vectors(queries, dtype).distinct(), k, block_bytes
    )
    schema = f"query_id long, rank int, vec_id long, score {dtype}"
    last_block = blocks.agg(F.max("block")).first()[0]
    if last_block is None:
        return spark.createDataFrame([], schema)
    path = scratch_path(spark, "top-k")
    for block_id in range(last_block + 1):
        block_bc = spark.sparkContext.broadcast(
            blocks.filter(F.col("block") == block_id).toArrow()
        )
        shard_top_k = corpus.mapInArrow(
            partial(_top_k_for_shard, block=block_bc, k=k),
            f"query long, query_id long, score {dtype}, vec_id long",
        )
        _merge_top_k(shard_top_k, num_shards, k, fan_in).write.mode("append").parquet(
            path
        )
        block_bc.destroy()
    return spark.read.schema(schema).parquet(path)


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of row vectors. Results are never -inf or the int64 min."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    with np.errstate(over="ignore", invalid="ignore"):
        products = left @ right.T
    if queries.dtype != np.int64:
        return np.nan_to_num(products, copy=False)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2.0**53:
        return products.astype(np.int64)
    # Doubles would lose precision. Longs may wrap midway, but are exact if the final sum fits.
    exact = queries @ candidates.T
    overflowed = np.abs(products - exact) > 2.0**63
    exact[overflowed] = np.where(
        products[overflowed] > 0, INT64_INFO.max, INT64_INFO.min
    )
    return np.maximum(exact, INT64_INFO.min + 1)


class _TopKAccumulator:
    """Tracks the running top k for queries of one dimension, in ascending score order."""

    def __init__(self, queries: pa.Table, vectors: np.ndarray, k: int):
        self._queries = queries
        self._vectors = vectors
        self._k = k
        self._own_ids = queries["vec_id"].to_numpy()[:, None]
        self._nothing = INT64_INFO.min if vectors.dtype == np.int64 else -np.inf
        self._scores = np.full((len(vectors), k), self._nothing, vectors.dtype)
        self._ids = np.zeros((len(vectors), k), np.int64)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score candidates against all queries, one tile at a time."""
        id_order = np.argsort(ids)
        for columns in np.array_split(id_order, math.ceil(len(ids) / TILE_CANDIDATES)):
            tile_ids = ids[columns]
            tile_vectors = vectors[columns]
            for start in range(0, len(self._vectors), TILE_QUERIES):
                self._offer_tile(
                    slice(start, start + TILE_QUERIES), tile_ids, tile_vectors
                )

    def rows(self) -> pa.RecordBatch:
        """Return one row for each candidate in each query's top k."""
        valid_mask = self._scores != self._nothing
        query_indices = np.nonzero(valid_mask)[0]
        return pa.record_batch(
            {
                "query": self._queries["query"].to_numpy()[query_indices],
                "query_id": self._own_ids[query_indices, 0],
                "score": self._scores[valid_mask],
                "vec_id": self._ids[valid_mask],
            }
        )

    def _offer_tile(self, rows: slice, ids: np.ndarray, vectors: np.ndarray) -> None:
        tile_scores = inner_products(self._vectors[rows], vectors)
        tile_scores[self._own_ids[rows] == ids] = self._nothing
        columns = _top_k_indices(tile_scores, min(self._k, len(ids)))
        scores = np.hstack(
            [self._scores[rows], np.take_along_axis(tile_scores, columns, axis=1)]
        )
        candidate_ids = np.hstack([self._ids[rows], ids[columns]])
        top_indices = np.lexsort((~candidate_ids, scores))[:, -self._k :]
        self._scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
        self._ids[rows] = np.take_along_axis(candidate_ids, top_indices, axis=1)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices without sorting, breaking ties by lowest index."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    selected = scores >= threshold
    for row in np.flatnonzero(selected.sum(axis=1) > k):
        tied = np.flatnonzero(scores[row] == threshold[row])
        selected[row, tied[k - selected[row].sum() :]] = False
    return np.nonzero(selected)[1].reshape(len(scores), k)


def _top_k_for_shard(
    batches: Iterator[pa.RecordBatch], block: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    keys = block.value.select(["query", "vec_id"])
    accumulators_by_dim = {
        vectors.shape[1]: _TopKAccumulator(keys.take(indices), vectors, k)
        for indices, vectors in iter_matrices_by_length(block.value["embedding"])
    }
    for batch in batches:
        for indices, vectors in iter_matrices_by_length(batch["embedding"]):
            if accumulator := accumulators_by_dim.get(vectors.shape[1]):
                accumulator.offer(batch["vec_id"].to_numpy()[indices], vectors)
    for accumulator in accumulators_by_dim.values():
        yield accumulator.rows()


def _merge_top_k(top_k: DataFrame, num_shards: int, k: int, fan_in: int) -> DataFrame:
    """Merge per-shard top-k lists, ``fan_in`` shards at a time, into one list per query."""
    # The bitwise complement reverses id order, so one descending sort breaks ties by lowest id.
    entry = F.struct("score", F.bitwise_not("vec_id").alias("complement"), "vec_id")
    top_agg = F.slice(F.sort_array(F.collect_list(entry), asc=False), 1, k).alias("top")
    top_k = top_k.withColumn("shard", F.spark_partition_id())
    while num_shards > fan_in:
        parent_shard = F.floor(F.col("shard") / fan_in).alias("shard")
        merged = top_k.groupBy("query", "query_id", parent_shard).agg(top_agg)
        top_k = merged.select("query", "query_id", "shard", F.inline("top"))
        num_shards = math.ceil(num_shards / fan_in)
    ranked = (
        top_k.groupBy("query", "query_id")
        .agg(top_agg)
        .select("query_id", F.posexplode("top"))
    )
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _in_blocks(queries: DataFrame, k: int, block_bytes: int) -> DataFrame:
    """Add a ``query`` key and a ``block`` id based on the byte size of queries and their top k."""
    nbytes = 8 * (F.size("embedding") + 2 * k + 4)
    keyed = with_running_total(
        queries, "query", nbytes, ["vec_id", F.xxhash64("embedding")]
    )
    return materialize(
        keyed.withColumn("block", F.floor((F.col("query") - nbytes) / block_bytes))
    )


def _filter_valid_vectors(vectors: DataFrame, dtype: str) -> DataFrame:
    return vectors.filter(F.isnotnull("vec_id") & is_finite("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{dtype}>")
    )


def _has_integer_embeddings(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)
