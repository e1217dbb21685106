"""Near-duplicate vector detection using multi-pass sorted-neighbourhood LSH.

Each pass hashes every vector to a key of random-hyperplane bits and sorts by that key, so similar
vectors tend to be close together. Each vector is compared with a sliding window of the vectors
after it, and pairs that meet the threshold are linked. Four techniques make this scale:

- Exact duplicates are removed first.
- Candidates are prefiltered with compact bit sketches. Only vectors with a candidate match have
  their full embeddings shuffled for exact cosine verification.
- When a bucket (the vectors sharing a key prefix) is larger than the window, the rest of the bucket
  is compared too, in additional tiles of bounded size. The probability of missing a pair therefore
  doesn't depend on local density, and the number of passes is derived from that probability.
- A pair is counted only in the first pass that compares it, which a task can determine from the two
  vectors' sort positions. The passes are thus combined without materializing pairs: tasks return
  one count and one edge per vector.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.llm.components import propagate_min_label, union_components
from cowatch.llm.vectors import is_finite, iter_matrices_by_length
from cowatch.llm.workers import prepare_workers
from cowatch.plans.ordering import with_position
from cowatch.plans.partitioning import repartition_for_fanout
from cowatch.plans.salting import salted_lookup
from cowatch.plans.workspace import materialize, write_through
from cowatch.sources.folders import temporary_folder

THRESHOLD = 0.95
WINDOW = 512
MISS_RATE = 1e-4
KEY_BITS = 63
KEYS_PER_SKETCH = 4
SKETCH_BITS = KEYS_PER_SKETCH * KEY_BITS
# Fraction of the miss rate budgeted for the sketch prefilter. The sorted passes get the rest.
SKETCH_MISS_FRACTION = 0.05
WINDOWS_PER_BLOCK = 4
MATMUL_BATCH_ROWS = 128
# Each job runs only a few passes, and its shuffle files are removed before the next job starts.
PASSES_PER_JOB = 6


@dataclass(frozen=True)
class Passes:
    """LSH parameters: pass count, window size, prefix length and max sketch Hamming distance."""

    count: int
    window: int
    prefix_bits: int
    sketch_distance: int

    @classmethod
    def needed_for(
        cls, num_vectors: int, threshold: float, window: int, miss_rate: float
    ) -> "Passes":
        """Size the prefix for about ``window`` unrelated vectors per bucket, with enough passes.

        A hyperplane separates two vectors with probability ``angle / pi`` (Charikar, 2002).
        """
        p_flip = math.acos(threshold) / math.pi
        prefix_bits = math.ceil(math.log2(max(num_vectors / window, 1)))
        p_miss = 1 - (1 - p_flip) ** prefix_bits
        count = (
            math.ceil(math.log((1 - SKETCH_MISS_FRACTION) * miss_rate, p_miss))
            if p_miss
            else 1
        )
        distance_pmf = [
            math.comb(SKETCH_BITS, bits)
            * p_flip**bits
            * (1 - p_flip) ** (SKETCH_BITS - bits)
            for bits in range(SKETCH_BITS, 0, -1)
        ]
        max_distance = sum(
            p_tail > SKETCH_MISS_FRACTION * miss_rate
            for p_tail in accumulate(distance_pmf)
        )
        return cls(count, window, prefix_bits, max_distance)

    @property
    def block(self) -> int:
        """Block size: the number of consecutive vectors on one side of a tile."""
        return WINDOWS_PER_BLOCK * self.window


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    window: int = WINDOW,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. A pair
    exactly at the threshold is missed with probability at most ``miss_rate``, and more similar
    pairs far less often. ``n_links`` counts the other directly linked rows, including duplicates.
    ``component_id`` is the minimum id in the row's connected component; rows with that id are kept.

    Vectors that are null, all zero, or contain a null or non-finite element are never linked, nor
    are vectors of different dimensions. A row with a null id is kept only if its component has no
    non-null id.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and window >= 1):
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and window above 0"
        )
    prepare_workers(vectors.sparkSession)
    df = vectors.select("vec_id", "embedding")
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    with temporary_folder(vectors.sparkSession) as temp_dir:
        nodes = write_through(
            _deduplicate_vectors(df.filter(is_valid)), f"{temp_dir}/nodes"
        )
        num_nodes = nodes.count()
        passes = Passes.needed_for(num_nodes, threshold, window, miss_rate)
        sorted_index = _build_sorted_index(
            nodes, num_nodes, passes, seed, f"{temp_dir}/lined_up"
        )
        candidates = _filter_by_sketch(sorted_index, passes).join(nodes, "node")
        matches = _verify_candidates(
            write_through(candidates, f"{temp_dir}/suspects"), passes, threshold
        )
        linked_nodes = _label_linked_nodes(nodes, matches)
    labelled = salted_lookup(
        df.filter(is_valid), linked_nodes, ["embedding"], F.col("copies"), "left"
    )
    component_id = F.coalesce("label", "vec_id")
    return labelled.unionByName(df.filter(~is_valid), allowMissingColumns=True).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct vector, with its ``copies`` and minimum id as ``label``."""
    return (
        df.groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("label"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _label_linked_nodes(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return nodes with exact or near duplicates, with ``n_links`` and the component ``label``."""
    with_counts = nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    with_totals = with_counts.withColumn(
        "n_links", F.zeroifnull("links") + F.col("copies") - 1
    )
    edges = matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return propagate_min_label(
        with_totals.filter(F.col("n_links") > 0).drop("links"), edges
    )


def _build_sorted_index(
    nodes: DataFrame, size: int, passes: Passes, seed: int, path: str
) -> DataFrame:
    """Sort by each pass's LSH key and write ``node``, ``sketch`` and ``stops`` to ``path``."""

    @F.arrow_udf("array<long>")
    def lsh_keys_udf(vectors: pa.Array) -> pa.Array:
        keys = _compute_lsh_keys(vectors, passes.count + KEYS_PER_SKETCH, seed)
        return pa.array(list(keys), pa.list_(pa.int64()))

    length = F.size("embedding").alias("length")
    keys = lsh_keys_udf("embedding").alias("keys")
    exploded_keys = F.posexplode(F.slice("keys", 1, passes.count)).alias("pass", "key")
    sketch = F.slice("keys", passes.count + 1, KEYS_PER_SKETCH).alias("sketch")
    sort_cols = ["pass", "length", "key", "node"]
    with temporary_folder(nodes.sparkSession) as temp_dir:
        node_keys = write_through(
            nodes.select("node", length, keys), f"{temp_dir}/keys"
        )
        unsorted = node_keys.select("node", "length", exploded_keys)
        ranked = with_position(unsorted, "place", sort_cols, 0, f"{temp_dir}/sorted")
        window_bounds = _compute_window_bounds(ranked, size, passes)
        return write_through(
            node_keys.select("node", sketch).join(window_bounds, "node"), path
        )


def _compute_window_bounds(ranked: DataFrame, size: int, passes: Passes) -> DataFrame:
    """Collect each node's position (``place``) and window bounds (``first``, ``last``) per pass."""
    positions = ranked.select(
        "node",
        "pass",
        "length",
        F.shiftright("key", KEY_BITS - passes.prefix_bits).alias("prefix"),
        (F.col("place") - F.col("pass").cast("long") * size).alias("place"),
    )
    bucket_key = ["pass", "length", "prefix"]
    pos = F.col("place")
    buckets = positions.groupBy(bucket_key).agg(
        F.min(pos).alias("run_first"), F.max(pos).alias("run_last")
    )
    bounds = F.struct(
        "pass",
        "place",
        F.least("run_first", F.greatest(pos - passes.window, F.lit(0))).alias("first"),
        F.greatest("run_last", pos + passes.window).alias("last"),
    )
    return (
        salted_lookup(
            positions,
            materialize(buckets),
            bucket_key,
            F.col("run_last") - F.col("run_first") + 1,
        )
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(bounds)).alias("stops"))
    )


def _compute_lsh_keys(vectors: pa.Array, num_keys: int, seed: int) -> np.ndarray:
    """Compute ``num_keys`` LSH keys per vector by packing the sign bits of random projections."""
    keys = np.zeros((len(vectors), num_keys), np.int64)
    bit_weights = 1 << np.arange(KEY_BITS, dtype=np.int64)
    for indices, matrix in iter_matrices_by_length(vectors):
        scaled = _rescale_rows(matrix)
        for key_index in range(num_keys):
            rng = np.random.default_rng([seed, key_index])
            hyperplanes = rng.standard_normal((matrix.shape[1], KEY_BITS))
            keys[indices, key_index] = (scaled @ hyperplanes > 0) @ bit_weights
    return keys


def _filter_by_sketch(sorted_index: DataFrame, passes: Passes) -> DataFrame:
    """Keep vectors whose comparison window contains a similar sketch in at least one pass."""
    # Cosine similarity of two sketches as +1/-1 vectors, with a half-bit tolerance for rounding.
    min_cosine = 1 - (2 * passes.sketch_distance + 1) / SKETCH_BITS

    def find_candidates(tile: pa.Table) -> pa.Table:
        [(_, keys)] = iter_matrices_by_length(tile["sketch"])
        bits = (keys[:, :, None] >> np.arange(KEY_BITS) & 1).reshape(
            len(keys), SKETCH_BITS
        )
        is_candidate = np.zeros(len(keys), bool)
        for a, b in _find_similar_pairs(
            tile, 2 * bits.astype(np.float32) - 1, passes.block, min_cosine
        ):
            is_candidate[a] = is_candidate[b] = True
        return tile.select(["node"]).filter(is_candidate)

    candidates = _apply_per_tile(
        sorted_index, passes, ["sketch"], find_candidates, "node long"
    ).distinct()
    return sorted_index.drop("sketch").join(candidates, "node", "left_semi")


def _verify_candidates(
    candidates: DataFrame, passes: Passes, threshold: float
) -> DataFrame:
    """Return each newly linked ``node`` per tile, with its local ``root`` and ``links`` count."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _merge_new_links(
                tile.take(indices), _rescale_rows(matrix), passes.block, threshold
            )
            for indices, matrix in iter_matrices_by_length(tile["embedding"])
        )

    prior_bounds = [
        F.slice(f"stops.{n}", 1, "pass").alias(f"earlier_{n}s")
        for n in ("place", "last")
    ]
    columns = ["copies", "embedding", *prior_bounds]
    return _apply_per_tile(
        candidates, passes, columns, verify_tile, "node long, root long, links long"
    )


def _apply_per_tile(
    sorted_index: DataFrame,
    passes: Passes,
    columns: list[str | Column],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile of each pass, with the tile's rows sorted by position.

    A tile pairs a ``left`` block with a later ``right`` block. Each vector is replicated to one
    tile per block that its window overlaps. Pairs within a block are assigned to the tile that
    pairs it with the next block.
    """
    own_block, first_block, last_block = (
        F.expr(f"`{n}` DIV {passes.block}") for n in ("place", "first", "last")
    )
    other_blocks = F.array_remove(
        F.sequence(first_block, F.greatest(last_block, own_block + 1)), own_block
    )
    tile_key = ["pass", "left", "right"]

    def run_job(first_pass: int) -> DataFrame:
        tiles = (
            sorted_index.select(
                "*", F.inline(F.slice("stops", first_pass + 1, PASSES_PER_JOB))
            )
            .withColumn("other", F.explode(other_blocks))
            .withColumns(
                {
                    "left": F.least(own_block, "other"),
                    "right": F.greatest(own_block, "other"),
                }
            )
            .select(*tile_key, "node", "place", "last", *columns)
        )
        return materialize(
            repartition_for_fanout(tiles, *tile_key)
            .groupBy(tile_key)
            .applyInArrow(sort_and_apply, schema)
        )

    def sort_and_apply(tile: pa.Table) -> pa.Table:
        return func(tile.sort_by("place"))

    return reduce(
        lambda a, b: a.union(b), map(run_job, range(0, passes.count, PASSES_PER_JOB))
    )


def _find_similar_pairs(
    tile: pa.Table, matrix: np.ndarray, block: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar index pairs, comparing each left-block row with later rows up to ``last``."""
    positions = tile["place"].to_numpy()
    window_ends = tile["last"].to_numpy()
    left = tile["left"][0].as_py()
    right = tile["right"][0].as_py()
    num_left_rows = np.searchsorted(positions, (left + 1) * block)
    norms = np.linalg.norm(matrix, axis=1)
    for start in range(0, num_left_rows, MATMUL_BATCH_ROWS):
        rows = slice(start, min(start + MATMUL_BATCH_ROWS, num_left_rows))
        end = np.searchsorted(positions, window_ends[rows].max(), side="right")
        columns = slice(start if right == left + 1 else num_left_rows, end)
        cosines = (
            matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
        )
        a, b = np.nonzero(cosines >= min_cosine)
        a, b = a + rows.start, b + columns.start
        in_window = (a < b) & (positions[b] <= window_ends[a])
        yield a[in_window], b[in_window]


def _merge_new_links(
    tile: pa.Table, matrix: np.ndarray, block: int, threshold: float
) -> pa.Table:
    """Count a tile's similar pairs that no earlier pass compared, and merge their components."""
    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    [(_, prior_positions)] = iter_matrices_by_length(tile["earlier_places"])
    [(_, prior_window_ends)] = iter_matrices_by_length(tile["earlier_lasts"])
    roots = np.arange(len(node_ids))
    link_counts = np.zeros(len(node_ids), np.int64)
    for a, b in _find_similar_pairs(tile, matrix, block, threshold):
        for positions, window_ends in zip(
            prior_positions.T, prior_window_ends.T, strict=True
        ):
            not_compared = (positions[b] > window_ends[a]) | (
                positions[a] > window_ends[b]
            )
            a, b = a[not_compared], b[not_compared]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        union_components(roots, a, b)
    # Label each component with its minimum node id so roots are consistent across tiles and passes.
    min_node_ids = node_ids.copy()
    np.minimum.at(min_node_ids, roots, node_ids)
    return pa.table(
        {"node": node_ids, "root": min_node_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to magnitude near 1 by powers of two, preserving cosines and avoiding overflow."""
    doubles = matrix.astype(np.float64)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])
