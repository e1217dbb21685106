"""Sorted-neighbourhood matching of users within range partitions.

Each user's movies are shuffled once per sort pass, regardless of the number of comparisons. Tasks
emit only the matches that could still be in a user's top N.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.measures import jaccard
from cowatch.functions.runs import top_n_indices
from cowatch.plans.ordering import Order, top_per_group, with_position
from cowatch.plans.partitioning import repartition_for_fanout
from cowatch.plans.shipping import ship_package
from cowatch.plans.workspace import write_through

PAIRS_PER_BATCH = 1 << 19
MATCH_COLUMNS = ("user_id", "neighbor_id", "jaccard")
_USER_COLUMNS = ("user_id", "movies", "floor", "range")
_MATCH_SCHEMA = "user_id bigint, neighbor_id bigint, jaccard double"
_BOUNDARY_FIELDS = "movies array<bigint>, floor double, range int, place bigint"


def refine_matches(
    existing_matches: DataFrame,
    users: DataFrame,
    order: Order,
    num_partitions: int,
    max_distance: int,
    top_n: int,
    chunk_size: int,
) -> DataFrame:
    """Merge ``existing_matches`` with matches of users within ``max_distance`` rows in ``order``.

    ``users`` has ``user_id``, distinct ``movies`` and ``floor``, the user's minimum similarity.
    The result includes each user's ``top_n`` matches, but may also contain extra matches and
    duplicates. A second pass compares boundary rows, so no cross-partition pair is missed.
    """
    ship_package(users.sparkSession)
    step = max(min(chunk_size, PAIRS_PER_BATCH // max_distance), 1)

    def match_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        head_slices, row_count = [], 0
        for window, overlap in _iter_overlapping_windows(
            map(pa.table, batches), max_distance, step
        ):
            if row_count < max_distance:
                head_slices.append(window.slice(overlap, max_distance - row_count))
            row_count += len(window) - overlap
            yield from _combine_matches_and_boundaries(
                _find_window_matches(window, overlap, max_distance, top_n),
                window.slice(0, 0),
            )
        if row_count:
            tail = window.slice(
                len(window) - min(max_distance, max(row_count - max_distance, 0))
            )
            boundary_rows = pa.concat_tables([*head_slices, tail])
            yield from _combine_matches_and_boundaries(
                _find_window_matches(boundary_rows.slice(0, 1), 0, max_distance, top_n),
                boundary_rows,
            )

    def match_across_partitions(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("position")
        first_new_row = len(chunk) - int(chunk["is_own"].to_numpy().sum())
        matches = [_find_window_matches(chunk.slice(0, 1), 0, max_distance, top_n)]
        for start in range(first_new_row, len(chunk), step):
            overlap = min(start, max_distance)
            window = chunk.slice(start - overlap, overlap + step)
            matches.append(
                _find_window_matches(
                    window, overlap, max_distance, top_n, apart_in="range"
                )
            )
        return pa.concat_tables(matches)

    candidates = (
        users.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("range", F.spark_partition_id())
        .select(*_USER_COLUMNS)
        .mapInArrow(match_within_partition, f"{_MATCH_SCHEMA}, {_BOUNDARY_FIELDS}")
        .unionByName(existing_matches.select(*MATCH_COLUMNS), allowMissingColumns=True)
        .repartition(num_partitions, "user_id")
        .distinct()
    )
    # Only boundary rows have a non-null `place`. Each is its own group, so the top-N filter keeps it.
    rank_order = [F.desc("jaccard"), "neighbor_id"]
    top_rows = write_through(
        top_per_group(candidates, ["user_id", "range", "place"], rank_order, top_n)
    )
    boundary_rows = top_rows.filter(F.isnotnull("place")).select(
        *_USER_COLUMNS, "place"
    )
    first_chunk, last_chunk = (
        F.floor((F.col("position") + offset) / chunk_size)
        for offset in (0, max_distance)
    )
    chunks = (
        with_position(boundary_rows, "position", ["range", "place"])
        .withColumn("stretch", F.explode(F.sequence(first_chunk, last_chunk)))
        .withColumn("is_own", F.col("stretch") == first_chunk)
    )
    boundary_groups = repartition_for_fanout(chunks, "stretch").groupBy("stretch")
    top_matches = top_rows.filter(F.isnull("place")).select(*MATCH_COLUMNS)
    return top_matches.unionByName(
        boundary_groups.applyInArrow(match_across_partitions, _MATCH_SCHEMA)
    )


def _iter_overlapping_windows(
    tables: Iterable[pa.Table], max_overlap: int, step: int
) -> Iterator[tuple[pa.Table, int]]:
    """Yield each sliding window with the number of rows it shares with the previous one.

    A window holds up to ``max_overlap`` preceding rows followed by up to ``step`` new rows.
    """
    overlap_slices = []
    for table in tables:
        for start in range(0, len(table), step):
            window = pa.concat_tables(
                [*overlap_slices, table.slice(start, step)]
            ).combine_chunks()
            yield window, sum(map(len, overlap_slices))
            overlap_slices = [window.slice(max(len(window) - max_overlap, 0))]


def _combine_matches_and_boundaries(
    matches: pa.Table, boundary_rows: pa.Table
) -> list[pa.RecordBatch]:
    """Union matches with indexed partition boundary rows, filling missing columns with nulls."""
    boundary_rows = boundary_rows.append_column(
        "place", pa.array(np.arange(len(boundary_rows)))
    )
    return pa.concat_tables(
        [matches, boundary_rows], promote_options="default"
    ).to_batches()


def _find_window_matches(
    window: pa.Table,
    overlap: int,
    max_distance: int,
    top_n: int,
    apart_in: str = "user_id",
) -> pa.Table:
    """Match each row after the overlap with the preceding ``max_distance`` rows, in both directions."""
    users, thresholds, group_ids = (
        window[name].to_numpy() for name in ("user_id", "floor", apart_in)
    )
    movies = window["movies"].combine_chunks()
    sizes = movies.value_lengths().to_numpy()
    max_distance = min(max_distance, len(window))
    common_counts = _count_common_movies(movies, overlap, max_distance)
    pair_indices = np.flatnonzero(common_counts)
    right_rows = pair_indices // max_distance + overlap
    left_rows = right_rows - pair_indices % max_distance - 1
    similarity = np.tile(
        jaccard(common_counts[pair_indices], sizes[right_rows], sizes[left_rows]), 2
    )
    user_rows = np.concatenate([right_rows, left_rows])
    neighbor_rows = np.concatenate([left_rows, right_rows])
    selected = np.flatnonzero(similarity >= thresholds[user_rows])
    for column in (users, group_ids):
        selected = selected[
            column[user_rows[selected]] != column[neighbor_rows[selected]]
        ]
    unique_users, user_codes = np.unique(users, return_inverse=True)
    if len(unique_users) < len(users):
        pair_keys = (
            user_rows[selected] * len(users) + user_codes[neighbor_rows[selected]]
        )
        selected = selected[np.unique(pair_keys, return_index=True)[1]]
    selected = selected[
        top_n_indices(
            user_rows[selected],
            similarity[selected],
            users[neighbor_rows[selected]],
            top_n,
        )
    ]
    return pa.table(
        [
            users[user_rows[selected]],
            users[neighbor_rows[selected]],
            similarity[selected],
        ],
        MATCH_COLUMNS,
    )


def _count_common_movies(
    movies: pa.ListArray, overlap: int, max_distance: int
) -> np.ndarray:
    """Count the movies each new row shares with the rows at lags 1 to ``max_distance``.

    Returns a flat array. Entries are sorted by movie and row, so rows sharing a movie are adjacent.
    """
    stride = 2 * len(movies)
    movie_codes = (
        movies.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    keys = np.sort(
        movie_codes * stride + np.repeat(np.arange(len(movies)), movies.value_lengths())
    )
    offsets = (keys % stride - overlap) * max_distance
    # Sentinel: index -1 wraps around to this key, which is beyond max_distance of every other key.
    keys = np.append(keys, -stride)
    common_counts = np.zeros((len(movies) - overlap) * max_distance, np.int64)
    active = np.flatnonzero(offsets >= 0)
    for lag in range(1, max_distance + 1):
        gaps = keys[active] - keys[active - lag]
        active = active[gaps <= max_distance]
        gaps = gaps[gaps <= max_distance]
        if not len(active):
            break
        np.add.at(common_counts, offsets[active] + gaps - 1, 1)
    return common_counts
