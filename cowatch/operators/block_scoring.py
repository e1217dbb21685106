"""Score movies as a sparse product of each partition's user histories and a broadcast matrix.

Each rating contributes hundreds of terms, and most of the summed scores are discarded right away,
so neither is materialized as Spark rows. A ``basket`` is a user history: an array of ``movie``,
``rating`` and ``copies``. An entry with zero copies affects no score and only marks its movie seen.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cowatch.functions.rounding import array_to_cents
from cowatch.functions.runs import top_n_indices, positions_within_groups
from cowatch.plans.neighbor_index import CellLookup, NeighborIndex

# Sized so that a block of terms fits in the CPU cache.
TERMS_PER_BLOCK = 1 << 16
# Maximum number of rounded terms cached per task, usually two bytes each.
MAX_KEPT_TERMS = 1 << 24
SCORES = ("rounded", "unrounded")

Arrays = dict[str, np.ndarray]


def score_all_candidates(
    baskets: DataFrame, model: NeighborIndex, score: str
) -> DataFrame:
    """Score every candidate movie for each user's basket, including seen movies."""
    broadcast_matrix = model.arrays

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _BasketMultiplier(broadcast_matrix.value, [score])
        for batch in batches:
            for sums in scorer.sums(batch["basket"], unseen=False):
                users = batch["user_id"].take(sums["owner"])
                movies = scorer.ids[sums["movie"]]
                yield pa.record_batch(
                    {"user_id": users, "movie_id": movies, "score": sums[score]}
                )

    return baskets.mapInArrow(score_partition, _score_schema(baskets))


def score_top_movies(
    baskets: DataFrame,
    model: NeighborIndex,
    n: int,
    sort_keys: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Replace each basket with an array ``by_<key>`` of the top ``n`` unseen movies per sort key."""
    broadcast_matrix = model.arrays
    other_cols = baskets.drop("basket").dtypes

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _BasketMultiplier(
            broadcast_matrix.value,
            [name for name in SCORES if name in (*sort_keys, *fields)],
        )
        for batch in filter(len, batches):
            top_rows = {key: [] for key in sort_keys}
            for sums in scorer.sums(batch["basket"], unseen=True):
                for key in sort_keys:
                    top_idx = top_n_indices(sums["owner"], sums[key], sums["movie"], n)
                    top_rows[key].append(_take(sums, top_idx))
            top_lists = {
                f"by_{key}": scorer.lists(_concat(chunks), len(batch), fields)
                for key, chunks in top_rows.items()
            }
            yield pa.record_batch(
                {name: batch[name] for name, _ in other_cols} | top_lists
            )

    item_schema = ", ".join(["movie_id bigint", *(f"{name} double" for name in fields)])
    columns = [
        *other_cols,
        *((f"by_{key}", f"array<struct<{item_schema}>>") for key in sort_keys),
    ]
    return baskets.mapInArrow(score_partition, ", ".join(map(" ".join, columns)))


def score_top_users(baskets: DataFrame, model: NeighborIndex, n: int) -> DataFrame:
    """Return each movie's top ``n`` users per partition, excluding users who have seen it."""
    broadcast_matrix = model.arrays

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _BasketMultiplier(broadcast_matrix.value, ["rounded"])
        thresholds = np.full(len(scorer.ids), -np.inf)

        def merge_top_n(chunks: list[Arrays]) -> Arrays:
            rows = _concat(chunks)
            rows = _take(
                rows, top_n_indices(rows["movie"], rows["rounded"], rows["owner"], n)
            )
            counts = np.bincount(rows["movie"])
            movies_at_limit = np.flatnonzero(counts == n)
            thresholds[movies_at_limit] = rows["rounded"][
                np.cumsum(counts)[movies_at_limit] - 1
            ]
            return rows

        buffer, num_pending = [], 0
        for batch in batches:
            users = batch["user_id"].to_numpy()
            for sums in scorer.sums(batch["basket"], unseen=True):
                rows = _take(sums, sums["rounded"] >= thresholds[sums["movie"]])
                buffer.append(rows | {"owner": users[rows["owner"]]})
                num_pending += len(rows["movie"])
                if num_pending > max(len(buffer[0]["movie"]), TERMS_PER_BLOCK):
                    buffer, num_pending = [merge_top_n(buffer)], 0
        if buffer:
            top_rows = merge_top_n(buffer)
            columns = [
                top_rows["owner"],
                scorer.ids[top_rows["movie"]],
                top_rows["rounded"],
            ]
            yield pa.record_batch(columns, ["user_id", "movie_id", "score"])

    return baskets.mapInArrow(score_partition, _score_schema(baskets))


def rank_shortlisted_movies(
    baskets: DataFrame,
    model: NeighborIndex,
    pruned_model: NeighborIndex,
    size: int,
    n: int,
    min_quality: float,
) -> DataFrame:
    """Rank the top ``n`` of ``size`` shortlisted movies for each user.

    Falls back to scoring all candidates when the shortlist cannot guarantee ``min_quality``.
    ``pruned_model`` stores each movie's largest weights as their ``excess`` over its ``floor``.
    """
    broadcast_matrices = model.arrays, pruned_model.arrays

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _ShortlistScorer(*(matrix.value for matrix in broadcast_matrices))
        for batch in filter(len, batches):
            for rows in scorer.best(batch["basket"], size, n, min_quality):
                columns = {
                    "user_id": batch["user_id"].take(rows["owner"]),
                    "rank": positions_within_groups(rows["owner"]).astype(np.int32) + 1,
                    "movie_id": scorer.ids[rows["movie"]],
                    "score": rows["unrounded"],
                }
                yield pa.record_batch(columns)

    id_type = dict(baskets.dtypes)["user_id"]
    return baskets.mapInArrow(
        rank_partition, f"user_id {id_type}, rank int, movie_id bigint, score double"
    )


class _ShortlistScorer:
    """Builds shortlists from a pruned matrix, rescores them exactly and checks a quality bound."""

    def __init__(self, matrix: Arrays, pruned: Arrays):
        excess_matrix = pruned | {
            "n": pruned["excess"],
            "total": np.ones_like(pruned["excess"]),
        }
        self._whole, self._rough = (
            _BasketMultiplier(cells, ["unrounded"]) for cells in (matrix, excess_matrix)
        )
        self._cells = CellLookup(matrix)
        self._kept = CellLookup(pruned)
        self.ids = matrix["ids"]
        self._totals = np.zeros(len(matrix["ids"]))
        self._totals[matrix["columns"]] = matrix["total"]

    def best(
        self, baskets: pa.ListArray, size: int, n: int, quality: float
    ) -> Iterator[Arrays]:
        """Yield ranked rows for shortlists that meet ``quality``, then fully score the rest."""
        shortlist, upper_bounds = self._draw_up(baskets, size)
        shortlist = _best(shortlist, n)
        basket_idx = shortlist["owner"]
        scores = shortlist["unrounded"]
        score_sums, bound_sums, counts = (
            np.bincount(basket_idx, weights, len(baskets))
            for weights in (scores, np.maximum(scores, upper_bounds[basket_idx]), None)
        )
        meets_quality = (counts > 0) & (
            score_sums >= quality * (bound_sums + (n - counts) * upper_bounds)
        )
        yield _take(shortlist, meets_quality[basket_idx])
        fallback_idx = np.flatnonzero(~meets_quality)
        if len(fallback_idx):
            rows = _concat(
                [
                    _best(sums, n)
                    for sums in self._whole.sums(baskets.take(fallback_idx), True)
                ]
            )
            yield rows | {"owner": fallback_idx[rows["owner"]]}

    def _draw_up(self, baskets: pa.ListArray, size: int) -> tuple[Arrays, np.ndarray]:
        """Return shortlists with exact scores, and each basket's upper bound on other scores."""
        ids, stars, copies = (field.to_numpy() for field in baskets.flatten().flatten())
        basket_idx = np.repeat(
            np.arange(len(baskets)), baskets.value_lengths().to_numpy()
        )
        # Multiply by copies first to match the join: floating-point rounding decides near ties.
        entries = [ids, stars * copies, np.ones_like(copies)]
        weighted = pa.ListArray.from_arrays(
            np.searchsorted(basket_idx, np.arange(len(baskets) + 1)).astype(np.int32),
            pa.StructArray.from_arrays(entries, ["movie", "rating", "copies"]),
        )
        approx = _concat(
            [_best(sums, size + 1) for sums in self._rough.sums(weighted, True)]
        )
        ranks = positions_within_groups(approx["owner"])
        pruned_idx = self._kept.numbers(ids)
        upper_bounds = np.bincount(
            basket_idx,
            stars * copies * self._kept.values("floor", pruned_idx, pruned_idx),
        )
        upper_bounds[approx["owner"][ranks == size]] += approx["unrounded"][
            ranks == size
        ]
        shortlist = _take(approx, ranks < size)
        ranks = ranks[ranks < size]
        shortlist["movie"] = self._cells.numbers(self._rough.ids[shortlist["movie"]])
        rated_idx = self._cells.numbers(ids)
        for rank in range(ranks.max(initial=-1) + 1):
            row_idx = np.flatnonzero(ranks == rank)
            candidates = np.full(len(baskets), -1)
            candidates[shortlist["owner"][row_idx]] = shortlist["movie"][row_idx]
            terms = (
                stars
                * self._cells.values("n", rated_idx, candidates[basket_idx])
                * copies
            )
            sums = np.bincount(basket_idx, terms)[shortlist["owner"][row_idx]]
            shortlist["unrounded"][row_idx] = (
                sums / self._totals[shortlist["movie"][row_idx]]
            )
        return shortlist, upper_bounds


class _BasketMultiplier:
    """Multiplies baskets by the matrix. Movies are indexed by their position in ``ids``."""

    def __init__(self, matrix: Arrays, score_names: Sequence[str]):
        self.ids = matrix["ids"]
        self._matrix = matrix
        self._scores = score_names
        self._degrees = np.diff(matrix["starts"])
        self._bits = len(self.ids).bit_length()
        self._cents = _RoundedTerms(matrix["n"], matrix["total"])
        row_idx = np.repeat(np.arange(len(self.ids)), self._degrees)
        diagonal_idx = np.flatnonzero(row_idx == matrix["columns"])
        self._of_movie = {"movie_id": self.ids}
        for name, source in (("diagonal", "n"), ("total", "total")):
            self._of_movie[name] = np.full(len(self.ids), np.nan)
            self._of_movie[name][row_idx[diagonal_idx]] = matrix[source][diagonal_idx]

    def sums(self, baskets: pa.ListArray, unseen: bool) -> Iterator[Arrays]:
        """Yield ``owner`` (basket index), ``movie`` and scores in blocks of complete baskets."""
        ids, stars, copies = (field.to_numpy() for field in baskets.flatten().flatten())
        lengths = baskets.value_lengths().to_numpy()
        basket_idx = np.repeat(np.arange(len(baskets)), lengths)
        movie_idx = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        is_known = self.ids[movie_idx] == ids
        degrees = np.where(is_known & (copies != 0), self._degrees[movie_idx], 0)
        is_seen = is_known & (
            (copies == 0) | ~np.isnan(self._of_movie["diagonal"][movie_idx])
        )
        if "rounded" in self._scores:
            self._cents.expect(stars[degrees > 0], degrees.sum())
        term_offsets = np.cumsum(degrees) - degrees
        block_boundaries = np.flatnonzero(np.diff(term_offsets // TERMS_PER_BLOCK)) + 1
        basket_offsets = np.cumsum(lengths) - lengths
        partial_sums = []
        for start, end in pairwise([0, *block_boundaries, len(ids)]):
            block = (
                col[start:end]
                for col in (basket_idx, movie_idx, stars, copies, degrees)
            )
            sums = _sum_by_key(_concat([*partial_sums, self._terms(*block)]))
            # Carry over the partial sums of a basket that continues in the next block.
            next_basket = basket_idx[end] if end < len(ids) else len(baskets)
            split_idx = np.searchsorted(sums["key"], next_basket << self._bits)
            partial_sums = [_take(sums, slice(split_idx, None))]
            sums = _take(sums, slice(split_idx))
            if unseen and split_idx:
                span = slice(basket_offsets[basket_idx[start]], end)
                seen_keys = (basket_idx[span] << self._bits | movie_idx[span])[
                    is_seen[span]
                ]
                positions = np.minimum(
                    np.searchsorted(sums["key"], seen_keys), split_idx - 1
                )
                unseen_mask = np.ones(split_idx, bool)
                unseen_mask[positions[sums["key"][positions] == seen_keys]] = False
                sums = _take(sums, unseen_mask)
            yield self._finished(sums)

    def lists(
        self, rows: Arrays, num_baskets: int, fields: Sequence[str]
    ) -> pa.ListArray:
        """Group rows into one list per basket. The rows must be sorted by ``owner``."""
        names = ["movie_id", *fields]
        values = [
            rows[f] if f in SCORES else self._of_movie[f][rows["movie"]] for f in names
        ]
        offsets = np.searchsorted(rows["owner"], np.arange(num_baskets + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(values, names)
        )

    def _terms(self, *entries: np.ndarray) -> Arrays:
        basket_idx, movie_idx, stars, copies, degrees = entries
        cells = np.repeat(
            self._matrix["starts"][movie_idx] - np.cumsum(degrees) + degrees, degrees
        )
        cells += np.arange(len(cells))
        terms = {"key": np.repeat(basket_idx << self._bits, degrees)}
        terms["key"] |= self._matrix["columns"][cells]
        if "rounded" in self._scores:
            terms["rounded"] = np.repeat(copies.astype(np.int64), degrees)
            terms["rounded"] *= self._cents.of(stars, degrees, cells)
        if "unrounded" in self._scores:
            weighted = np.repeat(stars, degrees) * self._matrix["n"][cells]
            weighted *= np.repeat(copies, degrees)
            terms |= {"unrounded": weighted, "total": self._matrix["total"][cells]}
        return terms

    def _finished(self, sums: Arrays) -> Arrays:
        divisors = {"rounded": 100, "unrounded": sums.get("total")}
        rows = {
            "owner": sums["key"] >> self._bits,
            "movie": sums["key"] & (1 << self._bits) - 1,
        }
        return rows | {name: sums[name] / divisors[name] for name in self._scores}


def _sum_by_key(terms: Arrays) -> Arrays:
    """Sum scores by key, sorted by key. All other columns must depend only on the key."""
    size = len(terms["key"])
    bits = size.bit_length()
    cents = terms["rounded"] if terms.keys() == {"key", "rounded"} else None
    can_pack_cents = cents is not None and 0 <= np.bitwise_or.reduce(cents) < 1 << bits
    # Pack the term (or else its index) into the key's low bits to avoid an argsort. Each rating's
    # terms are already sorted, so a stable sort only has to merge those runs.
    keys = terms["key"] << bits
    keys |= cents if can_pack_cents else np.arange(size)
    keys.sort(kind="stable")
    payloads = keys & (1 << bits) - 1
    keys >>= bits
    is_first = np.ones(size, bool)
    is_first[1:] = keys[1:] != keys[:-1]
    group_starts = np.flatnonzero(is_first)
    if can_pack_cents:
        return {
            "key": keys[group_starts],
            "rounded": np.add.reduceat(payloads, group_starts),
        }
    sums = _take(terms, payloads[group_starts])
    if "rounded" in terms:
        sums["rounded"] = np.add.reduceat(terms["rounded"][payloads], group_starts)
    if "unrounded" in terms:
        # Unlike reduceat, bincount adds the doubles sequentially, which matches Spark.
        sums["unrounded"] = np.bincount(
            np.cumsum(is_first) - 1, terms["unrounded"][payloads]
        )
    return sums


class _RoundedTerms:
    """Computes rounded terms, cached per rating and cell when there are few distinct ratings."""

    def __init__(self, n: np.ndarray, total: np.ndarray):
        self._n, self._total = n, total
        self._ratings = np.empty(0)
        self._table = None
        self._demand = 0

    def expect(self, stars: np.ndarray, num_terms: int) -> None:
        """Register upcoming ratings; build a lookup table once requested terms reach its size."""
        if len(self._ratings) * len(self._n) > MAX_KEPT_TERMS:
            return
        ratings = np.union1d(self._ratings, stars)
        if len(ratings) > len(self._ratings):
            self._ratings, self._table, self._demand = ratings, None, 0
        self._demand += num_terms
        table_size = len(ratings) * len(self._n)
        if self._table is None and 0 < table_size <= min(self._demand, MAX_KEPT_TERMS):
            rows = (
                array_to_cents(rating * self._n / self._total) for rating in ratings
            )
            self._table = np.concatenate([_downcast_if_lossless(row) for row in rows])

    def of(
        self, stars: np.ndarray, degrees: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return rounded terms, applying ``stars[i]`` to ``degrees[i]`` consecutive ``cells``."""
        if self._table is None:
            return array_to_cents(
                np.repeat(stars, degrees) * self._n[cells] / self._total[cells]
            )
        table_idx = np.repeat(
            np.searchsorted(self._ratings, stars) * len(self._n), degrees
        )
        table_idx += cells
        return self._table[table_idx]


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    downcast = values.astype(np.int16)
    return downcast if np.array_equal(downcast, values) else values


def _best(rows: Arrays, n: int) -> Arrays:
    return _take(
        rows, top_n_indices(rows["owner"], rows["unrounded"], rows["movie"], n)
    )


def _take(rows: Arrays, indexer: np.ndarray | slice) -> Arrays:
    return {name: values[indexer] for name, values in rows.items()}


def _concat(chunks: list[Arrays]) -> Arrays:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def _score_schema(baskets: DataFrame) -> str:
    return f"user_id {dict(baskets.dtypes)['user_id']}, movie_id bigint, score double"
