"""Quarterly point-in-time backtest of the recommender.

Movie pairs are generated once and tagged with the quarter in which they take effect. Matrix
snapshots are batched, with as many cutoffs as fit in a broadcast, and each snapshot has its own
movie keys. Each user's history is materialized once and filtered by quarter in the scoring task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cowatch.operators.pairs import MOVIE_PAIR, basket, symmetrize, explode_pairs
from cowatch.operators.ranking import LIST_SIZE
from cowatch.operators.scoring import (
    RATINGS_PER_TASK,
    top_movies_per_basket,
    scoring_model,
)
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.ordering import with_position
from cowatch.plans.partitioning import tasks_for
from cowatch.plans.workspace import materialize

MONTHS_PER_QUARTER = 3
# Key range reserved per movie, wide enough to encode any quarter index.
QUARTER_SPAN = 2**32
CELLS_AT_ONCE = 3_000_000
_TRIAL = ["quarter", "age_months"]


def matrix_age_backtest(
    ratings: DataFrame, ages_months: Sequence[int] = (0, 12), n: int = LIST_SIZE
) -> DataFrame:
    """Count hits (recommended movies rated in that quarter) by quarter and matrix age.

    ``users`` counts those with ratings both in and before the quarter. Their recommendations use
    their own earlier ratings and the matrix ``cells`` built from all ratings up to ``age_months``
    before the quarter. Undated ratings are ignored.
    """
    if any(age < 0 or age % MONTHS_PER_QUARTER for age in ages_months):
        raise ValueError("ages must be whole quarters")
    histories = materialize(
        _build_quarterly_histories(ratings.filter(F.isnotnull("rated_on")))
    )
    cases = _build_backtest_cases(histories, ages_months)
    deltas = materialize(_compute_matrix_deltas(histories))
    cell_counts = _count_cells_by_cutoff(
        deltas, cases.agg(F.collect_set("cutoff")).first()[0]
    )
    batch_results = [
        materialize(
            _evaluate_cases(
                cases.filter(F.col("cutoff").isin(batch)),
                _build_matrix_snapshots(deltas, batch),
                n,
            )
        )
        for batch in _batch_cutoffs(cell_counts)
    ]
    cell_count_map = F.map_from_arrays(
        _long_array_literal(list(cell_counts)),
        _long_array_literal(list(cell_counts.values())),
    )
    months_since_epoch = F.col("quarter") * MONTHS_PER_QUARTER
    return reduce(DataFrame.unionByName, batch_results).select(
        F.add_months(F.lit("1970-01-01").cast("date"), months_since_epoch).alias(
            "quarter_start"
        ),
        "age_months",
        F.zeroifnull(cell_count_map[F.col("cutoff")]).alias("cells"),
        *(F.zeroifnull(name).alias(name) for name in ("users", "listed", "hits")),
    )


def _evaluate_cases(cases: DataFrame, snapshots: DataFrame, n: int) -> DataFrame:
    """Score ``cases`` and count ``users``, ``listed`` movies and ``hits`` by quarter and age."""

    def with_snapshot_key(entry: Column) -> Column:
        return F.struct(
            _snapshot_movie_key(entry.movie).alias("movie"), entry.rating, entry.copies
        )

    prior_ratings = F.filter("basket", lambda entry: entry.quarter < F.col("quarter"))
    holdout_ratings = F.filter(
        "basket", lambda entry: entry.quarter == F.col("quarter")
    )
    baskets = cases.select(
        *_TRIAL,
        "cutoff",
        F.transform(prior_ratings, with_snapshot_key).alias("basket"),
        F.transform(holdout_ratings["movie"], _snapshot_movie_key).alias("later"),
    )
    return (
        top_movies_per_basket(baskets, scoring_model(snapshots), n)
        .groupBy(*_TRIAL, "cutoff")
        .agg(
            F.count("*").alias("users"),
            F.sum(F.size("best")).alias("listed"),
            F.sum(F.size(F.array_intersect("best", "later"))).alias("hits"),
        )
    )


def _build_quarterly_histories(dated_ratings: DataFrame) -> DataFrame:
    """Collect each user's rating counts by ``quarter`` since 1970, indexing movies in id order.

    ``second`` is the quarter of the user's second rating, when they start contributing to a matrix.
    """
    movie_indices = with_position(
        dated_ratings.select("movie_id").distinct(), "number", ["movie_id"]
    )
    quarter = (F.year("rated_on") - 1970) * 4 + F.quarter("rated_on") - 1
    running_count = F.sum("copies").over(
        Window.partitionBy("user_id").orderBy("quarter")
    )
    second_rating_quarter = F.min(F.when(F.col("so_far") > 1, F.col("quarter"))).alias(
        "second"
    )
    return (
        dated_ratings.join(broadcast_if_small(movie_indices), "movie_id")
        .groupBy(
            "user_id",
            F.col("number").alias("movie_id"),
            "rating",
            quarter.alias("quarter"),
        )
        .agg(F.count("*").alias("copies"))
        .repartition(
            tasks_for(
                dated_ratings.sparkSession, dated_ratings.count(), RATINGS_PER_TASK
            ),
            "user_id",
        )
        .withColumn("so_far", running_count)
        .groupBy("user_id")
        .agg(basket("quarter", "copies", "rating"), second_rating_quarter)
        .filter(F.isnotnull("second"))
    )


def _build_backtest_cases(
    histories: DataFrame, ages_months: Sequence[int]
) -> DataFrame:
    """Explode each history into one row per matrix age and active quarter after its first."""
    quarters = F.sort_array(F.array_distinct("basket.quarter"))
    return (
        histories.withColumn(
            "quarter", F.explode(F.slice(quarters, 2, F.size("basket")))
        )
        .withColumn("age_months", F.explode(F.lit(list(ages_months))))
        .withColumn("cutoff", F.expr(f"quarter - age_months DIV {MONTHS_PER_QUARTER}"))
    )


def _compute_matrix_deltas(histories: DataFrame) -> DataFrame:
    """Compute the increment to each upper-triangle matrix cell per quarter (``since``)."""
    return (
        explode_pairs(histories, diagonal=True)
        .groupBy(
            *MOVIE_PAIR, F.greatest("quarter_a", "quarter_b", "second").alias("since")
        )
        .agg(F.sum(F.col("copies_a") * F.col("copies_b")).alias("n"))
    )


def _count_cells_by_cutoff(deltas: DataFrame, cutoffs: list[int]) -> dict[int, int]:
    """Return the number of matrix cells at each cutoff."""
    first_seen = deltas.groupBy(*MOVIE_PAIR).agg(F.min("since").alias("since"))
    new_cell_counts = symmetrize(first_seen).groupBy("since").count().collect()
    return {
        cutoff: sum(n for since, n in new_cell_counts if since < cutoff)
        for cutoff in sorted(cutoffs)
    }


def _batch_cutoffs(cells: dict[int, int]) -> list[list[int]]:
    """Batch cutoffs up to ``CELLS_AT_ONCE`` cells. An oversized matrix gets its own batch."""
    batches = [[]]
    for cutoff, size in cells.items():
        batch_cells = sum(cells[other] for other in batches[-1])
        if batch_cells and batch_cells + size > CELLS_AT_ONCE:
            batches.append([])
        batches[-1].append(cutoff)
    return batches


def _build_matrix_snapshots(deltas: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Build a co-occurrence matrix for each cutoff from the ratings that precede it."""
    return symmetrize(
        deltas.withColumn("cutoff", F.explode(_long_array_literal(cutoffs)))
        .filter(F.col("since") < F.col("cutoff"))
        .groupBy(*(_snapshot_movie_key(F.col(name)).alias(name) for name in MOVIE_PAIR))
        .agg(F.sum("n").alias("n"))
    )


def _snapshot_movie_key(movie: Column) -> Column:
    """Encode a movie index and the row's ``cutoff`` as one key that preserves movie order."""
    return movie * QUARTER_SPAN + QUARTER_SPAN // 2 + F.col("cutoff")


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")
