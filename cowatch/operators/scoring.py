"""Score movies by multiplying ratings with the normalised co-occurrence matrix.

A rating of movie ``a`` contributes ``rating * n / total`` to the user's score for every movie ``b``
that co-occurs with ``a``. Scores are used for ranking and are not predicted ratings.

Large inputs use block multiplication when the matrix can be broadcast. Small inputs, and matrices
too large to broadcast, use a join instead. Both strategies produce the same scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.rounding import to_cents
from cowatch.operators import block_scoring
from cowatch.operators.audiences import collect_movie_sets
from cowatch.operators.matrix import attach_totals
from cowatch.operators.pairs import basket
from cowatch.operators.ranking import collect_recommendation_lists
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.neighbor_index import PART, NeighborIndex, user_grouping_key
from cowatch.plans.ordering import top_per_group, with_rank
from cowatch.plans.partitioning import repartition_for_fanout, tasks_for
from cowatch.plans.workspace import materialize

# Below this many ratings, broadcasting the matrix to Python workers is not worth the overhead.
MIN_BLOCK_RATINGS = 1_000
RATINGS_PER_TASK = 1_000_000


def scoring_model(matrix: DataFrame, symmetric: bool = True) -> NeighborIndex:
    """Normalise a matrix and index it for scoring."""
    return NeighborIndex(attach_totals(matrix, symmetric))


def expand_candidates(rating_counts: DataFrame, model: NeighborIndex) -> DataFrame:
    """Join each rating to its movie's neighbours, dropping movies that are not in the matrix."""
    return model.expand(rating_counts.withColumnRenamed("movie_id", "movie_a"))


def add_contributions(expanded: DataFrame) -> DataFrame:
    """Add each row's score contribution as ``term``.

    Multiply before dividing: operation order affects the last bit, which can change the rounding.
    """
    return expanded.withColumn("term", F.col("rating") * F.col("n") / F.col("total"))


def round_contributions(contributions: DataFrame) -> DataFrame:
    """Add ``term`` rounded to whole ``cents``, so that sums are exact in any order."""
    return contributions.withColumn("cents", to_cents(F.col("term")))


def score_movies(
    rating_counts: DataFrame, model: NeighborIndex, round_terms: bool = True
) -> DataFrame:
    """Score all neighbours of each user's rated movies, including rated movies and zero scores."""
    if size := _count_rows_for_block_scoring(rating_counts, model):
        return block_scoring.score_all_candidates(
            _collect_baskets(rating_counts, size), model, _score_name(round_terms)
        )
    return _select_score(
        _sum_terms(expand_candidates(rating_counts, model)), round_terms
    )


def score_candidates(
    rating_counts: DataFrame, model: NeighborIndex, round_terms: bool = True
) -> DataFrame:
    """Score the neighbours of each user's rated movies, excluding movies the user has rated."""
    return _select_score(
        score_candidates_rounded_and_unrounded(rating_counts, model), round_terms
    )


def score_candidates_rounded_and_unrounded(
    rating_counts: DataFrame, model: NeighborIndex
) -> DataFrame:
    """Compute the ``rounded`` and the ``unrounded`` score of all candidates in one pass."""
    return _score_unrated(rating_counts, model).select(
        "user_id", "movie_id", "rounded", "unrounded"
    )


def top_candidates(
    rating_counts: DataFrame,
    model: NeighborIndex,
    n: int,
    round_terms: bool = True,
    also_seen: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``n`` candidates with their ``rank``, breaking ties by lower movie id.

    Scores are aggregated and limited in the task that computed their contributions, so at most the
    top-N lists are shuffled. ``also_seen`` holds additional user-movie pairs to exclude.
    """
    if size := _count_rows_for_block_scoring(rating_counts, model):
        score_col = _score_name(round_terms)
        if also_seen is not None:
            exclusions = also_seen.selectExpr(
                "user_id", "movie_id", "0D AS rating", "0L AS copies"
            )
            rating_counts = rating_counts.select(exclusions.columns).union(exclusions)
            size += exclusions.count()
        top_lists = block_scoring.score_top_movies(
            _collect_baskets(rating_counts, size), model, n, [score_col], [score_col]
        )
        # Repartition by user to bound task size and avoid a shuffle in downstream per-user steps.
        num_partitions = tasks_for(
            rating_counts.sparkSession, size * min(n, 4), RATINGS_PER_TASK
        )
        return (
            top_lists.repartition(num_partitions, "user_id")
            .select("user_id", F.posexplode(f"by_{score_col}"))
            .selectExpr(
                "user_id",
                "pos + 1 AS rank",
                "col.movie_id",
                f"col.{score_col} AS score",
            )
        )
    order_by = [F.desc("score"), "movie_id"]
    scores = _score_unrated(rating_counts, model).withColumn(
        "score", _score(round_terms)
    )
    if also_seen is not None:
        # Join on user_id only, to reuse the existing partitioning and avoid shuffling the scores.
        scores = scores.join(
            collect_movie_sets(also_seen).hint("shuffle_hash"), "user_id", "left"
        )
        scores = scores.filter(
            F.isnull("movies") | ~F.array_contains("movies", F.col("movie_id"))
        )
    group_key = user_grouping_key(scores)
    top_scores = top_per_group(
        scores.select(*group_key, "movie_id", "score"), group_key, order_by, n
    )
    if PART in group_key:
        top_scores = top_per_group(top_scores, "user_id", order_by, n)
    return top_scores.select("user_id", "rank", "movie_id", "score")


def top_movies_per_basket(
    baskets: DataFrame, model: NeighborIndex, n: int
) -> DataFrame:
    """Replace each ``basket`` of (movie, rating, copies) with its top ``n`` movie ids as ``best``."""
    other_cols = baskets.drop("basket").columns
    if model.arrays is not None:
        top_lists = block_scoring.score_top_movies(baskets, model, n, ["rounded"], [])
        return top_lists.select(*other_cols, F.col("by_rounded.movie_id").alias("best"))
    indexed = materialize(baskets.withColumn("_row", F.monotonically_increasing_id()))
    entries = indexed.select("_row", F.inline("basket"))
    top_scores = top_candidates(
        entries.toDF("user_id", "movie_id", "rating", "copies"), model, n
    )
    top_lists = collect_recommendation_lists(top_scores, "movie_id").toDF(
        "_row", "_best"
    )
    joined = indexed.drop("basket").join(top_lists.hint("merge"), "_row", "left")
    return joined.select(
        *other_cols, F.coalesce("_best.movie_id", F.array()).alias("best")
    )


def top_candidate_lists(
    rating_counts: DataFrame,
    model: NeighborIndex,
    n: int,
    sort_cols: Sequence[str],
    *fields: str,
) -> DataFrame:
    """Return a top-``n`` list ``by_<sort_col>`` per sort column for each user with candidates.

    Each sort column is ``rounded`` or ``unrounded``. Entries contain ``movie_id`` and ``fields``,
    which may include either score and the movie's ``total`` and ``diagonal``.
    """
    if size := _count_rows_for_block_scoring(rating_counts, model):
        top_lists = block_scoring.score_top_movies(
            _collect_baskets(rating_counts, size), model, n, sort_cols, fields
        )
        return top_lists.filter(F.size(f"by_{sort_cols[0]}") > 0)
    ranked = score_candidates_rounded_and_unrounded(rating_counts, model)
    top_lists = []
    in_top_n = F.lit(False)
    for sort_col in sort_cols:
        ranked = with_rank(ranked, "user_id", [F.desc(sort_col), "movie_id"])
        ranked = ranked.withColumnRenamed("rank", f"{sort_col}_rank")
        rank = F.col(f"{sort_col}_rank")
        entry = F.when(
            rank <= n, F.struct(rank, F.struct("movie_id", *fields).alias("entry"))
        )
        top_lists.append(
            F.sort_array(F.collect_list(entry))["entry"].alias(f"by_{sort_col}")
        )
        in_top_n |= rank <= n
    ranked = ranked.filter(in_top_n)
    if not set(fields) <= set(ranked.columns):
        diagonal = model.cells().filter("movie_a = movie_b")
        movie_stats = diagonal.selectExpr(
            "movie_a movie_id", "double(total) total", "double(n) diagonal"
        )
        ranked = ranked.join(broadcast_if_small(movie_stats), "movie_id", "left")
    return ranked.groupBy("user_id").agg(*top_lists)


def score_audience_candidates(
    rating_counts: DataFrame, model: NeighborIndex, n: int
) -> DataFrame:
    """Score candidates, keeping at least the top ``n`` users for each movie."""
    if size := _count_rows_for_block_scoring(rating_counts, model):
        return block_scoring.score_top_users(
            _collect_baskets(rating_counts, size), model, n
        )
    return score_candidates(rating_counts, model)


def score_pairs(
    pairs: DataFrame, rating_counts: DataFrame, model: NeighborIndex
) -> DataFrame:
    """Compute rounded and unrounded scores for user-movie ``pairs``, assuming few per user."""
    rated = rating_counts.withColumnRenamed("movie_id", "movie_a")
    targets = pairs.select("user_id", F.col("movie_id").alias("movie_b"))
    joined = repartition_for_fanout(rated, "user_id").join(
        targets.hint("merge"), "user_id"
    )
    return _sum_terms(model.look_up(joined)).drop("rated")


def is_rated_by_user() -> Column:
    """Return an aggregate over a user-movie group that is true if the user has rated the movie.

    A rated movie contributes to itself through the diagonal. Detecting this during aggregation
    avoids an anti join between the scores, which are the largest table, and the rating histories.
    """
    return F.bool_or(F.col("movie_a") == F.col("movie_b"))


def collect_block_baskets(
    rating_counts: DataFrame, model: NeighborIndex
) -> DataFrame | None:
    """Collect each user's ``basket`` for block scoring, or return None if a join should be used."""
    size = _count_rows_for_block_scoring(rating_counts, model)
    return _collect_baskets(rating_counts, size) if size else None


def _count_rows_for_block_scoring(
    rating_counts: DataFrame, model: NeighborIndex
) -> int:
    """Return the row count if block scoring applies, or 0 if a join should be used."""
    size = rating_counts.count()
    return size if size >= MIN_BLOCK_RATINGS and model.arrays is not None else 0


def _collect_baskets(rating_counts: DataFrame, size: int) -> DataFrame:
    num_partitions = tasks_for(rating_counts.sparkSession, size, RATINGS_PER_TASK)
    return (
        rating_counts.repartition(num_partitions, "user_id")
        .groupBy("user_id")
        .agg(basket("rating", "copies"))
    )


def _score_unrated(rating_counts: DataFrame, model: NeighborIndex) -> DataFrame:
    return _sum_terms(expand_candidates(rating_counts, model)).filter(~F.col("rated"))


def _sum_terms(expanded: DataFrame) -> DataFrame:
    """Sum contributions into rounded and unrounded scores. Spark prunes unused aggregates."""
    copies = F.col("copies")
    return (
        round_contributions(add_contributions(expanded))
        .groupBy(*user_grouping_key(expanded), F.col("movie_b").alias("movie_id"))
        .agg(
            (F.sum(F.col("cents") * copies) / 100).alias("rounded"),
            (F.sum(F.col("rating") * F.col("n") * copies) / F.max("total")).alias(
                "unrounded"
            ),
            is_rated_by_user().alias("rated"),
        )
    )


def _select_score(scores: DataFrame, round_terms: bool) -> DataFrame:
    return scores.select("user_id", "movie_id", _score(round_terms).alias("score"))


def _score(round_terms: bool) -> Column:
    return F.col(_score_name(round_terms))


def _score_name(round_terms: bool) -> str:
    return "rounded" if round_terms else "unrounded"
