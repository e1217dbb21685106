"""Top-N variants: recent ratings, shortlists, popularity fallback, random walk and diversity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.operators.audiences import collect_movie_sets, rank_by_popularity
from cowatch.operators.block_scoring import rank_shortlisted_movies
from cowatch.operators.matrix import top_weights_per_movie
from cowatch.operators.pairs import MOVIE_PAIR
from cowatch.operators.ranking import LIST_SIZE, top_n
from cowatch.operators.ratings import USER_MOVIE, filter_by_users, recent_ratings
from cowatch.operators.recommend import LIST_COLUMNS, Recommender
from cowatch.operators.scoring import (
    collect_block_baskets,
    top_candidates,
    expand_candidates,
    is_rated_by_user,
    score_pairs,
)
from cowatch.plans.batches import rebatch_by_key
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.neighbor_index import CellLookup, NeighborIndex, user_grouping_key
from cowatch.plans.ordering import TIE_TOLERANCE, top_with_near_ties, with_rank
from cowatch.plans.workspace import materialize


def recommend_from_recent_ratings(
    ratings: DataFrame, movies_per_user: int = 20, n: int = LIST_SIZE
) -> DataFrame:
    """Recommend from each user's latest movies only. Their older movies still count as seen."""
    recommender = Recommender.fit(recent_ratings(ratings, movies_per_user))
    return top_candidates(recommender.tallies, recommender.model, n, also_seen=ratings)


def recommend_from_shortlists(
    ratings: DataFrame,
    min_quality: float = 0.95,
    neighbors_per_movie: int = 20,
    shortlist: int = 8,
    n: int = LIST_SIZE,
) -> DataFrame:
    """Recommend lists whose total unrounded score is at least ``min_quality`` of the optimum.

    A pruned model generates a shortlist for exact rescoring and an upper bound on all other scores.
    If that bound cannot guarantee the quality for a user, they are scored against the full matrix,
    so ``neighbors_per_movie`` and ``shortlist`` affect the cost but not the guarantee. If both
    models can be broadcast, all steps for a user run in a single task.
    """
    recommender = Recommender.fit(ratings)
    pruned_index = _build_pruned_index(recommender.model, neighbors_per_movie)
    size = max(shortlist, n)
    baskets = collect_block_baskets(recommender.tallies, recommender.model)
    if baskets is not None and pruned_index.arrays is not None:
        return rank_shortlisted_movies(
            baskets, recommender.model, pruned_index, size, n, min_quality
        )
    candidates, upper_bounds = _build_shortlists(recommender, pruned_index, size)
    rescored = score_pairs(candidates, recommender.tallies, recommender.model)
    user_window = Window.partitionBy("user_id")
    upper_bound = F.col("ceiling")
    num_missing = n - F.count("*").over(user_window)
    max_total_score = (
        F.sum(F.greatest("score", upper_bound)).over(user_window)
        + num_missing * upper_bound
    )
    verified = materialize(
        top_n(rescored.withColumnRenamed("unrounded", "score"), n)
        .join(upper_bounds.hint("merge"), "user_id")
        .withColumn(
            "is_proven",
            F.sum("score").over(user_window) >= min_quality * max_total_score,
        )
        .filter("is_proven")
        .select(*LIST_COLUMNS)
    )
    verified_users = verified.filter(F.col("rank") == 1).hint("merge")
    fallback = recommender.for_tallies(
        recommender.tallies.join(verified_users, "user_id", "left_anti")
    )
    return verified.unionByName(fallback.lists(n, round_terms=False))


def _build_pruned_index(
    model: NeighborIndex, neighbors_per_movie: int
) -> NeighborIndex:
    """Prune a model to each movie's largest weights, retaining an upper bound on all scores.

    A movie's ``floor`` is its largest dropped weight. A score is therefore at most the contribution
    of the floors plus the contribution of the retained weights' ``excess`` over those floors.
    """
    weight = F.col("n") / F.col("total")
    dropped_weight = F.when(F.col("place") > neighbors_per_movie, weight).otherwise(0.0)
    return NeighborIndex(
        top_weights_per_movie(model.cells(), neighbors_per_movie + 1)
        .withColumn("floor", F.max(dropped_weight).over(Window.partitionBy("movie_a")))
        .filter(F.col("place") <= neighbors_per_movie)
        .select(*MOVIE_PAIR, "floor", (weight - F.col("floor")).alias("excess"))
    )


def _build_shortlists(
    recommender: Recommender, index: NeighborIndex, size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each user's candidate shortlist and an upper bound (``ceiling``) on other scores."""
    rating_sum = F.col("rating") * F.col("copies")
    expanded = expand_candidates(recommender.tallies, index)
    excess_scores = (
        expanded.groupBy(
            *user_grouping_key(expanded), F.col("movie_b").alias("movie_id")
        )
        .agg(
            F.sum(rating_sum * F.col("excess")).alias("score"),
            is_rated_by_user().alias("rated"),
        )
        .filter(~F.col("rated"))
    )
    top_scores = materialize(top_n(excess_scores, size + 1).select(*LIST_COLUMNS))
    floors = (
        index.cells()
        .filter("movie_a = movie_b")
        .selectExpr("movie_a AS movie_id", "floor")
    )
    upper_bounds = (
        recommender.tallies.join(broadcast_if_small(floors), "movie_id")
        .select("user_id", (rating_sum * F.col("floor")).alias("score"))
        .unionByName(top_scores.filter(F.col("rank") > size).select("user_id", "score"))
        .groupBy("user_id")
        .agg(F.sum("score").alias("ceiling"))
    )
    return top_scores.filter(F.col("rank") <= size), upper_bounds


def fill_with_popular(
    recommendations: DataFrame,
    ratings: DataFrame,
    visitors: DataFrame,
    n: int = LIST_SIZE,
) -> DataFrame:
    """Pad every rater's and visitor's list to ``n`` with the most popular remaining movies.

    If a user has rated or been recommended ``k`` movies, only ``k`` extra popularity ranks need to
    be checked. Available ranks are therefore generated per user, avoiding a cross join with the
    full popularity ranking. Users whose lists are already full skip this step.
    """
    recommendations = materialize(recommendations)
    movie_sets = materialize(collect_movie_sets(ratings))
    popularity = broadcast_if_small(
        rank_by_popularity(movie_sets).select("movie_id", "place")
    )
    all_users = movie_sets.select("user_id").unionByName(
        visitors.select("user_id").dropna()
    )
    users_to_fill = materialize(
        recommendations.join(popularity, "movie_id")
        .select("user_id", "rank")
        .unionByName(all_users, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(F.count("rank").alias("listed"))
        .filter(F.col("listed") < n)
        .select("user_id")
    )
    recommended_movies = recommendations.select(
        "user_id", F.array("movie_id").alias("movies"), "rank"
    )
    excluded_ranks = (
        filter_by_users(
            movie_sets.unionByName(recommended_movies, allowMissingColumns=True),
            users_to_fill,
        )
        .select("user_id", "rank", F.explode("movies").alias("movie_id"))
        .join(popularity, "movie_id")
        .unionByName(users_to_fill, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.collect_list("place").alias("places"),
            F.count("rank").cast("int").alias("listed"),
        )
    )
    num_missing = n - F.col("listed")
    available_ranks = F.array_except(
        F.sequence(F.lit(1), num_missing + F.size("places")), "places"
    )
    fallback = (
        excluded_ranks.filter(num_missing > 0)
        .select(
            "user_id",
            "listed",
            F.posexplode(F.slice(available_ranks, 1, num_missing)).alias("i", "place"),
        )
        .join(popularity, "place")
        .select(*USER_MOVIE, (F.col("listed") + F.col("i") + 1).alias("rank"))
    )
    return (
        recommendations.withColumn("source", F.lit("personal"))
        .unionByName(
            fallback.withColumn("source", F.lit("popular")), allowMissingColumns=True
        )
        .select("user_id", "rank", "movie_id", "source", "score")
    )


def recommend_by_random_walk(
    rating_counts: DataFrame,
    edges: DataFrame,
    steps: int = 3,
    restart_prob: float = 0.15,
    n: int = LIST_SIZE,
) -> DataFrame:
    """Recommend the likeliest endpoints of a short random walk with restart from a user's movies.

    The walk is linear in its start distribution, so it runs once per movie rather than per user.
    Users are then scored against the result in a single pass.
    """
    rating_sum = F.col("rating") * F.col("copies")
    start_probs = rating_counts.select(
        "user_id",
        F.col("movie_id").alias("movie_a"),
        (rating_sum / F.sum(rating_sum).over(Window.partitionBy("user_id"))).alias(
            "start"
        ),
    )
    expanded = NeighborIndex(_walk_from_each_movie(edges, steps, restart_prob)).expand(
        start_probs
    )
    scores = (
        expanded.groupBy(
            *user_grouping_key(expanded), F.col("movie_b").alias("movie_id")
        )
        .agg(
            F.sum(F.col("start") * F.col("share")).alias("score"),
            is_rated_by_user().alias("rated"),
        )
        .filter(~F.col("rated"))
    )
    return top_with_near_ties(scores, "user_id", "score", "movie_id", n).select(
        *LIST_COLUMNS
    )


def _walk_from_each_movie(
    edges: DataFrame, steps: int, restart_prob: float
) -> DataFrame:
    """Return the probability (``share``) that a walk from ``movie_a`` ends at ``movie_b``.

    Each walk restarts at its own ``movie_a``.
    """
    probability = F.col("share")
    out_weight = F.sum("n").over(Window.partitionBy("movie_a"))
    transitions = materialize(
        edges.select(*MOVIE_PAIR, (F.col("n") / out_weight).alias("move"))
    )
    next_hops = transitions.toDF("via", "movie_b", "move")
    self_pairs = transitions.select(
        "movie_a", F.col("movie_a").alias("movie_b")
    ).distinct()
    distribution = self_pairs.withColumn("share", F.lit(1.0))
    for _ in range(steps):
        joined = distribution.withColumnRenamed("movie_b", "via").join(next_hops, "via")
        distribution = (
            joined.select(
                *MOVIE_PAIR,
                ((1 - restart_prob) * probability * F.col("move")).alias("share")
            )
            .unionByName(self_pairs.withColumn("share", F.lit(restart_prob)))
            .groupBy(*MOVIE_PAIR)
            .agg(F.sum(probability).alias("share"))
        )
    return distribution


def diversify(
    candidates: DataFrame, overlaps: DataFrame, n: int = LIST_SIZE
) -> DataFrame:
    """Greedily select ``n`` of each user's ranked candidates, penalising similar movies.

    A movie's ``gain`` is its score times one minus its largest audience overlap with a selected
    movie. Each iteration covers all users and looks up only overlaps with selected movies.
    If the overlaps can be broadcast, all iterations run in one pass over the candidates.
    """
    index = NeighborIndex(overlaps.select(*MOVIE_PAIR, "jaccard"))
    if index.arrays is None:
        return _diversify_with_joins(candidates, index.cells(), n)
    return _diversify_with_arrow(candidates, index.arrays, n)


def _diversify_with_arrow(
    candidates: DataFrame, overlaps: Broadcast, n: int
) -> DataFrame:
    def diversify_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = CellLookup(overlaps.value)
        for batch in rebatch_by_key(batches, "user_id"):
            is_first = batch["rank"].to_numpy() == 1
            user_offsets = np.flatnonzero(is_first)
            user_indices = np.cumsum(is_first) - 1
            movie_indices = lookup.numbers(batch["movie_id"].to_numpy())
            scores = batch["score"].to_numpy()
            max_overlap = np.zeros(len(batch))
            ranks = np.zeros(len(batch), np.int32)
            for rank in range(1, n + 1):
                gains = np.where(ranks == 0, scores * (1 - max_overlap), -np.inf)
                thresholds = np.maximum.reduceat(gains, user_offsets) - TIE_TOLERANCE
                tied_rows = np.flatnonzero(
                    (ranks == 0) & (gains >= thresholds[user_indices])
                )
                selected_rows = tied_rows[
                    np.diff(user_indices[tied_rows], prepend=-1) > 0
                ]
                ranks[selected_rows] = rank
                if rank < n:
                    selected_movies = np.full(len(user_offsets), -1)
                    remaining = np.flatnonzero(ranks == 0)
                    selected_movies[user_indices[selected_rows]] = movie_indices[
                        selected_rows
                    ]
                    jaccard = lookup.values(
                        "jaccard",
                        selected_movies[user_indices[remaining]],
                        movie_indices[remaining],
                    )
                    max_overlap[remaining] = np.maximum(max_overlap[remaining], jaccard)
            columns = {name: batch[name] for name in LIST_COLUMNS}
            columns |= {"rank": ranks, "gain": scores * (1 - max_overlap)}
            yield pa.record_batch(columns).filter(ranks > 0)

    # Re-rank to group and sort each user's candidates; no shuffle if already partitioned by user.
    ranked = with_rank(candidates.select(*LIST_COLUMNS), "user_id", ["rank"])
    schema = ranked.withColumn("gain", F.lit(0.0)).schema.toNullable()
    return ranked.mapInArrow(diversify_batches, schema)


def _diversify_with_joins(
    candidates: DataFrame, overlaps: DataFrame, n: int
) -> DataFrame:
    overlaps = broadcast_if_small(overlaps.toDF("pick", "movie_id", "jaccard"))
    user_window = Window.partitionBy("user_id")
    is_unranked = F.isnull("rank")
    gain = F.when(is_unranked, F.col("score") * (1 - F.col("overlap")))
    tiebreak_rank = F.when(gain >= F.col("best") - TIE_TOLERANCE, F.col("pool_rank"))
    is_selected = F.col("movie_id") == F.col("pick")

    candidates = candidates.withColumnRenamed("rank", "pool_rank").withColumns(
        {"rank": F.lit(None).cast("int"), "overlap": F.lit(0.0)}
    )
    for rank in range(1, n + 1):
        candidates = (
            candidates.withColumn("best", F.max(gain).over(user_window))
            .withColumn("pick", F.min_by("movie_id", tiebreak_rank).over(user_window))
            .withColumn("rank", F.when(is_selected, rank).otherwise(F.col("rank")))
        )
        if rank < n:
            max_overlap = F.greatest("overlap", F.when(is_unranked, F.col("jaccard")))
            candidates = candidates.join(overlaps, ["pick", "movie_id"], "left")
            candidates = candidates.withColumn("overlap", max_overlap).drop("jaccard")
    final_gain = F.col("score") * (1 - F.col("overlap"))
    return candidates.filter(~is_unranked).select(
        *LIST_COLUMNS, final_gain.alias("gain")
    )
