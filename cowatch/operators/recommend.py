"""End-to-end recommender over valid ratings, and functions for serving its scores."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.operators.matrix import build_cooccurrence, top_weights_per_movie
from cowatch.operators.ranking import (
    LIST_SIZE,
    attach_titles,
    collect_recommendation_lists,
)
from cowatch.operators.ratings import filter_by_users, count_ratings
from cowatch.operators.scoring import (
    score_audience_candidates,
    top_candidates,
    add_contributions,
    round_contributions,
    score_candidates,
    scoring_model,
)
from cowatch.plans.neighbor_index import NeighborIndex
from cowatch.plans.ordering import top_per_group
from cowatch.plans.workspace import materialize

LIST_COLUMNS = ("user_id", "rank", "movie_id", "score")
TITLED_LIST_COLUMNS = ("user_id", "rank", "movie_id", "title", "score")


@dataclass(frozen=True)
class Recommender:
    """A scoring model and the rating counts of the users to score."""

    model: NeighborIndex
    tallies: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> "Recommender":
        """Fit the model on ``ratings`` and return a recommender for all of their users."""
        rating_counts = materialize(count_ratings(ratings))
        return cls(scoring_model(build_cooccurrence(rating_counts)), rating_counts)

    def pruned(self, neighbors_per_movie: int) -> "Recommender":
        """Return a copy with the model pruned to each movie's largest weights."""
        cells = top_weights_per_movie(self.model.cells(), neighbors_per_movie)
        return replace(self, model=NeighborIndex(cells))

    def for_users(self, users: DataFrame) -> "Recommender":
        """Return a copy that scores only ``users``. The model and their scores are unchanged."""
        return self.for_tallies(filter_by_users(self.tallies, users))

    def for_tallies(self, rating_counts: DataFrame) -> "Recommender":
        """Return a copy that scores ``rating_counts`` with the same model."""
        return replace(self, tallies=materialize(rating_counts))

    def candidates(self, round_terms: bool = True) -> DataFrame:
        """Score all unrated neighbors of each user's rated movies."""
        return score_candidates(self.tallies, self.model, round_terms)

    def lists(self, n: int = LIST_SIZE, round_terms: bool = True) -> DataFrame:
        """Return each user's top ``n`` candidates, breaking ties by lower movie id."""
        return top_candidates(self.tallies, self.model, n, round_terms)


def recommend(
    ratings: DataFrame, titles: DataFrame, n: int = LIST_SIZE, round_terms: bool = True
) -> DataFrame:
    """Fit on valid ratings and return each user's top ``n`` unseen movies, with titles."""
    recommendations = Recommender.fit(ratings).lists(n, round_terms)
    return attach_titles(recommendations, titles).select(*TITLED_LIST_COLUMNS)


def best_audiences(recommender: Recommender, users_per_movie: int) -> DataFrame:
    """Return the top-scoring users for each movie, breaking ties by lower user id."""
    order = [F.desc("score"), "user_id"]
    scores = score_audience_candidates(
        recommender.tallies, recommender.model, users_per_movie
    )
    top_users = top_per_group(scores, "movie_id", order, users_per_movie)
    return top_users.select("movie_id", "rank", "user_id", "score")


def serve_requests(recommender: Recommender, requests: DataFrame) -> DataFrame:
    """Add ``movies`` to each request: the user's top candidates, up to the requested list size.

    Each user is scored once, even with multiple requests. A request that can't be served gets an
    empty list.
    """
    list_size = F.greatest(F.coalesce("list_size", F.lit(LIST_SIZE)), F.lit(0))
    limits = materialize(
        requests.groupBy("user_id").agg(F.max(list_size).alias("longest"))
    )
    max_list_size = limits.agg(F.max("longest")).first()[0] or 0
    ranked = recommender.for_users(limits).lists(max_list_size)
    top_rows = ranked.join(limits.hint("merge"), "user_id").filter(
        F.col("rank") <= F.col("longest")
    )
    lists = materialize(
        collect_recommendation_lists(top_rows, "rank", "movie_id", "score")
    )
    movies = F.coalesce(F.slice("movies", 1, list_size), F.array())
    return requests.join(lists.hint("merge"), "user_id", "left").withColumn(
        "movies", movies
    )


def explain(recommender: Recommender, ratings: DataFrame) -> DataFrame:
    """Break down the score of each user's top candidate into one term per contributing rating."""
    top_movie = recommender.lists(1).select(
        "user_id", F.col("movie_id").alias("movie_b")
    )
    rated = ratings.select("user_id", F.col("movie_id").alias("movie_a"), "rating")
    # The build side is one small row per user, so use a hash join to avoid sorting the ratings.
    terms = recommender.model.look_up(
        rated.join(top_movie.hint("shuffle_hash"), "user_id")
    )
    return round_contributions(add_contributions(terms)).select(
        "user_id",
        F.col("movie_b").alias("movie_id"),
        F.col("movie_a").alias("via_movie_id"),
        "rating",
        "n",
        "total",
        "term",
        "cents",
    )


def diff_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the movies ``added``, ``dropped`` or ``moved`` between two sets of ranked lists."""
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    change = F.when(old_rank.isNull(), "added").when(new_rank.isNull(), "dropped")
    before = old.select("user_id", "movie_id", F.col("rank").alias("old_rank"))
    after = new.select("user_id", "movie_id", F.col("rank").alias("new_rank"))
    return (
        before.join(after, ["user_id", "movie_id"], "full")
        .filter(~old_rank.eqNullSafe(new_rank))
        .withColumn("change", change.otherwise("moved"))
    )
