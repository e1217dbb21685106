"""Streaming jobs that use a saved matrix to generate recommendations for new ratings.

``model_path`` is the store written by ``save-matrix``. Each job pins the store's version at
startup, and each micro-batch looks up only the histories of the users it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.fields import LIKE_STARS
from cowatch.jobs.maintenance import HISTORIES, MATRIX
from cowatch.jobs.saved_model import open_model
from cowatch.operators.events import rate_events
from cowatch.operators.matrix import off_diagonal
from cowatch.operators.ranking import (
    LIST_SIZE,
    exclude_seen,
    collect_recommendation_lists,
)
from cowatch.operators.ratings import USER_MOVIE, merge_rating_counts, count_ratings
from cowatch.operators.recommend import Recommender
from cowatch.operators.scoring import scoring_model
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.neighbor_index import NeighborIndex
from cowatch.plans.ordering import top_per_group
from cowatch.plans.workspace import materialize
from cowatch.sources.store import DELETED, Changes, Table, TableStore
from cowatch.streaming.runner import CATCH_UP, Pace, merge_into, run, stream_table

LIVE_LISTS = Table(
    "lists",
    "user_id bigint, movies array<struct<rank:int,movie_id:bigint,score:double>>",
    key=("user_id",),
)
NEW_RATINGS = Table(
    "new_ratings", "user_id bigint, movie_id bigint, rating double, copies bigint"
)
SUGGESTIONS = Table(
    "suggestions",
    "event_id bigint, rank int, user_id bigint, movie_id bigint, n bigint",
    compacted=False,
)


def track_lists(
    spark: SparkSession,
    model_path: str,
    feed_path: str,
    store_path: str,
    n: int = LIST_SIZE,
    pace: Pace = CATCH_UP,
) -> None:
    """Recompute a user's recommendations whenever they rate a movie. The matrix is not updated.

    Feed ratings are added to the saved histories, so a model that already includes them requires
    a new store and a feed that starts after those ratings.
    """
    store = TableStore(spark, store_path)
    model_store = open_model(spark, model_path)
    model = scoring_model(model_store.read(MATRIX))

    def compute_changes(batch: DataFrame) -> Changes:
        new_ratings = count_ratings(batch)
        users = batch.select("user_id")
        prior_ratings = model_store.read(HISTORIES, users).unionByName(
            store.read(NEW_RATINGS, users)
        )
        ranked = Recommender(
            model, materialize(merge_rating_counts(prior_ratings, new_ratings))
        ).lists(n)
        lists = collect_recommendation_lists(ranked, "rank", "movie_id", "score")
        # Delete the list of any user who has just rated their last remaining candidate.
        updates = users.distinct().join(lists, "user_id", "left")
        return {
            LIVE_LISTS: updates.withColumn(DELETED, F.isnull("movies")),
            NEW_RATINGS: new_ratings,
        }

    events = rate_events(stream_table(spark, "rating_feed", feed_path, pace))
    run(pace, merge_into(events, store, compute_changes))


def answer_likes(
    spark: SparkSession,
    model_path: str,
    feed_path: str,
    store_path: str,
    n: int = 3,
    pace: Pace = CATCH_UP,
) -> None:
    """For each like, suggest the ``n`` unseen movies that co-occur most with the liked movie."""
    model_store = open_model(spark, model_path)
    neighbor_index = NeighborIndex(off_diagonal(model_store.read(MATRIX)))
    like_key = ["user_id", "movie_a"]

    def compute_changes(batch: DataFrame) -> Changes:
        likes = batch.withColumnRenamed("movie_id", "movie_a")
        candidates = neighbor_index.expand(likes.select(*like_key).distinct())
        histories = model_store.read(HISTORIES, matching=batch.select("user_id"))
        seen = broadcast_if_small(histories.select(*USER_MOVIE))
        unseen = exclude_seen(candidates.withColumnRenamed("movie_b", "movie_id"), seen)
        top_n = top_per_group(unseen, like_key, [F.desc("n"), "movie_id"], n)
        return {
            SUGGESTIONS: likes.join(top_n, like_key).select(
                "event_id", "rank", *USER_MOVIE, "n"
            )
        }

    feed = stream_table(spark, "rating_feed", feed_path, pace)
    events = rate_events(feed.filter(F.col("rating") >= LIKE_STARS))
    run(pace, merge_into(events, TableStore(spark, store_path), compute_changes))
