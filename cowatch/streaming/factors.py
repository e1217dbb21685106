"""Streaming job that incrementally updates the star rating model between full training runs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cowatch.models.star_factors import StarModel
from cowatch.operators.events import rate_events
from cowatch.operators.ratings import filter_by_users
from cowatch.plans.workspace import materialize
from cowatch.sources.store import Changes, Table, TableStore
from cowatch.streaming.runner import CATCH_UP, Pace, merge_into, run, stream_table

_PARAMETERS = "n_ratings bigint, bias double, factors array<double>"
UPDATED_USERS = Table("users", f"user_id bigint, {_PARAMETERS}", key=("user_id",))
UPDATED_MOVIES = Table("movies", f"movie_id bigint, {_PARAMETERS}", key=("movie_id",))


def track_factors(
    spark: SparkSession,
    model_path: str,
    feed_path: str,
    store_path: str,
    pace: Pace = CATCH_UP,
) -> None:
    """Update the biases and factors of every user and movie with ratings in the feed.

    The saved model is not modified. The store holds the rows updated since training, including
    those for new users and movies. A retrained model requires a new store.
    """
    store = TableStore(spark, store_path)
    base_model = StarModel.load(spark, model_path)

    def compute_changes(batch: DataFrame) -> Changes:
        users, movies = load_current_model(base_model, store, only=batch).learn_from(
            batch
        )
        return {UPDATED_USERS: users, UPDATED_MOVIES: movies}

    events = rate_events(stream_table(spark, "rating_feed", feed_path, pace))
    run(pace, merge_into(events, store, compute_changes))


def load_current_model(
    base_model: StarModel, store: TableStore, only: DataFrame | None = None
) -> StarModel:
    """Apply stored updates to a trained model, optionally restricted to the users in ``only``."""
    if only is None:
        users = _upsert(base_model.users, store.read(UPDATED_USERS), "user_id")
    else:
        updates = store.read(UPDATED_USERS, matching=only.select("user_id"))
        users = materialize(
            _upsert(filter_by_users(base_model.users, only), updates, "user_id")
        )
    movies = _upsert(base_model.movies, store.read(UPDATED_MOVIES), "movie_id")
    return replace(base_model, users=users, movies=movies)


def _upsert(base: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    return updates.unionByName(base.join(updates, key, "left_anti"))
