"""Streaming jobs that maintain the recommender's inputs: events, ratings, histories and matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.jobs.maintenance import matrix_changes
from cowatch.operators.events import (
    REMOVE,
    latest_events,
    event_status,
    invalid_events,
    valid_events,
)
from cowatch.operators.histories import build_user_histories
from cowatch.sources.lines import quarantine_path
from cowatch.sources.rating_files import parse_ratings
from cowatch.sources.store import DELETED, Changes, Table, TableStore
from cowatch.sources.tables import SCHEMAS
from cowatch.streaming.runner import (
    CATCH_UP,
    Pace,
    append_to,
    merge_into,
    run,
    stream_lines,
    stream_table,
)

LANDED_EVENTS = f"{SCHEMAS['rating_feed']}, status string, rated_on date"
USER_HISTORIES = Table(
    "histories",
    "user_id bigint, history array<struct<movie_id:bigint,rating:double>>",
    key=("user_id",),
)
LIVE_RATINGS = Table(
    "ratings",
    "user_id bigint, movie_id bigint, rating double, event_id bigint, events bigint",
    key=("user_id", "movie_id"),
)


def land_feed(
    spark: SparkSession, feed_path: str, output_path: str, pace: Pace = CATCH_UP
) -> None:
    """Append deduplicated valid events to a date-partitioned table, flagging late arrivals.

    Invalid events are quarantined in ``<output>.rejected`` with their rejection reason.
    """
    feed = stream_table(spark, "rating_feed", feed_path, pace)
    events = feed.withColumn("rated_on", F.to_date("rated_at"))
    accepted = valid_events(events).withColumn("status", event_status())
    run(
        pace,
        append_to(accepted, output_path).partitionBy("rated_on"),
        append_to(invalid_events(events), quarantine_path(output_path)),
    )


def track_ratings(
    spark: SparkSession, feed_path: str, store_path: str, pace: Pace = CATCH_UP
) -> None:
    """Maintain the latest rating per user and movie from events that may arrive out of order.

    Removals are kept in the streaming state, so an older rating that arrives late stays deleted.
    """
    latest = latest_events(
        valid_events(stream_table(spark, "rating_feed", feed_path, pace))
    )

    def compute_changes(batch: DataFrame) -> Changes:
        is_removal = F.col("kind") == REMOVE
        return {
            LIVE_RATINGS: batch.withColumn(DELETED, is_removal).drop("kind", "rated_at")
        }

    run(pace, merge_into(latest, TableStore(spark, store_path), compute_changes))


def track_histories(
    spark: SparkSession, ratings_path: str, store_path: str, pace: Pace = CATCH_UP
) -> None:
    """Update user histories as new rating files arrive.

    Invalid lines are quarantined in ``<store>.rejected``.
    """
    store = TableStore(spark, store_path)
    ratings = parse_ratings(stream_lines(spark, ratings_path, pace))

    def compute_changes(batch: DataFrame) -> Changes:
        existing = store.read(USER_HISTORIES, matching=batch.select("user_id"))
        merged_history = F.sort_array(F.flatten(F.collect_list("history"))).alias(
            "history"
        )
        combined = existing.unionByName(build_user_histories(batch))
        return {USER_HISTORIES: combined.groupBy("user_id").agg(merged_history)}

    run(
        pace,
        merge_into(ratings.accepted.drop("line"), store, compute_changes),
        append_to(ratings.rejected, quarantine_path(store_path)),
    )


def track_matrix(
    spark: SparkSession, feed_path: str, store_path: str, pace: Pace = CATCH_UP
) -> None:
    """Incrementally update the co-occurrence matrix, starting from a saved or empty one."""
    store = TableStore(spark, store_path)
    feed = stream_table(spark, "rating_feed", feed_path, pace)
    run(pace, merge_into(feed, store, lambda batch: matrix_changes(store, batch)))
