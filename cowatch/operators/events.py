"""Validate and deduplicate live rating events. Row-level functions also support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.fields import is_stars
from cowatch.operators.ratings import USER_MOVIE

RATE = "rate"
REMOVE = "remove"
LATE_AFTER = "INTERVAL 24 HOURS"


def event_rejection_reason() -> Column:
    """Return an event's first validation failure, or null if it is valid."""
    kind = F.col("kind")
    return (
        F.when(
            F.isnull("user_id") | F.isnull("movie_id") | F.isnull("rated_at"),
            "missing_field",
        )
        .when(kind.isNull() | ~kind.isin(RATE, REMOVE), "bad_kind")
        .when(
            (kind == RATE) & (F.isnull("rating") | ~is_stars(F.col("rating"))),
            "bad_rating",
        )
    )


def is_late() -> Column:
    """True for an event received more than 24 hours after its event time."""
    return F.col("received_at") > F.col("rated_at") + F.expr(LATE_AFTER)


def event_status() -> Column:
    """Return an event's rejection reason if it has one, otherwise ``late`` or ``ok``."""
    return F.coalesce(
        event_rejection_reason(), F.when(is_late(), "late").otherwise("ok")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop redelivered events, which are exact duplicates.

    Streaming queries keep every event id in state, since a duplicate can arrive arbitrarily late.
    """
    return (
        events.dropDuplicates(["event_id"]) if events.isStreaming else events.distinct()
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Return the valid rating and removal events, deduplicated."""
    return deduplicate_events(events.filter(event_rejection_reason().isNull()))


def invalid_events(events: DataFrame) -> DataFrame:
    """Return the invalid events, deduplicated, with the rejection reason as ``status``."""
    return deduplicate_events(
        events.filter(event_rejection_reason().isNotNull())
    ).withColumn("status", event_rejection_reason())


def is_rate_event() -> Column:
    """True for a valid ``rate`` event."""
    return (F.col("kind") == RATE) & event_rejection_reason().isNull()


def rate_events(events: DataFrame) -> DataFrame:
    """Return the valid ``rate`` events, deduplicated."""
    ratings = events.filter(is_rate_event())
    return deduplicate_events(
        ratings.select("event_id", *USER_MOVIE, "rating", "rated_at")
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest of the valid events per user and movie, with their count as ``events``.

    Events are ordered by event time, with ties broken by highest id, so arrival order does not
    affect the result.
    """
    latest = F.max(F.struct("rated_at", "event_id", "kind", "rating")).alias("last")
    return (
        events.groupBy(*USER_MOVIE)
        .agg(latest, F.count("*").alias("events"))
        .select(*USER_MOVIE, "last.*", "events")
    )
