"""Incremental sessionization: group each user's ratings into sessions by inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_session_changes(
    existing: DataFrame, events: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the sessions that new events create, update or merge into another (``absorbed``).

    Events in the same tumbling window of ``gap_minutes`` always share a session, so they are
    pre-aggregated. This bounds the per-user sort by the time span rather than the event count.
    """
    event_buckets = (
        events.groupBy("user_id", F.window("rated_at", f"{gap_minutes} minutes"))
        .agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            F.collect_list(F.struct("rated_at", "event_id", "movie_id")).alias(
                "events"
            ),
        )
        .drop("window")
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    cutoffs = events.groupBy("user_id").agg((F.min("rated_at") - gap).alias("reach"))
    merge_candidates = existing.join(cutoffs, "user_id").filter(
        F.col("ended_at") >= F.col("reach")
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at", "first_event_id")
    prev_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("started_at") > prev_max_end + gap
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sessions = (
        merge_candidates.drop("reach")
        .unionByName(event_buckets, allowMissingColumns=True)
        .withColumn("after_pause", exceeds_gap)
        .withColumn("session", F.count_if("after_pause").over(cumulative_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sort_array(F.flatten(F.collect_list("events"))).alias("events"),
            F.collect_list("first_event_id").alias("former_ids"),
            F.bool_or(F.isnull("first_event_id")).alias("has_news"),
        )
        .filter("has_news")
        .withColumn("current_id", F.col("events")[0]["event_id"])
        .withColumn(
            "first_event_id",
            F.explode(F.array_union(F.array("current_id"), "former_ids")),
        )
    )
    is_absorbed = F.col("first_event_id") != F.col("current_id")
    return sessions.select(
        "first_event_id",
        "user_id",
        "started_at",
        "ended_at",
        F.when(~is_absorbed, F.col("events")).alias("events"),
        is_absorbed.alias("absorbed"),
    )


def session_duration_micros() -> Column:
    """Return the session duration in microseconds, independent of the Spark time zone."""
    duration = (F.col("ended_at") - F.col("started_at")).cast("interval second")
    return (duration.cast("decimal(24,6)") * 1_000_000).cast("long")
