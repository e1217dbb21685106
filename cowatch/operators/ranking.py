"""Build recommendation lists from scores: exclude seen movies, rank, take the top N, add titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.operators.audiences import collect_movie_sets
from cowatch.operators.ratings import USER_MOVIE
from cowatch.plans.batches import collapse_consecutive_rows
from cowatch.plans.broadcast import fits_broadcast
from cowatch.plans.ordering import top_per_group, with_rank
from cowatch.plans.workspace import materialize

LIST_SIZE = 5

KEPT = "kept"
SEEN = "seen"
UNKNOWN_USER = "unknown_user"


def split_known_users(
    scores: DataFrame, seen: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split scores into those of users with a history and those of users without one."""
    users = seen.select("user_id").distinct().hint("merge")
    return scores.join(users, "user_id", "left_semi"), scores.join(
        users, "user_id", "left_anti"
    )


def classify_scores(scores: DataFrame, seen: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each score, based on a table of seen user-movie pairs.

    The verdict is ``seen`` for a matching pair, ``unknown_user`` if the user has no history, and
    ``kept`` otherwise. A single join on user covers both checks. If the seen movies are too large
    to broadcast, a user's consecutive scores are packed into one row for the shuffle. Rows with a
    null user, such as malformed lines, use their partition id as the join key to avoid skew.
    """
    seen_sets = materialize(collect_movie_sets(seen)).toDF("_key", "_seen")
    is_unknown = F.isnull("user_id") | F.isnull("_seen")
    is_seen = F.array_contains("_seen", F.col("movie_id"))
    verdict = F.when(is_unknown, UNKNOWN_USER).when(is_seen, SEEN).otherwise(KEPT)
    join_key = F.coalesce("user_id", F.spark_partition_id())
    if fits_broadcast(seen_sets):
        joined = scores.withColumn("_key", join_key).join(
            F.broadcast(seen_sets), "_key", "left"
        )
    else:
        array_cols = [name for name in scores.columns if name in ("movie_id", "score")]
        packed = collapse_consecutive_rows(scores, *array_cols).withColumn(
            "_key", join_key
        )
        packed = packed.join(seen_sets.hint("shuffle_hash"), "_key", "left")
        joined = packed.select(
            *packed.drop(*array_cols).columns, F.inline(F.arrays_zip(*array_cols))
        )
    return joined.select(*scores.columns, verdict.alias("verdict"))


def exclude_seen(scores: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop scores for movies that the user has already seen."""
    return scores.join(seen, USER_MOVIE, "left_anti")


def attach_titles(df: DataFrame, titles: DataFrame, on: str = "movie_id") -> DataFrame:
    """Add the ``title`` of the movie in column ``on``; null if it has none."""
    return df.join(titles.select(F.col("movie_id").alias(on), "title"), on, "left")


def rank_candidates(scores: DataFrame, tiebreak_col: str = "movie_id") -> DataFrame:
    """Add a per-user ``rank`` by descending score, and the user's number of ``candidates``."""
    ranked = with_rank(scores, "user_id", [F.desc("score"), tiebreak_col])
    return ranked.withColumn(
        "candidates", F.count("*").over(Window.partitionBy("user_id"))
    )


def top_n(
    scores: DataFrame,
    n: int = LIST_SIZE,
    keep_all_up_to: int | None = None,
    tiebreak_col: str = "movie_id",
) -> DataFrame:
    """Return each user's top ``n`` rows by score, with their ``rank``.

    If ``keep_all_up_to`` is set, users with at most that many rows keep them all, and the result
    also includes the number of ``candidates`` before truncation.
    """
    if keep_all_up_to is None:
        return top_per_group(scores, "user_id", [F.desc("score"), tiebreak_col], n)
    ranked = rank_candidates(scores, tiebreak_col)
    return ranked.filter((F.col("rank") <= n) | (F.col("candidates") <= keep_all_up_to))


def collect_recommendation_lists(
    ranked: DataFrame, *fields: str, per_user: tuple[str, ...] = ()
) -> DataFrame:
    """Collect ``fields`` of each user's rows into the array ``movies``, sorted by rank.

    ``per_user`` names additional columns to keep, which must be constant for each user.
    """
    by_rank = F.sort_array(
        F.collect_list(F.struct("rank", F.struct(*fields).alias("movie")))
    )
    return ranked.groupBy("user_id", *per_user).agg(by_rank["movie"].alias("movies"))
