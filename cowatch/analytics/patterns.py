"""Pattern mining: frequent itemsets, association rules and sequential patterns."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.fields import LIKE_STARS
from cowatch.operators.audiences import collect_movie_sets
from cowatch.operators.pairs import MOVIE_PAIR, basket
from cowatch.operators.ratings import USER_MOVIE
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.ordering import top_per_group
from cowatch.plans.partitioning import repartition_for_fanout
from cowatch.plans.tiles import cross_join_arrays
from cowatch.plans.workspace import materialize, write_through
from cowatch.sources.folders import temporary_folder


def mine_frequent_itemsets(
    ratings: DataFrame, min_users: int = 10, support_divisor: int = 200
) -> DataFrame:
    """Find all itemsets of two or more movies that meet the minimum support."""
    movie_sets = materialize(
        repartition_for_fanout(collect_movie_sets(ratings), "user_id")
    )
    min_support = max(min_users, math.ceil(movie_sets.count() / support_divisor))
    itemsets = _mine_itemsets(movie_sets, min_support).select(
        "movies", F.size("movies").alias("set_size"), "users"
    )
    return itemsets.filter(F.col("set_size") > 1)


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = 5,
    support_divisor: int = 500,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules from one or two liked movies to another liked movie."""
    likes = ratings.filter(F.col("rating") >= LIKE_STARS)
    movie_sets = materialize(
        repartition_for_fanout(collect_movie_sets(likes), "user_id")
    )
    user_count = movie_sets.count()
    itemsets = _mine_itemsets(
        movie_sets, max(min_users, math.ceil(user_count / support_divisor)), max_size=3
    )
    singletons = itemsets.filter(F.size("movies") == 1).select(
        F.col("movies")[0], "users"
    )
    confidence = F.col("users") / F.col("antecedent_users")
    return (
        itemsets.withColumn("consequent", F.explode("movies"))
        .withColumn("antecedent", F.array_except("movies", F.array("consequent")))
        .join(itemsets.toDF("antecedent", "antecedent_users"), "antecedent")
        .join(singletons.toDF("consequent", "consequent_users"), "consequent")
        .filter(confidence >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            "users",
            confidence.alias("confidence"),
            (confidence / (F.col("consequent_users") / user_count)).alias("lift"),
        )
    )


def _mine_itemsets(
    movie_sets: DataFrame, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Find itemsets of ``movies``, sorted ascending, shared by at least ``min_support`` ``users``.

    Itemsets grow by one movie per pass. Each history is projected onto its frequent prefixes, each
    paired with the suffix of movies that could extend it, and identical projections are merged.
    Unlike FP-growth, this needs no data structure that has to fit in a task's memory.
    """
    # A literal empty prefix would be constant-folded, leaving the first join without a join key.
    projections = movie_sets.select(
        F.slice("movies", 1, 0).alias("prefix"),
        F.col("movies").alias("rest"),
        F.lit(1).alias("users"),
    )
    levels = []
    with temporary_folder(movie_sets.sparkSession) as temp_dir:
        while True:
            extensions = broadcast_if_small(
                _find_frequent_extensions(projections, min_support)
            )
            levels.append(extensions.select("prefix", F.inline("frequent")))
            if (
                len(levels) == max_size
                or extensions.filter(F.size("frequent") > 1).isEmpty()
            ):
                break
            projections = write_through(
                _extend_prefixes(projections, extensions), f"{temp_dir}/{len(levels)}"
            )
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.select(
        F.array_append("prefix", F.col("movie")).alias("movies"), "users"
    )


def _find_frequent_extensions(projections: DataFrame, min_support: int) -> DataFrame:
    return (
        projections.withColumn("movie", F.explode("rest"))
        .groupBy("prefix", "movie")
        .agg(F.sum("users").alias("users"))
        .filter(F.col("users") >= min_support)
        .groupBy("prefix")
        .agg(F.collect_list(F.struct("movie", "users")).alias("frequent"))
    )


def _extend_prefixes(projections: DataFrame, extensions: DataFrame) -> DataFrame:
    return (
        projections.join(extensions, "prefix")
        .select(
            "prefix", "users", F.array_intersect("rest", "frequent.movie").alias("rest")
        )
        .select("*", F.posexplode("rest").alias("i", "movie"))
        .filter(F.col("i") + 1 < F.size("rest"))
        .groupBy(
            F.array_append("prefix", F.col("movie")).alias("prefix"),
            F.slice("rest", F.col("i") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("users").alias("users"))
    )


def find_next_rated_movies(ratings: DataFrame, top_n: int = 5) -> DataFrame:
    """For each movie, find the movies that the most users rated on their next active day."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    daily_baskets = (
        ratings.filter(F.isnotnull("rated_on"))
        .groupBy(*USER_MOVIE)
        .agg(F.collect_set("rated_on").alias("days"))
        .select(
            *USER_MOVIE,
            F.explode("days").alias("day"),
            (F.size("days") > 1).alias("again"),
        )
        .groupBy("user_id", "day")
        .agg(basket("again"))
        .withColumn("following", F.lead("basket").over(user_window))
    )
    # A user can repeat a transition only if they rated both movies on multiple days. Only those
    # transitions keep user_id for deduplication; the rest are pre-aggregated before the shuffle.
    dedup_user_id = F.when(F.col("again_a") & F.col("again_b"), F.col("user_id")).alias(
        "repeater"
    )
    transitions = (
        cross_join_arrays(daily_baskets, "basket", "following")
        .filter(F.col("movie_a") != F.col("movie_b"))
        .groupBy(*MOVIE_PAIR, dedup_user_id)
        .count()
        .groupBy(*MOVIE_PAIR)
        .agg(
            F.sum(F.when(F.isnull("repeater"), F.col("count")).otherwise(1)).alias(
                "users"
            )
        )
    )
    return top_per_group(
        transitions, "movie_a", [F.desc("users"), "movie_b"], top_n
    ).select(
        F.col("movie_a").alias("movie_id"),
        "rank",
        F.col("movie_b").alias("next_id"),
        "users",
    )
