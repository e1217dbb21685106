"""Data quality checks and profiling of the model's input data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.fields import MAX_STARS, MIN_STARS, is_stars
from cowatch.functions.measures import length_band
from cowatch.operators.matrix import build_cooccurrence
from cowatch.operators.ranking import attach_titles
from cowatch.operators.ratings import USER_MOVIE, is_valid_rating, count_ratings
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.workspace import materialize


def monthly_quality(ratings: DataFrame) -> DataFrame:
    """Count invalid and duplicate raw ratings by month; undated rows fall under a null month."""
    copies = F.col("copies")

    def count_rows_where(condition):
        return F.sum(F.when(condition, copies).otherwise(0))

    pair_rows = count_rows_where(is_valid_rating()).over(
        Window.partitionBy(*USER_MOVIE)
    )
    return (
        ratings.groupBy(*USER_MOVIE, "rating", "rated_on")
        .agg(F.count("*").alias("copies"))
        .withColumn("pair_rows", pair_rows)
        .groupBy(F.trunc("rated_on", "month").alias("month"))
        .agg(
            F.sum(copies).alias("n_rows"),
            count_rows_where(F.isnull("user_id")).alias("null_users"),
            count_rows_where(F.isnull("movie_id")).alias("null_movies"),
            count_rows_where(F.isnull("rating")).alias("null_ratings"),
            count_rows_where(~is_stars(F.col("rating"))).alias("out_of_range"),
            count_rows_where(is_valid_rating()).alias("usable"),
            F.sum(copies - 1).alias("exact_copies"),
            count_rows_where(is_valid_rating() & (F.col("pair_rows") > 1)).alias(
                "in_repeated_pairs"
            ),
        )
    )


def get_catalog_status(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the title and recommendation eligibility of each movie that has a rating or a title.

    Only ``linked`` movies can be recommended. The other statuses are ``unrated``,
    ``outside_matrix`` (every rater has only one rating) and ``isolated`` (no rater has rated
    another movie).
    """
    user_histories = ratings.groupBy("user_id").agg(
        F.collect_set("movie_id").alias("movies"), F.count("*").alias("length")
    )
    movie_stats = (
        user_histories.withColumn("width", F.size("movies"))
        .withColumn("movie_id", F.explode("movies"))
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("raters"),
            F.max("length").alias("length"),
            F.max("width").alias("width"),
        )
    )
    duplicate_title_counts = titles.groupBy("title").agg(
        (F.count("*") - 1).alias("namesakes")
    )
    status = (
        F.when(F.isnull("raters"), "unrated")
        .when(F.col("length") == 1, "outside_matrix")
        .when(F.col("width") == 1, "isolated")
        .otherwise("linked")
    )
    return movie_stats.join(
        titles.join(duplicate_title_counts, "title"), "movie_id", "full"
    ).select(
        "movie_id",
        "title",
        F.zeroifnull("namesakes").alias("namesakes"),
        F.zeroifnull("raters").alias("raters"),
        status.alias("status"),
    )


def workload_by_history_length(ratings: DataFrame) -> DataFrame:
    """Count the matrix ``pairs`` and scoring ``terms`` generated by each history-length band."""
    rating_counts = materialize(count_ratings(ratings))
    degrees = (
        build_cooccurrence(rating_counts)
        .groupBy(F.col("movie_a").alias("movie_id"))
        .count()
    )
    length, copies = F.col("length"), F.col("copies")
    return (
        rating_counts.join(broadcast_if_small(degrees), "movie_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum(copies).alias("length"),
            F.sum(copies * F.zeroifnull("count")).alias("terms"),
        )
        .groupBy(length_band(length).alias("band"))
        .agg(
            F.count("*").alias("users"),
            F.sum(length).alias("n_ratings"),
            F.sum(F.when(length > 1, length * length).otherwise(0)).alias("pairs"),
            F.sum("terms").alias("terms"),
        )
    )


def summarize_movies(
    ratings: DataFrame, titles: DataFrame, damping: float = 25
) -> DataFrame:
    """Compute rating statistics for each movie.

    ``damped_mean`` is a Bayesian average: it adds ``damping`` pseudo-ratings at the global mean,
    so a movie with only a few high ratings can't top the ranking.
    """
    star_values = range(int(MIN_STARS), int(MAX_STARS) + 1)
    global_mean = ratings.select(F.avg("rating")).scalar()
    summaries = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("raters"),
        F.array(
            *(F.count_if(F.floor("rating") == stars) for stars in star_values)
        ).alias("stars"),
        F.sum("rating").alias("sum"),
        F.min("rated_on").alias("first_on"),
        F.max("rated_on").alias("last_on"),
    )
    total, count = F.col("sum"), F.col("n_ratings")
    return attach_titles(summaries, titles).select(
        "movie_id",
        "title",
        "n_ratings",
        "raters",
        "stars",
        (total / count).alias("mean_rating"),
        ((total + damping * global_mean) / (count + damping)).alias("damped_mean"),
        "first_on",
        "last_on",
    )
