"""User segmentation with k-means on L2-normalized binary vectors of watched movies."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.operators.audiences import audience_sizes, collect_movie_sets
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.partitioning import repartition_for_fanout
from cowatch.plans.workspace import materialize

ITERATIONS = 20
SEED = 7


def assign_segments(
    ratings: DataFrame, num_segments: int = 20, min_movies: int = 3
) -> DataFrame:
    """Assign a zero-based ``segment`` to each user with at least ``min_movies`` distinct movies."""
    movie_sets = collect_movie_sets(ratings).filter(F.size("movies") >= min_movies)
    users = materialize(
        repartition_for_fanout(movie_sets, "user_id").sortWithinPartitions("user_id")
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    num_movies = audience_sizes(users).count()
    stages = [
        CountVectorizer(inputCol="words", outputCol="seen", vocabSize=num_movies),
        Normalizer(inputCol="seen", outputCol="features"),
        # The block solver fails if there are fewer distinct points than segments.
        KMeans(
            k=num_segments,
            solver="row",
            maxIter=ITERATIONS,
            seed=SEED,
            predictionCol="segment",
        ),
    ]
    user_tokens = users.withColumn("words", F.col("movies").cast("array<string>"))
    assignments = Pipeline(stages=stages).fit(user_tokens).transform(user_tokens)
    return materialize(assignments.select("user_id", "movies", "segment"))


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each segment's sparse centroid, with one row per movie of non-zero ``weight``."""
    return (
        _explode_coordinates(assignments)
        .groupBy("segment", "movie_id")
        .agg(F.sum("coordinate").alias("sum"))
        .join(assignments.groupBy("segment").count(), "segment")
        .select("segment", "movie_id", (F.col("sum") / F.col("count")).alias("weight"))
    )


def distances_to_centroids(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each user's squared ``distance`` to their centroid using a sparse dot product."""
    weight = F.col("weight")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(weight * weight).alias("square")
    )
    distance = 1 - 2 * F.sum(F.col("coordinate") * weight) + F.max("square")
    return (
        _explode_coordinates(assignments)
        .join(
            broadcast_if_small(centroids.join(squared_norms, "segment")),
            ["segment", "movie_id"],
        )
        .groupBy("user_id", "segment")
        .agg(
            F.count("*").alias("movies"),
            F.greatest(distance, F.lit(0.0)).alias("distance"),
        )
        .select("user_id", "movies", "segment", "distance")
    )


def _explode_coordinates(assignments: DataFrame) -> DataFrame:
    coordinate = (1 / F.sqrt(F.size("movies"))).alias("coordinate")
    return assignments.select(
        "user_id", "segment", F.explode("movies").alias("movie_id"), coordinate
    )
