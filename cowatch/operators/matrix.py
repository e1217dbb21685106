"""The co-occurrence matrix: ``movie_a``, ``movie_b`` and their co-occurrence count ``n``.

``n`` is the product of a user's rating counts for the two movies, summed over users with at least
two ratings. The matrix stores both triangles and the diagonal. Rating values are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.arrays import value_counts
from cowatch.operators.histories import multi_movie_histories
from cowatch.operators.pairs import MOVIE_PAIR, basket, symmetrize, aggregate_pairs
from cowatch.operators.ratings import USER_MOVIE
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.ordering import top_per_group
from cowatch.plans.tiles import cross_join_arrays


def build_cooccurrence(rating_counts: DataFrame) -> DataFrame:
    """Build the co-occurrence matrix from rating counts."""
    # Repartition first: map-side aggregation would barely reduce the rows and needs another sort.
    baskets = (
        rating_counts.repartition("user_id")
        .groupBy("user_id")
        .agg(basket("copies"), F.sum("copies").alias("length"))
        .filter(F.col("length") > 1)
        .drop("length")
    )
    n = F.sum(F.col("copies_a") * F.col("copies_b")).alias("n")
    return symmetrize(aggregate_pairs(baskets, n, diagonal=True))


def build_cooccurrence_from_histories(histories: DataFrame) -> DataFrame:
    """Build the matrix from histories, counting each separately even if they share a user.

    Duplicate movies in a history are reduced to a count before any shuffle or pairing, and
    identical histories are grouped, so neither kind of duplicate generates extra pairs.
    """
    counts = value_counts("history.movie_id").cast(
        "array<struct<movie:bigint,copies:bigint>>"
    )
    baskets = (
        multi_movie_histories(histories)
        .groupBy(counts.alias("basket"))
        .agg(F.count("*").alias("histories"))
        .withColumn("fingerprint", F.xxhash64("basket"))
    )
    n = F.sum(F.col("histories") * F.col("copies_a") * F.col("copies_b")).alias("n")
    return symmetrize(aggregate_pairs(baskets, n, diagonal=True))


def compute_cooccurrence_delta(
    existing_counts: DataFrame, new_counts: DataFrame
) -> DataFrame:
    """Compute the per-cell increment from adding new rating counts to the existing ones.

    Only pairs with a changed movie are generated, so one new rating is linear rather than
    quadratic in its user's history length. A user's first rating only starts to count when the
    second arrives, so it is treated as changed at that point.
    """
    user_window = Window.partitionBy("user_id")
    effective_counts = {
        name: F.when(F.sum(name).over(user_window) > 1, F.col(name)).otherwise(0)
        for name in ("before", "after")
    }
    baskets = (
        existing_counts.withColumn("before", F.col("copies"))
        .unionByName(new_counts.withColumn("before", F.lit(0)))
        .repartition("user_id")
        .groupBy(*USER_MOVIE)
        .agg(F.sum("before").alias("before"), F.sum("copies").alias("after"))
        .withColumns(effective_counts)
        .groupBy("user_id")
        .agg(basket("before", "after"))
        .withColumn(
            "changed", F.filter("basket", lambda movie: movie.after != movie.before)
        )
    )
    # A pair of changed movies appears in both orders; keep one to avoid double counting.
    keep_pair = (F.col("after_b") == F.col("before_b")) | (
        F.col("movie_a") <= F.col("movie_b")
    )
    delta = F.col("after_a") * F.col("after_b") - F.col("before_a") * F.col("before_b")
    return symmetrize(
        cross_join_arrays(baskets, "changed", "basket")
        .filter(keep_pair)
        .groupBy(
            F.least(*MOVIE_PAIR).alias("movie_a"),
            F.greatest(*MOVIE_PAIR).alias("movie_b"),
        )
        .agg(F.sum(delta).alias("n"))
    )


def decayed_cooccurrence(ratings: DataFrame, half_life_days: float = 365) -> DataFrame:
    """Build the matrix from dated ratings, with an exponentially time-decayed ``weight``.

    Age is relative to the latest date in the data, so the result doesn't depend on the run date.
    """
    dated_ratings = ratings.filter(F.isnotnull("rated_on"))
    age_days = F.datediff(dated_ratings.select(F.max("rated_on")).scalar(), "rated_on")
    baskets = (
        dated_ratings.withColumn("weight", F.pow(0.5, age_days / half_life_days))
        .groupBy(*USER_MOVIE)
        .agg(F.count("*").alias("copies"), F.sum("weight").alias("weight"))
        .groupBy("user_id")
        .agg(basket("copies", "weight"), F.sum("copies").alias("length"))
        .filter(F.col("length") > 1)
        .drop("length")
    )
    n = F.sum(F.col("copies_a") * F.col("copies_b")).alias("n")
    weight = F.sum(F.col("weight_a") * F.col("weight_b")).alias("weight")
    return symmetrize(aggregate_pairs(baskets, n, weight, diagonal=True))


def movie_totals(matrix: DataFrame) -> DataFrame:
    """Sum each movie's row of the matrix, including the diagonal, as ``total``."""
    return matrix.groupBy(F.col("movie_a").alias("movie_id")).agg(
        F.sum("n").alias("total")
    )


def movie_totals_from_counts(rating_counts: DataFrame) -> DataFrame:
    """Compute each movie's ``total`` and ``diagonal`` without building the matrix.

    A rating is paired once with every rating by the same user, so it adds that user's history
    length to its movie's total. This makes the computation linear.
    """
    return (
        rating_counts.withColumns(
            {
                "length": F.sum("copies").over(Window.partitionBy("user_id")),
                "of_movie": F.sum("copies").over(Window.partitionBy(*USER_MOVIE)),
            }
        )
        .filter(F.col("length") > 1)
        .groupBy("movie_id")
        .agg(
            F.sum(F.col("copies") * F.col("length")).alias("total"),
            F.sum(F.col("copies") * F.col("of_movie")).alias("diagonal"),
        )
    )


def attach_totals(matrix: DataFrame, symmetric: bool = True) -> DataFrame:
    """Add the ``total`` of each cell's candidate, ``movie_b``.

    In a symmetric matrix this equals the column sum, so no join is needed. An external matrix
    may have been edited, so its row sums are joined in instead.
    """
    if symmetric:
        return matrix.withColumn(
            "total", F.sum("n").over(Window.partitionBy("movie_b"))
        )
    totals = broadcast_if_small(movie_totals(matrix).toDF("movie_b", "total"))
    return matrix.join(totals, "movie_b").select(*MOVIE_PAIR, "n", "total")


def normalize(matrix: DataFrame) -> DataFrame:
    """Add ``total`` and ``weight``, normalized so that each candidate's weights sum to 1."""
    return attach_totals(matrix).withColumn("weight", F.col("n") / F.col("total"))


def off_diagonal(matrix: DataFrame) -> DataFrame:
    """Drop the cells that pair a movie with itself."""
    return matrix.filter(F.col("movie_a") != F.col("movie_b"))


def movie_neighbors(matrix: DataFrame) -> DataFrame:
    """Collect each movie's full adjacency list as ``neighbors``, including the movie itself."""
    neighbors = F.sort_array(
        F.collect_list(F.struct(F.col("movie_b").alias("movie_id"), "n"))
    )
    return (
        matrix.groupBy(F.col("movie_a").alias("movie_id"))
        .agg(neighbors.alias("neighbors"))
        .select("movie_id", F.size("neighbors").alias("degree"), "neighbors")
    )


def top_links_per_movie(matrix: DataFrame, limit: int = 10) -> DataFrame:
    """Return each movie's top neighbors by co-occurrence count, excluding itself, with ``rank``."""
    return top_per_group(
        off_diagonal(matrix), "movie_a", [F.desc("n"), "movie_b"], limit
    )


def top_weights_per_movie(cells: DataFrame, limit: int) -> DataFrame:
    """Keep each movie's largest off-diagonal weights, ranked as ``place``. Requires ``total``.

    The diagonal is also kept, at place 0, because scoring uses it to identify seen movies.
    """
    order = [
        F.col("movie_a") != F.col("movie_b"),
        F.desc(F.col("n") / F.col("total")),
        "movie_b",
    ]
    top_cells = top_per_group(cells, "movie_a", order, limit + 1)
    return top_cells.select(*cells.columns, (F.col("rank") - 1).alias("place"))
