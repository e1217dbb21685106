"""User similarity search that avoids comparing every pair of users who share a movie."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.analytics.line_ups import refine_matches
from cowatch.functions.fields import LIKE_STARS
from cowatch.functions.measures import jaccard
from cowatch.operators.audiences import collect_movie_sets
from cowatch.operators.ranking import LIST_SIZE, top_n
from cowatch.operators.recommend import LIST_COLUMNS
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.ordering import TIE_TOLERANCE, top_per_group
from cowatch.plans.partitioning import repartition_for_fanout, tasks_for
from cowatch.plans.tiles import expand_group_pairs
from cowatch.plans.workspace import materialize, write_through

HASHES_PER_ORDERING = 4
ORDERINGS_PER_ROUND = 8
INITIAL_WINDOW_SIZE = 4
USERS_PER_RANGE = 1 << 14
PROBE_USERS = 200
USERS_PER_TASK = 40_000
PROBED_USERS_PER_TASK = 5_000


def find_lookalike_accounts(
    ratings: DataFrame, min_movies: int = 20, threshold: float = 0.9
) -> DataFrame:
    """Find all pairs of long histories with a Jaccard similarity of at least ``threshold``.

    Identical histories are deduplicated, with the lowest user id as their representative. Only
    histories that share a signature are compared, which produces no false negatives.
    """
    movie_sets = materialize(
        collect_movie_sets(ratings).filter(F.size("movies") >= min_movies)
    )
    unique_sets = materialize(
        movie_sets.groupBy("movies").agg(F.min("user_id").alias("user_id"))
    )
    signatures = materialize(_generate_signatures(unique_sets, threshold))
    shared_signatures = materialize(
        signatures.groupBy("group").count().filter(F.col("count") > 1)
    )
    candidates = expand_group_pairs(
        shared_signatures.select("group", "group").toDF("group_a", "group_b"),
        signatures.join(shared_signatures, "group", "left_semi"),
    )
    pairs_to_score = candidates.distinct().union(
        unique_sets.select("user_id", "user_id")
    )
    scored_pairs = _with_jaccard(pairs_to_score.toDF("user_a", "user_b"), unique_sets)
    group_pairs = scored_pairs.filter(F.col("jaccard") >= threshold).withColumnsRenamed(
        {"user_a": "group_a", "user_b": "group_b"}
    )
    members = movie_sets.toDF("member", "movies").join(
        unique_sets.toDF("movies", "group"), "movies"
    )
    pairs = expand_group_pairs(group_pairs, members.select("group", "member"))
    return pairs.toDF("user_a", "user_b", "common", "jaccard")


def _generate_signatures(movie_sets: DataFrame, threshold: float) -> DataFrame:
    """Generate signatures such that any two sets meeting ``threshold`` share at least one.

    If two sets differ in at most ``d`` movies and the catalogue is hashed into ``d + 1`` parts,
    they agree on a whole part (Arasu et al., 2006). ``d`` is derived from the smaller set's size
    class, so each set gets signatures for its own class and the one below.
    """
    class_ratio = 1.01 / threshold
    size_class = F.floor(F.log(class_ratio, F.size("movies")))

    def count_parts(class_index: Column) -> Column:
        return (
            F.floor(F.pow(class_ratio, class_index + 1) * (1 - threshold) / threshold)
            + 1
        )

    part_counts = F.array_distinct(
        F.array(count_parts(size_class - 1), count_parts(size_class))
    )
    in_part = F.filter(
        "movies", lambda movie: F.pmod(F.xxhash64(movie), "parts") == F.col("part")
    )
    return (
        repartition_for_fanout(movie_sets, "user_id")
        .withColumn("parts", F.explode(part_counts))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64("parts", "part", in_part), "user_id")
        .toDF("group", "member")
    )


def find_nearest_users(
    movie_sets: DataFrame,
    per_user: int = 5,
    quality: float = 0.95,
    users_per_stretch: int = USERS_PER_RANGE,
) -> DataFrame:
    """Find each user's approximate nearest neighbors, with their exact ``jaccard`` similarity.

    Users are sorted by MinHash signature in independent orderings and compared within a sliding
    window (based on Bawa et al., 2005). Similar histories share long signature prefixes and sort
    close together. Unlike hash bucketing, the cost per user is independent of movie popularity.

    Exact neighbors of a small sample of probe users serve as ground truth. Each round uses new
    orderings and doubles the window size, until the total similarity of the probes' neighbors
    reaches ``quality`` times the exact total.
    """
    movie_sets = movie_sets.select("user_id", "movies")
    probes = materialize(
        movie_sets.orderBy(F.xxhash64("user_id"), "user_id").limit(PROBE_USERS)
    )
    target_total = quality * _total_similarity(
        _find_exact_neighbors(probes, movie_sets, per_user)
    )
    num_tasks = tasks_for(movie_sets.sparkSession, movie_sets.count(), USERS_PER_TASK)
    previous = movie_sets.limit(0).selectExpr(
        "user_id", "user_id AS neighbor_id", "0D AS jaccard"
    )
    users = movie_sets.withColumn("floor", F.lit(0.0))
    for iteration in count():
        orderings = range(
            iteration * ORDERINGS_PER_ROUND, (iteration + 1) * ORDERINGS_PER_ROUND
        )
        signatures, sort_cols = _build_minhash_orderings(users, orderings)
        window_size = INITIAL_WINDOW_SIZE * 2**iteration
        matches = refine_matches(
            previous,
            signatures,
            sort_cols,
            num_tasks,
            window_size,
            per_user,
            users_per_stretch,
        )
        neighbors = _top_k_neighbors(
            matches.repartition(num_tasks, "user_id").distinct(), per_user
        )
        probe_matches = matches.join(
            F.broadcast(probes.select("user_id")), "user_id", "left_semi"
        )
        probe_total = _total_similarity(
            _top_k_neighbors(probe_matches.distinct(), per_user)
        )
        if probe_total >= target_total * (1 - TIE_TOLERANCE):
            return neighbors
        previous = write_through(neighbors)
        cutoffs = previous.filter(F.col("rank") == per_user).selectExpr(
            "user_id", "jaccard AS floor"
        )
        by_user = movie_sets.repartition(num_tasks, "user_id")
        users = by_user.join(cutoffs.hint("shuffle_hash"), "user_id", "left").fillna(
            {"floor": 0}
        )


def _build_minhash_orderings(
    users: DataFrame, orderings: range
) -> tuple[DataFrame, list[str]]:
    """Return one MinHash signature row per user and ordering, along with the sort columns."""

    def min_hash(i: int) -> Column:
        return F.array_min(
            F.transform("movies", lambda id_: F.xxhash64(id_, "ordering", F.lit(i)))
        )

    hashes = {f"hash_{i}": min_hash(i) for i in range(HASHES_PER_ORDERING)}
    signatures = (
        users.filter(F.size("movies") > 0)
        .withColumn("ordering", F.explode(F.lit(list(orderings))))
        .withColumns(hashes)
        .withColumn("user_id", F.col("user_id").cast("bigint"))
        .withColumn("movies", F.col("movies").cast("array<bigint>"))
    )
    return signatures, ["ordering", *hashes, "user_id"]


def _find_exact_neighbors(
    probes: DataFrame, movie_sets: DataFrame, per_user: int
) -> DataFrame:
    """Find exact neighbors for a bounded sample, counting overlaps in each neighbor's partition."""

    def explode_movies(users: DataFrame, user_col: str, size_col: str) -> DataFrame:
        exploded = users.select("user_id", F.size("movies"), F.explode("movies"))
        return exploded.toDF(user_col, size_col, "movie")

    similarity = jaccard(F.count("*"), F.max("size"), F.max("neighbor_size")).alias(
        "jaccard"
    )
    num_tasks = tasks_for(
        movie_sets.sparkSession, movie_sets.count(), PROBED_USERS_PER_TASK
    )
    overlaps = (
        explode_movies(
            movie_sets.repartition(num_tasks, "user_id"), "neighbor_id", "neighbor_size"
        )
        .join(broadcast_if_small(explode_movies(probes, "user_id", "size")), "movie")
        .filter(F.col("user_id") != F.col("neighbor_id"))
        .groupBy("user_id", "neighbor_id")
        .agg(similarity)
    )
    return _top_k_neighbors(overlaps, per_user)


def _top_k_neighbors(neighbors: DataFrame, per_user: int) -> DataFrame:
    nearest = top_per_group(
        neighbors, "user_id", [F.desc("jaccard"), "neighbor_id"], per_user
    )
    return nearest.select("user_id", "rank", "neighbor_id", "jaccard")


def _total_similarity(neighbors: DataFrame) -> float:
    return neighbors.agg(F.sum("jaccard")).first()[0] or 0.0


def recommend_user_based(
    ratings: DataFrame,
    num_neighbors: int = 20,
    quality: float = 0.8,
    n: int = LIST_SIZE,
) -> DataFrame:
    """Recommend unseen movies liked by a user's nearest neighbors, weighted by similarity.

    Users with identical movie sets cannot contribute unseen movies to each other, so they are
    grouped for the neighbor search and get the same recommendations. A group's vote for a movie
    is the fraction of its members who liked it.
    """
    liked = F.when(F.col("rating") >= LIKE_STARS, F.col("movie_id"))
    users = materialize(
        ratings.groupBy("user_id").agg(
            F.sort_array(F.collect_set("movie_id")).alias("movies"),
            F.collect_set(liked).alias("liked"),
        )
    )
    groups = materialize(
        users.groupBy("movies").agg(
            F.min("user_id").alias("group"), F.count("*").alias("size")
        )
    )
    members = materialize(users.join(groups.hint("merge"), "movies").drop("movies"))
    num_tasks = tasks_for(groups.sparkSession, groups.count(), USERS_PER_TASK)
    votes = (
        members.repartition(num_tasks, "group")
        .select("group", "size", F.explode("liked").alias("movie_id"))
        .groupBy(F.col("group").alias("neighbor_id"), "movie_id")
        .agg((F.count("*") / F.max("size")).alias("vote"))
        .groupBy("neighbor_id")
        .agg(F.collect_list(F.struct("movie_id", "vote")).alias("votes"))
        .select("neighbor_id", "votes.movie_id", "votes.vote")
    )
    movie_sets = groups.select(F.col("group").alias("user_id"), "movies")
    # Shuffle votes as arrays per neighbor and explode them only in the task that aggregates them.
    scores = (
        find_nearest_users(movie_sets, num_neighbors, quality)
        .repartition(num_tasks, "neighbor_id")
        .join(votes.hint("shuffle_hash"), "neighbor_id")
        .repartition(num_tasks, "user_id")
        .join(movie_sets.hint("shuffle_hash"), "user_id")
        .select(
            "user_id", "movies", "jaccard", F.inline(F.arrays_zip("movie_id", "vote"))
        )
        .filter(~F.array_contains("movies", F.col("movie_id")))
        .groupBy("user_id", "movie_id")
        .agg(F.round(F.sum(F.col("jaccard") * F.col("vote")), 9).alias("score"))
    )
    recommendations = materialize(
        top_n(scores, n).withColumnRenamed("user_id", "group")
    )
    return members.join(recommendations.hint("merge"), "group").select(*LIST_COLUMNS)


def _with_jaccard(pairs: DataFrame, movie_sets: DataFrame) -> DataFrame:
    """Add ``common`` and ``jaccard`` to pairs of ``user_a`` and ``user_b``."""
    movie_sets = movie_sets.select("user_id", "movies").hint("shuffle_hash")
    similarity = jaccard(F.col("common"), F.size("movies_a"), F.size("movies_b"))
    return (
        pairs.join(movie_sets.toDF("user_a", "movies_a"), "user_a")
        .join(movie_sets.toDF("user_b", "movies_b"), "user_b")
        .withColumn(
            "common", F.size(F.array_intersect("movies_a", "movies_b")).cast("long")
        )
        .select("user_a", "user_b", "common", similarity.alias("jaccard"))
    )
