"""Graph algorithms over the catalogue, with edges between movies that have raters in common."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.operators.audiences import collect_movie_sets
from cowatch.operators.matrix import off_diagonal
from cowatch.operators.pairs import MOVIE_PAIR, symmetrize
from cowatch.operators.ratings import highest_ratings
from cowatch.plans.broadcast import join_strategy
from cowatch.plans.iteration import iterate
from cowatch.plans.partitioning import cached_by
from cowatch.plans.workspace import materialize


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Label each movie with its connected component and its ``movies`` and ``users`` counts.

    A component is identified by its lowest movie id. Connecting each user's movies to the one with
    the lowest id gives the same components as connecting all pairs, with only one edge per rating.
    """
    movie_sets = materialize(collect_movie_sets(ratings))
    anchor = F.col("movies")[0]
    edges = movie_sets.select(
        anchor.alias("anchor"), F.explode("movies").alias("movie_id")
    )
    roots = _contract_to_stars(off_diagonal(edges.toDF(*MOVIE_PAIR)))
    movies = (
        edges.groupBy("movie_id")
        .agg(F.count_if(F.col("movie_id") == F.col("anchor")).alias("anchored"))
        .join(roots, "movie_id", "left")
        .withColumn("component", F.coalesce("lowest", "movie_id"))
    )
    sizes = movies.groupBy("component").agg(
        F.count("*").alias("movies"), F.sum("anchored").alias("users")
    )
    return movies.join(sizes, "component").select(
        "movie_id", "component", "movies", "users"
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges until every component is a star graph rooted at its lowest movie id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten paths
    geometrically, whereas label propagation advances only one hop per iteration.
    """
    a = F.col("movie_a")
    b = F.col("movie_b")
    min_id = F.col("lowest")
    neighbor_window = Window.partitionBy("movie_a")
    while True:
        adjacency = materialize(
            symmetrize(edges)
            .distinct()
            .withColumns(
                {
                    "lowest": F.least(a, F.min(b).over(neighbor_window)),
                    "degree": F.count("*").over(neighbor_window),
                }
            )
        )
        leaves = adjacency.filter(min_id < a)
        if leaves.filter(F.col("degree") > 1).isEmpty():
            return leaves.select(a.alias("movie_id"), min_id)
        large_star_edges = (
            adjacency.filter(b > a).select(b, min_id).toDF(*MOVIE_PAIR).distinct()
        )
        edges = (
            large_star_edges.withColumn("lowest", F.min(b).over(neighbor_window))
            .select(F.when(b == min_id, a).otherwise(b), min_id)
            .toDF(*MOVIE_PAIR)
        )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over directed edges from ``movie_a`` to ``movie_b``, weighted by ``n``.

    Every destination movie must have outgoing edges; dangling nodes are not supported.
    """
    out_weight = F.sum("n").over(Window.partitionBy("movie_a"))
    normalized_edges = materialize(
        edges.select(*MOVIE_PAIR, (F.col("n") / out_weight).alias("share"))
    )
    nodes = normalized_edges.select(F.col("movie_a").alias("movie_id")).distinct()
    uniform_rank = 1 / max(nodes.count(), 1)
    # Zero-weight self-loops keep movies with no incoming edges in the result.
    transitions = normalized_edges.union(
        nodes.select("movie_id", "movie_id", F.lit(0.0))
    )
    incoming_rank = F.sum(F.col("page_rank") * F.col("share"))
    updated_rank = (1 - damping) * uniform_rank + damping * incoming_rank

    with cached_by(
        transitions.toDF("source", "movie_id", "share"), "movie_id"
    ) as transitions:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            return (
                transitions.join(
                    ranks.withColumnRenamed("movie_id", "source"), "source"
                )
                .groupBy("movie_id")
                .agg(
                    updated_rank.alias("page_rank"),
                    (F.count("*") - 1).alias("in_links"),
                )
            )

        initial_ranks = nodes.withColumns(
            {"page_rank": F.lit(uniform_rank), "in_links": F.lit(0)}
        )
        return iterate(initial_ranks, update_ranks, iterations)


def detect_communities(matrix: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect movie communities using weighted label propagation (Raghavan et al., 2007).

    Each movie votes for its own label with the weight of its heaviest edge, which prevents labels
    from oscillating between two movies. Ties go to the lowest label.
    """
    a = F.col("movie_a")
    b = F.col("movie_b")
    n = F.col("n")
    max_weight = F.max(F.when(a != b, n)).over(Window.partitionBy(a))
    edges = matrix.select(
        a.alias("movie_id"),
        b.alias("voter"),
        F.when(a == b, max_weight).otherwise(n).alias("votes"),
    ).filter(F.isnotnull("votes"))
    top_label = F.min_by("community", F.struct(-F.col("votes"), "community")).alias(
        "community"
    )

    with cached_by(edges, "movie_id") as edges:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            return (
                edges.join(labels.withColumnRenamed("movie_id", "voter"), "voter")
                .groupBy("movie_id", "community")
                .agg(F.sum("votes").alias("votes"))
                .groupBy("movie_id")
                .agg(top_label)
            )

        initial_labels = edges.select(
            "movie_id", F.col("movie_id").alias("community")
        ).distinct()
        labels = iterate(initial_labels, propagate_labels, iterations)
    sizes = labels.groupBy("community").agg(F.count("*").alias("movies"))
    return labels.join(sizes, "community").select("movie_id", "community", "movies")


def filter_to_k_core(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return the largest subset in which every user and every movie has at least ``k`` ratings.

    The ratings are partitioned once and never rewritten. Each iteration updates only the set of
    remaining movies and derives the remaining users from it.
    """
    with cached_by(highest_ratings(ratings), "user_id") as deduped_ratings:

        def get_eligible_movies(df: DataFrame) -> DataFrame:
            counts = df.groupBy("movie_id").count()
            return materialize(counts.filter(F.col("count") >= k).select("movie_id"))

        movies = get_eligible_movies(deduped_ratings)
        strategy, movie_count = join_strategy(movies), movies.count()
        while True:
            core = (
                deduped_ratings.join(movies.hint(strategy), "movie_id", "left_semi")
                .withColumn("movies", F.count("*").over(Window.partitionBy("user_id")))
                .filter(F.col("movies") >= k)
            )
            movies = get_eligible_movies(core)
            movie_count, previous_count = movies.count(), movie_count
            if movie_count == previous_count:
                return materialize(core.select(*deduped_ratings.columns))
