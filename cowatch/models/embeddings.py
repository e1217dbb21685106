"""Movie embeddings from co-occurrence and from a truncated SVD of the rating matrix."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.vectors import random_vector, l2_normalize, weighted_sum
from cowatch.models.linear_algebra import compress, multiply_by_matrix
from cowatch.operators.audiences import audience_sizes, collect_movie_sets
from cowatch.operators.ratings import highest_ratings
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.iteration import iterate
from cowatch.plans.partitioning import cached_by
from cowatch.plans.workspace import materialize, write_through
from cowatch.sources.folders import temporary_folder

OVERSAMPLING = 14
RETAINED_BLOCKS = 3
MAX_ITERATIONS = 200
# Values below this fraction of the largest value are treated as rounding error.
EPSILON = 1e-13


def fit_cooccurrence_embeddings(
    ratings: DataFrame, size: int = 16, min_raters: int = 5, iterations: int = 3
) -> DataFrame:
    """Learn a unit ``vector`` per movie so that co-watched movies have similar embeddings.

    Vectors are initialized randomly, then repeatedly replaced by the normalized centroid of the
    movies their raters have seen (Rychalska et al., 2021). Every user has equal weight,
    regardless of history length.
    """
    movie_sets = materialize(collect_movie_sets(ratings))
    weight = (1 / F.sqrt(F.size("movies"))).alias("value")
    interactions = movie_sets.select(
        "user_id", F.explode("movies").alias("movie_id"), weight
    )
    rater_counts = materialize(audience_sizes(movie_sets))
    with cached_by(interactions, "user_id") as entries:

        def propagate_embeddings(embeddings: DataFrame) -> DataFrame:
            products = _multiply_by_gram_matrix(entries, embeddings, size)
            return products.select(
                "movie_id", l2_normalize(F.col("product")).alias("vector")
            )

        initial_vectors = rater_counts.select(
            "movie_id", random_vector("movie_id", size).alias("vector")
        )
        vectors = iterate(initial_vectors, propagate_embeddings, iterations)
    return rater_counts.filter(F.col("raters") >= min_raters).join(vectors, "movie_id")


def truncated_svd(
    ratings: DataFrame, components: int = 10, tolerance: float = 0.002
) -> DataFrame:
    """Find the largest singular values of the user-by-movie matrix A, and each movie's ``loading``.

    The loadings are eigenvectors of ``A.T @ A``, found by the block Davidson method in a few passes
    over the ratings. Each pass computes the Ritz pairs of a small basis and extends the basis with
    their residuals, until every residual norm relative to its eigenvalue is within ``tolerance``.
    """
    block_size = components + OVERSAMPLING
    rating_values = highest_ratings(ratings).withColumnRenamed("rating", "value")
    with cached_by(rating_values, "user_id") as entries, temporary_folder(
        rating_values.sparkSession
    ) as temp_dir:
        movies = entries.select("movie_id").distinct()
        basis = movies.withColumn("row", random_vector("movie_id", block_size))
        num_retained, num_new = 0, block_size
        for iteration in range(MAX_ITERATIONS):
            extended = _extend_basis(
                entries, broadcast_if_small(basis), num_retained, num_new
            )
            state = write_through(extended, f"{temp_dir}/{iteration}")
            r_factor = compress(state, "row").reshape(-1, 2 * (num_retained + num_new))
            eigenvalues, ritz_coeffs, image_coeffs = _ritz_pairs(r_factor)
            residuals = (image_coeffs - ritz_coeffs * eigenvalues)[:, :block_size]
            relative_errors = (
                np.linalg.norm(r_factor @ residuals, axis=0) / eigenvalues[:block_size]
            )
            if np.all(relative_errors[:components] <= tolerance):
                return materialize(
                    _compute_loadings(
                        state, eigenvalues[:components], ritz_coeffs[:, :components]
                    )
                )
            active_residuals = residuals[:, relative_errors > tolerance / 10]
            directions = active_residuals @ _orthonormalizer(
                r_factor @ active_residuals
            )
            num_retained, num_new = (
                min(len(eigenvalues), RETAINED_BLOCKS * block_size),
                directions.shape[1],
            )
            restart_matrix = np.hstack(
                [
                    ritz_coeffs[:, :num_retained],
                    directions,
                    image_coeffs[:, :num_retained],
                ]
            )
            basis = state.withColumn(
                "row", multiply_by_matrix(F.col("row"), restart_matrix)
            )
    raise RuntimeError(
        f"singular vectors did not converge in {MAX_ITERATIONS} iterations"
    )


def _multiply_by_gram_matrix(
    entries: DataFrame, vectors: DataFrame, size: int
) -> DataFrame:
    """Multiply one ``vector`` per movie by a user-by-movie matrix, and then by its transpose.

    The entries are partitioned by user, so only partial sums per movie are shuffled.
    """
    user_vectors = (
        entries.join(vectors, "movie_id")
        .groupBy("user_id")
        .agg(weighted_sum("vector", "value", size).alias("vector"))
    )
    return (
        entries.join(user_vectors.hint("merge"), "user_id")
        .groupBy("movie_id")
        .agg(weighted_sum("vector", "value", size).alias("product"))
    )


def _extend_basis(
    entries: DataFrame, basis: DataFrame, num_retained: int, num_new: int
) -> DataFrame:
    """Append the new basis vectors' images under the Gram matrix to each row.

    Input rows hold the retained vectors, the new vectors, then the retained vectors' images.
    """
    new_vectors = basis.select(
        "movie_id", F.slice("row", num_retained + 1, num_new).alias("vector")
    )
    images = _multiply_by_gram_matrix(entries, new_vectors, num_new)
    return images.join(basis, "movie_id").select(
        "movie_id", F.concat("row", "product").alias("row")
    )


def _ritz_pairs(r_factor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve the projected eigenproblem, given the basis columns followed by their images.

    Returns the non-zero eigenvalues in descending order, and the coefficients that combine those
    columns into the Ritz vectors and their images.
    """
    basis, images = np.hsplit(r_factor, 2)
    whitening = _orthonormalizer(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (basis @ whitening).T @ (images @ whitening)
    )
    order = np.flatnonzero(eigenvalues > EPSILON * eigenvalues.max(initial=0))[::-1]
    coeffs = whitening @ eigenvectors[:, order]
    return (
        eigenvalues[order],
        np.vstack([coeffs, 0 * coeffs]),
        np.vstack([0 * coeffs, coeffs]),
    )


def _orthonormalizer(matrix: np.ndarray) -> np.ndarray:
    """Return the transform that maps ``matrix`` to an orthonormal basis of its column space."""
    _, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    is_nonzero = singular_values > EPSILON**0.5 * singular_values.max(initial=0)
    return vt[is_nonzero].T / singular_values[is_nonzero]


def _compute_loadings(
    state: DataFrame, eigenvalues: np.ndarray, ritz_coeffs: np.ndarray
) -> DataFrame:
    singular_values = F.lit(np.sqrt(eigenvalues).tolist()).cast("array<double>")
    return (
        state.select(
            "movie_id", multiply_by_matrix(F.col("row"), ritz_coeffs).alias("loadings")
        )
        .select("movie_id", F.posexplode("loadings").alias("i", "loading"))
        .select(
            (F.col("i") + 1).alias("component"),
            "movie_id",
            singular_values[F.col("i")].alias("singular_value"),
            "loading",
        )
    )
