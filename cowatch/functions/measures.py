"""Statistical measures as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Compute the Jaccard similarity of two sets from their sizes and intersection size."""
    return intersection_size / (size_a + size_b - intersection_size)


def log_likelihood_ratio(
    count_ab: Column, count_a: Column, count_b: Column, total: Column
) -> Column:
    """Compute a 2x2 contingency table's G statistic from a cell and the margins (Dunning, 1993)."""
    cells = [
        (count_ab, count_a, count_b),
        (count_a - count_ab, count_a, total - count_b),
        (count_b - count_ab, total - count_a, count_b),
        (total - count_a - count_b + count_ab, total - count_a, total - count_b),
    ]
    return 2 * sum(
        F.when(
            observed > 0,
            observed * F.log(observed / (row_sum.cast("double") * col_sum / total)),
        ).otherwise(0)
        for observed, row_sum, col_sum in cells
    )


def length_band(length: Column) -> Column:
    """Round ``length`` down to a power of two, or return 0 if it is null or not positive."""
    return (
        F.when(length > 0, F.pow(2, F.length(F.bin(length)) - 1))
        .otherwise(0)
        .cast("long")
    )


def rank_discount(rank: Column) -> Column:
    """Return the discounted cumulative gain (DCG) contribution of a hit at ``rank``."""
    return 1 / F.log2(rank + 1)


def uniform_hash(*columns: str | Column) -> Column:
    """Hash columns to a uniform value in [0, 1) that is deterministic across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53
