"""Operations on low-dimensional vectors stored in array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cowatch.functions.measures import uniform_hash


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def fixed_size_dot(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two columns of known ``size``, unrolled for Spark codegen."""
    return F.expr(
        " + ".join(["0D", *(f"{left}[{i}] * {right}[{i}]" for i in range(size))])
    )


def scale_vector(vector: Column, factor: Column) -> Column:
    """Multiply a vector by a scalar."""
    return F.zip_with(
        vector, F.array_repeat(factor, F.size(vector)), lambda x, scale: x * scale
    )


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length."""
    return scale_vector(vector, 1 / F.sqrt(dot(vector, vector)))


def weighted_sum(vector_col: str, weight_col: str, size: int) -> Column:
    """Aggregate ``vector_col`` into an element-wise sum weighted by ``weight_col``.

    One ``sum`` per dimension allows partial aggregation before the shuffle, so hot keys add no cost.
    """
    return F.expr(
        f"array({', '.join(f'sum({vector_col}[{i}] * {weight_col})' for i in range(size))})"
    )


def random_vector(key: str, size: int) -> Column:
    """Generate a deterministic pseudorandom vector from ``key``, with values in [-0.5, 0.5)."""
    return F.array(*(uniform_hash(key, F.lit(i)) - 0.5 for i in range(size)))
