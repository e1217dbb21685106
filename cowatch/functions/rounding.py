"""Rounding to hundredths based on the exact binary value of a double."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(value: Column) -> Column:
    """Round ``value`` to integer hundredths, half to even, using its exact binary value.

    As a double, 0.015 is just below the midpoint and gives 1, while 0.025 is just above it and
    gives 3. ``round`` and ``bround`` use the decimal representation and get such cases wrong.

    ``rint(value * 100)`` is wrong only when the product itself was rounded to a midpoint. That
    rounding error is recovered exactly by writing 100 as 128 - 32 + 4: scaling by a power of two
    is exact, and so is the difference of two doubles within a factor of two of each other.
    """
    scaled = value * 100
    rounded = F.rint(scaled)
    error = value * 128 - scaled - value * 32 + value * 4
    is_tie = F.abs(scaled - rounded) == 0.5
    return (
        F.when(is_tie, F.rint(scaled + F.signum(error) / 4))
        .otherwise(rounded)
        .cast("long")
    )


def array_to_cents(values: np.ndarray) -> np.ndarray:
    """Round a NumPy array exactly as :func:`to_cents` rounds a column."""
    scaled = values * 100
    rounded = np.rint(scaled)
    tie_indices = np.flatnonzero(np.abs(scaled - rounded) == 0.5)
    value = values[tie_indices]
    midpoint = scaled[tie_indices]
    rounded[tie_indices] = np.rint(
        midpoint + np.sign(value * 128 - midpoint - value * 32 + value * 4) / 4
    )
    return rounded.astype(np.int64)
