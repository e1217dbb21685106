"""Helpers for vector columns and their conversion to NumPy matrices within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and contains only finite numbers. Never returns null."""
    # Spark sorts NaN above infinity.
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``; return null unless all are finite."""
    quantized = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    return F.when(is_finite(vector), quantized)


def iter_matrices_by_length(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length and yield each group's row indices and matrix."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        components = pc.list_flatten(vectors.take(indices)).to_numpy()
        yield indices, components.reshape(len(indices), length)
