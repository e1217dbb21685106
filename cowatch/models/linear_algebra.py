"""Operations on tall-and-skinny matrices stored as one array per DataFrame row."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDUCERS = 16


def compress(df: DataFrame, column: str | Column) -> np.ndarray:
    """Return the R factor of a QR decomposition, which preserves column norms and inner products.

    Uses tall-and-skinny QR (TSQR): factorize each partition, then the stacked results
    (Demmel et al., 2012). At most ``REDUCERS`` R factors are collected to the driver.
    """

    def compute_r_factor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r_factor = []
        for batch in batches:
            r_factor = list(
                np.linalg.qr(np.stack([*r_factor, *batch["row"]]), mode="r")
            )
        if r_factor:
            yield pd.DataFrame({"row": r_factor})

    df = df.select(column).toDF("row")
    if df.rdd.getNumPartitions() > REDUCERS:
        df = df.mapInPandas(compute_r_factor, "row array<double>").repartition(REDUCERS)
    r_rows = [
        record.row
        for record in df.mapInPandas(compute_r_factor, "row array<double>").collect()
    ]
    return np.linalg.qr(np.array(r_rows), mode="r") if r_rows else np.empty((0, 0))


def gram(df: DataFrame, column: str) -> np.ndarray:
    """Return the Gram matrix ``A.T @ A`` of the matrix A stored in ``column``."""
    r_factor = compress(df, column)
    return r_factor.T @ r_factor


def multiply_by_matrix(row: Column, matrix: np.ndarray) -> Column:
    """Right-multiply each row vector by a small local ``matrix``."""

    @F.pandas_udf("array<double>")
    def multiply(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(rows) @ matrix))

    return multiply(row)
