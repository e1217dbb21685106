"""Salted lookup joins for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.plans.broadcast import broadcast_if_small

ROWS_PER_SALT = 500_000


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    max_matches: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` with one row per key, salting skewed keys.

    ``max_matches`` is an expression on ``lookup_df`` that bounds the number of ``df`` rows per key.
    Rows with a hot key are spread across salts, and the lookup row is replicated for each salt.
    The salt depends on a row's values and partition id, so duplicate rows are spread too and task
    retries assign the same salts.
    """
    hot_keys = lookup_df.filter(max_matches > ROWS_PER_SALT)
    if hot_keys.count() == 0:
        return df.join(lookup_df, join_keys, how)
    salt_counts = broadcast_if_small(
        hot_keys.select(*join_keys, F.ceil(max_matches / ROWS_PER_SALT).alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    row_salt = (
        F.pmod(F.xxhash64(*hashable_cols), num_salts) + F.spark_partition_id()
    ) % num_salts
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left, right = (
        side.join(salt_counts, join_keys, "left").select(
            *side.columns, salt.alias("_salt")
        )
        for side, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")
