"""Cartesian products of two arrays or two groups, split into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.partitioning import repartition_for_fanout
from cowatch.plans.workspace import materialize

TILE_SIZE = 256


def cross_join_arrays(
    df: DataFrame,
    left: str,
    right: str,
    side: int = TILE_SIZE,
    rising: str | None = None,
) -> DataFrame:
    """Cross join the arrays ``left`` and ``right`` within each row, for a downstream aggregation.

    Both columns hold arrays of structs and may be the same column. Their fields are returned with
    the suffixes ``_a`` and ``_b``. The other columns are preserved and should identify the row.

    Arrays are split into chunks of ``side`` elements and the resulting tiles are repartitioned,
    so one large array is spread across many tasks. Pairs are exploded only after that shuffle,
    inside generated code, where the caller's partial aggregation reduces them.

    Set ``rising`` to the name of the first struct field if only pairs with left <= right on that
    field are needed. Tiles with no such pairs are then pruned before the shuffle.
    """
    key_cols = [name for name in df.columns if name not in (left, right)]
    # Sort so that tiles are deterministic across task retries, regardless of collection order.
    sorted_df = df.withColumns({name: F.sort_array(name) for name in (left, right)})
    tiles = (
        sorted_df.filter((F.size(left) > 0) & (F.size(right) > 0))
        .withColumn("_row", _tile_starts(left, side))
        .withColumn("_column", _tile_starts(right, side))
        .select(
            *key_cols,
            "_row",
            "_column",
            F.slice(left, "_row", side).alias("_left"),
            F.slice(right, "_column", side).alias("_right"),
        )
    )
    if rising:
        tiles = tiles.filter(
            F.element_at("_left", 1)[rising] <= F.element_at("_right", -1)[rising]
        )
    return (
        repartition_for_fanout(tiles, *key_cols, "_row", "_column")
        .select(
            *key_cols,
            "_right",
            F.inline("_left").alias(*_suffixed_field_names(df, left, "a")),
        )
        .select("*", F.inline("_right").alias(*_suffixed_field_names(df, right, "b")))
        .drop("_right")
    )


def expand_group_pairs(
    group_pairs: DataFrame, members: DataFrame, side: int = TILE_SIZE
) -> DataFrame:
    """Expand ``(group_a, group_b)`` pairs into pairs of their members, lower id first.

    ``members`` has the columns ``group`` and ``member``. A group may be paired with itself and may
    be of any size: it is salted into buckets of about ``side`` members, and a task processes at
    most one bucket from each side at a time. Other columns of ``group_pairs`` are preserved.
    """
    bucket_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / side).alias("pieces")
    )
    bucket_counts = broadcast_if_small(bucket_counts)
    buckets = materialize(
        members.join(bucket_counts, "group")
        .groupBy("group", F.pmod(F.xxhash64("member"), "pieces"))
        .agg(F.collect_list("member"))
    )
    left_salted_pairs = (
        group_pairs.join(bucket_counts.toDF("group_a", "pieces_a"), "group_a")
        .join(bucket_counts.toDF("group_b", "pieces_b"), "group_b")
        .withColumn("piece_a", explode_range("pieces_a"))
    )
    tiles = (
        repartition_for_fanout(left_salted_pairs, "group_a", "group_b", "piece_a")
        .withColumn("piece_b", explode_range("pieces_b"))
        .join(buckets.toDF("group_a", "piece_a", "members_a"), ["group_a", "piece_a"])
        .join(buckets.toDF("group_b", "piece_b", "members_b"), ["group_b", "piece_b"])
    )
    a, b = F.col("_a"), F.col("_b")
    return (
        repartition_for_fanout(tiles, "group_a", "group_b", "piece_a", "piece_b")
        .withColumn("_a", F.explode("members_a"))
        .withColumn("_b", F.explode("members_b"))
        .filter((F.col("group_a") != F.col("group_b")) | (a < b))
        .select(
            F.least(a, b).alias("member_a"),
            F.greatest(a, b).alias("member_b"),
            *group_pairs.drop("group_a", "group_b").columns,
        )
    )


def explode_range(count_col: str) -> Column:
    """Generate one row per integer from 0 (inclusive) to the value of ``count_col`` (exclusive)."""
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _tile_starts(column: str, side: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.size(column), F.lit(side)))


def _suffixed_field_names(df: DataFrame, column: str, suffix: str) -> list[str]:
    return [f"{name}_{suffix}" for name in df.schema[column].dataType.elementType.names]
