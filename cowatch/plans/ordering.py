"""Rankings and running totals that avoid processing a whole table or skewed group in one task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cowatch.plans.workspace import materialize, write_through

# Floating-point sums within this tolerance differ only because of summation order.
TIE_TOLERANCE = 1e-12
# The low 33 bits of a monotonically increasing id hold the row index within the partition.
ROW_IN_PARTITION_MASK = 2**33 - 1

Order = Sequence[str | Column]


def with_rank(df: DataFrame, group_key: str | list[str], order_by: Order) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    )


def top_per_group(
    df: DataFrame, group_key: str | list[str], order_by: Order, n: int
) -> DataFrame:
    """Keep the first ``n`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles ``n`` rows per task.
    """
    return with_rank(df, group_key, order_by).filter(F.col("rank") <= n)


def top_with_near_ties(
    df: DataFrame, group_col: str, value_col: str, tiebreak_col: str, n: int
) -> DataFrame:
    """Keep each group's ``n`` highest values, ordering near ties by ``tiebreak_col``."""
    desc_window = Window.partitionBy(group_col).orderBy(F.desc(value_col), tiebreak_col)
    gap = F.lag(value_col).over(desc_window) - F.col(value_col)
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_tie_groups = df.withColumn(
        "_level", F.when(gap.isNull() | (gap > TIE_TOLERANCE), F.col(value_col))
    ).withColumn("_level", F.min("_level").over(running_window))
    return top_per_group(
        with_tie_groups, group_col, [F.desc("_level"), tiebreak_col], n
    ).drop("_level")


def with_running_total(
    df: DataFrame, output_col: str, amount: Column, order_by: Order
) -> DataFrame:
    """Add the global running total of an integer ``amount``, ordered by ``order_by``.

    Each range partition is summed independently, then offset by the total of all earlier
    partitions. Only one subtotal per partition is collected and broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _with_offsets(partitioned, amount)
        .withColumn(output_col, F.col("_offset") + F.sum(amount).over(running_window))
        .drop("_range", "_offset")
    )


def with_position(
    df: DataFrame,
    output_col: str,
    order_by: Order,
    first: int = 1,
    path: str | None = None,
) -> DataFrame:
    """Add a global row number starting at ``first``, ordered by ``order_by``, with one shuffle.

    The sorted rows are checkpointed, or written to ``path`` for the caller to clean up.
    """
    local_index = F.monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK)
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), output_col: local_index})
    )
    partitioned = write_through(sorted_df, path) if path else materialize(sorted_df)
    return (
        _with_offsets(partitioned, F.lit(1))
        .withColumn(output_col, F.col("_offset") + F.col(output_col) + first)
        .drop("_range", "_offset")
    )


def _with_offsets(partitioned: DataFrame, amount: Column) -> DataFrame:
    """Add ``_offset``, the sum of ``amount`` over all partitions before the row's ``_range``."""
    subtotals = sorted(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    prefix_sums = list(accumulate((subtotal for _, subtotal in subtotals), initial=0))
    offsets = pa.table(
        {
            "_range": pa.array(
                [partition_id for partition_id, _ in subtotals], pa.int32()
            ),
            "_offset": pa.array(prefix_sums[:-1], pa.int64()),
        }
    )
    return partitioned.join(
        F.broadcast(partitioned.sparkSession.createDataFrame(offsets)), "_range"
    )
