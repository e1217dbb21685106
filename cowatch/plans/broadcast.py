"""Broadcast join hints based on a table's measured size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cowatch.plans.workspace import materialize

LIMIT_SETTING = "spark.cowatch.broadcastBytes"
DEFAULT_LIMIT = 256 * 1024 * 1024
WORD_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's measured size is within the broadcast limit."""
    max_bytes = int(df.sparkSession.conf.get(LIMIT_SETTING, str(DEFAULT_LIMIT)))
    row_bytes = WORD_BYTES + sum(
        _size_in_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= max_bytes


def join_strategy(df: DataFrame) -> str:
    """Return the join hint for a materialized DataFrame based on its measured size.

    Large tables need an explicit hint too. Spark's size estimate ignores exploded rows, so it would
    otherwise broadcast a huge matrix derived from a small file.
    """
    return "broadcast" if fits_broadcast(df) else "merge"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and mark it for broadcast if its measured size allows.

    A larger table uses a sort-merge join. Because it is read from a checkpoint, it enters the join
    through a plain exchange, which adaptive query execution (AQE) needs to split skewed partitions.
    """
    materialized = materialize(df)
    return materialized.hint(join_strategy(materialized))


def _size_in_bytes(value: Column, data_type: DataType) -> Column | int:
    """Return a value's uncompressed size in Spark's row format, as an int for fixed-width types."""
    if isinstance(data_type, StringType | BinaryType):
        return WORD_BYTES + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return 2 * WORD_BYTES + sum(
            _size_in_bytes(value[field.name], field.dataType) for field in data_type
        )
    if not isinstance(data_type, ArrayType):
        return WORD_BYTES
    element_bytes = _size_in_bytes(value[0], data_type.elementType)
    if isinstance(element_bytes, int):
        total_bytes = F.array_size(value).cast("long") * element_bytes
    else:
        zero = F.lit(0).cast("long")
        total_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _size_in_bytes(x, data_type.elementType)
        )
    return 2 * WORD_BYTES + F.zeroifnull(total_bytes)
