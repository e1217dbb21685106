"""Stratified training shards that preserve the corpus's source distribution.

Rows within each source are shuffled by a seeded hash and assigned evenly spaced fractional ranks
between 0 and 1. Sorting all rows by this rank interleaves the sources proportionally, so any
contiguous range has the corpus's source distribution, and the shards are equal-sized ranges. Both
sorts are range-partitioned over a few numeric columns, so a skewed source is spread across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.llm.rows import annotate
from cowatch.plans.broadcast import fits_broadcast
from cowatch.plans.ordering import with_position
from cowatch.plans.salting import salted_lookup
from cowatch.plans.workspace import materialize


def with_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, by: str = "source"
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), both contiguous and zero-based.

    Shard sizes differ by at most one row. Null is treated as its own source. The result depends on
    ``seed`` and the rows' ids and texts, not on input partitioning; only rows with the same source,
    id and text may swap positions. Duplicate texts are not co-located.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    def assign_shards(df: DataFrame, row_id: Column) -> DataFrame:
        shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
        # Hash the source to get a compact, non-null key.
        stratum = F.xxhash64(F.lit(seed), F.isnull(by), by)
        keyed = df.select(row_id, stratum.alias("stratum"), shuffle_key.alias("draw"))
        num_rows = max(df.count(), 1)
        return (
            _interleave_strata(keyed)
            .withColumn(
                "shard", F.expr(f"CAST(place * {num_shards} DIV {num_rows} AS INT)")
            )
            .withColumn(
                "first",
                F.expr(f"(shard * {num_rows}L + {num_shards - 1}) DIV {num_shards}"),
            )
            .select("row", "shard", (F.col("place") - F.col("first")).alias("slot"))
        )

    return annotate(documents, assign_shards)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet partition per shard, in slot order when files are read by name."""
    sort_keys = ["shard", "slot"]
    ordered = sharded.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ordered.write.partitionBy("shard").parquet(path)


def _interleave_strata(keyed: DataFrame) -> DataFrame:
    """Return each ``row`` with ``place``, its zero-based position by fractional rank."""
    ranked = with_position(keyed, "rank", ["stratum", "draw", "row"])
    # Give each source its own offset; otherwise all small sources would land in the same shard.
    offset = F.shiftrightunsigned("stratum", 11) / 2.0**53
    fraction = (F.col("rank") - F.col("first") + offset) / F.col("rows")
    fractional_ranks = _with_stratum_stats(ranked).select(
        "row", "rank", fraction.alias("fraction")
    )
    return with_position(fractional_ranks, "place", ["fraction", "rank"], 0)


def _with_stratum_stats(ranked: DataFrame) -> DataFrame:
    """Add the minimum rank (``first``) and row count (``rows``) of each row's stratum."""
    stratum_stats = materialize(
        ranked.groupBy("stratum").agg(
            F.min("rank").alias("first"), F.count("*").alias("rows")
        )
    )
    if fits_broadcast(stratum_stats):
        return ranked.join(F.broadcast(stratum_stats), "stratum")
    return salted_lookup(ranked, stratum_stats, ["stratum"], F.col("rows"))
