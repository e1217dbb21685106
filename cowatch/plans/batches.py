"""Arrow batch operations that reduce a partition's rows before a sort or shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.runs import top_n_candidate_indices
from cowatch.plans.shipping import ship_package


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``target_rows`` rows each, never splitting a key."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        key_codes = batch[key].dictionary_encode("encode").indices.to_numpy()
        last_key_start = int(np.argmax(key_codes == key_codes[-1]))
        if buffered_rows + last_key_start >= target_rows and (
            last_key_start or buffer[-1][key][-1] != batch[key][0]
        ):
            yield _concat_batches([*buffer, batch[:last_key_start]])
            buffer = []
            buffered_rows = 0
            batch = batch[last_key_start:]
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffer:
        yield _concat_batches(buffer)


def collapse_consecutive_rows(df: DataFrame, *array_cols: str) -> DataFrame:
    """Merge consecutive rows that differ only in ``array_cols``, collecting those into arrays."""
    key_cols = df.drop(*array_cols).columns

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_first = np.arange(len(batch)) == 0
            for name in key_cols:
                codes = batch[name].dictionary_encode("encode").indices.to_numpy()
                is_first[1:] |= codes[1:] != codes[:-1]
            run_starts = np.flatnonzero(is_first)
            offsets = np.append(run_starts, len(batch)).astype(np.int32)
            list_arrays = {
                name: pa.ListArray.from_arrays(offsets, batch[name])
                for name in array_cols
            }
            yield pa.record_batch(
                {name: batch[name].take(run_starts) for name in key_cols} | list_arrays
            )

    schema_df = df.select(
        *key_cols, *(F.array(name).alias(name) for name in array_cols)
    )
    return df.mapInArrow(collapse_batches, schema_df.schema.toNullable())


def prefilter_top_n(df: DataFrame, group_col: str, score_col: str, n: int) -> DataFrame:
    """Drop rows that are outscored by at least ``n`` rows in the same group and batch.

    Rows with a null or NaN score are always kept.
    """
    ship_package(df.sparkSession)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_codes = (
                batch[group_col].dictionary_encode("encode").indices.to_numpy()
            )
            scores = batch[score_col].to_numpy(zero_copy_only=False)
            keep_mask = np.isnan(scores)
            scored_rows = np.flatnonzero(~keep_mask)
            keep_mask[
                scored_rows[
                    top_n_candidate_indices(
                        group_codes[scored_rows], scores[scored_rows], n
                    )
                ]
            ] = True
            yield batch.filter(keep_mask)

    return df.mapInArrow(filter_batches, df.schema)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    (batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return batch
