"""Array expressions that avoid repeated evaluation when the optimizer inlines them."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, no matter how often ``body`` references it.

    A separate column doesn't guarantee this: predicate pushdown inlines the column's expression
    into every lambda that references it, where it is re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def value_counts(values: Column | str) -> Column:
    """Return an array's distinct values in ascending order as ``(value, count)`` structs."""

    def run_length_encode(sorted_values: Column) -> Column:
        def encode_run(run_ends: Column, end: Column, run_index: Column) -> Column:
            count = end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))
            return F.struct(
                F.get(sorted_values, end - 1).alias("value"), count.alias("count")
            )

        run_ends = F.filter(
            F.sequence(F.lit(1), F.size(sorted_values)),
            lambda i: ~F.get(sorted_values, i).eqNullSafe(F.get(sorted_values, i - 1)),
        )
        return let(
            run_ends,
            lambda ends: F.transform(ends, lambda end, i: encode_run(ends, end, i)),
        )

    return let(F.sort_array(values), run_length_encode)
