"""Column expressions for text spans. Offsets are in code points, and end offsets are exclusive.

All expressions are linear in text length and span count, up to a logarithmic factor, so a large
document with many spans does not cause a straggler task.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cowatch.functions.arrays import let

CODE_POINT_BYTES = 4
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def running_sums(numbers: Column) -> Column:
    """Return the prefix sums of an array, using a scan that doubles its stride at each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def compute_prefix_sums(values: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), values, scan_step)

    return let(numbers, compute_prefix_sums)


def with_text_slicer(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``func`` with a function that slices the text between two offsets.

    ``substring`` scans a UTF-8 string from the start on every call. The slicer avoids this by
    indexing into a fixed-width UTF-32 copy.
    """

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        part = F.substring(
            utf32, start * CODE_POINT_BYTES + 1, (end - start) * CODE_POINT_BYTES
        )
        # The decoder strips one leading BOM, so prepend one to preserve a BOM in the text itself.
        return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), part), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: func(lambda a, b: slice_utf32(utf32, a, b)),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its ``kind``, e.g. ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the one that starts first. Ties are broken
    by position in ``spans``.
    """
    starts = F.array_sort(
        F.transform(
            spans,
            lambda s, i: F.struct(
                s.start.alias("start"), i.alias("i"), s.kind.alias("kind")
            ),
        )
    )
    ends = F.array_sort(F.array_prepend(spans.end, 0))

    def replace_spans(slicer: Callable, ends: Column) -> Column:
        # The span at index i overlaps no earlier span if and only if i spans end by its start.
        def render_segment(span: Column, i: Column) -> Column:
            label = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            prev_end = F.get(ends, i)
            return F.when(
                prev_end <= span.start, F.concat(slicer(prev_end, span.start), label)
            )

        suffix = slicer(F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(starts, render_segment), ""), suffix)

    redacted = with_text_slicer(
        text,
        lambda slicer: let(ends, lambda bound_ends: replace_spans(slicer, bound_ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
