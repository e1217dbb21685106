"""Text sanitization and chunking helpers for the operators."""

from collections.abc import Iterator
from re import Pattern
from typing import AnyStr

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitized_text(col_name: str = "text") -> Column:
    """Return a column as valid UTF-8 text, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def split_into_chunks(
    text: AnyStr, boundary: Pattern[AnyStr], size: int
) -> Iterator[AnyStr]:
    """Split a text at the first ``boundary`` match after every ``size`` characters."""
    start = 0
    while start + size < len(text) and (match := boundary.search(text, start + size)):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
