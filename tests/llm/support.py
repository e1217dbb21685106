"""Test data builders and reference implementations shared by the LLM operator tests."""

from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PYTHON_PLAN_MARKERS = ("Python", "Pandas", "Arrow")


def make_documents_df(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded = [(*row, None, None)[:4] for row in values]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, row[1] and len(row[1]) or None) for row in padded],
    )


def make_documents_from_texts(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_vectors_df(
    spark: SparkSession, values: list[tuple], element_type: str = "double"
) -> DataFrame:
    """Build a vectors DataFrame from (vec_id, embedding) tuples."""
    return make_df(spark, f"vec_id bigint, embedding array<{element_type}>", values)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names may collide with the columns an operator uses."""
    return df.withColumns({name: F.lit(f"own {name}") for name in names})


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}
