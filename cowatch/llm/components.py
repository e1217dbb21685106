"""Connected components of a near-duplicate graph, within a task and across the cluster."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.plans.salting import salted_lookup
from cowatch.plans.workspace import materialize, write_through
from cowatch.sources.folders import temporary_folder


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union ``a[i]`` with ``b[i]``, updating ``roots`` in place to each component's minimum node.

    This lets a task emit one edge per node, regardless of how many pairs it finds.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component.

    ``input_edges`` has numeric columns ``a`` and ``b``. Each iteration makes every node's minimum
    neighbor its parent and redirects all edges to parents, until only star graphs remain. Path
    lengths halve per iteration. No adjacency lists are collected: high-degree nodes are
    pre-aggregated before the shuffle and salted when joined to their edges.
    """
    with temporary_folder(input_edges.sparkSession) as temp_dir:
        edges = _canonicalize_edges(input_edges, F.col("a"), F.col("b"))
        for iteration in count():
            edges = write_through(edges, f"{temp_dir}/{iteration}")
            nodes = materialize(_find_parents(edges))
            if nodes.filter(F.col("links") > 1).count() == 0:
                return nodes.select("node", F.col("parent").alias("root"))
            edges = _shortcut_edges(edges, nodes)


def propagate_min_label(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Set each ``node``'s ``label`` to the minimum in its component, and materialize the result."""
    joined = nodes.join(find_component_roots(edges), "node", "left")
    with_roots = materialize(joined.withColumn("root", F.coalesce("root", "node")))
    min_labels = materialize(
        with_roots.groupBy("root")
        .agg(F.min("label").alias("least"), F.count("*").alias("nodes"))
        .filter(F.col("nodes") > 1)
    )
    with_min_labels = salted_lookup(
        with_roots, min_labels, ["root"], F.col("nodes"), "left"
    )
    relabeled = with_min_labels.withColumn("label", F.coalesce("least", "label"))
    return materialize(relabeled.select(nodes.columns))


def _canonicalize_edges(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    endpoints = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    return edges.filter(a != b).select(*endpoints).distinct()


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbor and degree (``links``) of each node with a smaller neighbor."""
    endpoints = F.stack(F.lit(2), "high", "low", "low", F.lit(None).cast("long"))
    return (
        edges.select(endpoints.alias("node", "lower"))
        .groupBy("node")
        .agg(F.min("lower").alias("parent"), F.count("*").alias("links"))
        .filter(F.isnotnull("parent"))
    )


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect node-to-parent edges to the grandparent, and others to their endpoints' parents."""
    for endpoint in ("high", "low"):
        parent_lookup = parents.toDF(endpoint, f"above_{endpoint}", "links")
        edges = salted_lookup(
            edges, parent_lookup, [endpoint], F.col("links"), "left"
        ).drop("links")
    is_parent_edge = F.col("low") == F.col("above_high")
    high = F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high"))
    return _canonicalize_edges(edges, high, F.coalesce("above_low", "low"))
