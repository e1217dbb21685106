"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints within Hamming distance ``r`` match in at least one of ``r + 1`` bit bands. For each
band, distinct fingerprints are therefore sharded by band value, and each one probes only the trees
in its own shard, with no loss of recall. Trees are built on the executors, and skewed shards are
split into multiple trees of bounded size.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cowatch.llm.bk_tree import BKTree
from cowatch.llm.components import propagate_min_label, union_components
from cowatch.llm.texts import split_into_chunks, sanitized_text
from cowatch.llm.workers import prepare_workers
from cowatch.plans.broadcast import join_strategy
from cowatch.plans.partitioning import repartition_for_fanout
from cowatch.plans.salting import salted_lookup
from cowatch.plans.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
TREE_SIZE = 4096
PROBES_PER_BATCH = 512
CHUNK_BYTES = 256 * 1024
WHITE_SPACE = re.compile(rb"\s")


def find_near_duplicate_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
    Texts without words, including nulls, have fingerprint 0 and are linked like any other.
    """
    fingerprinted = _fingerprint_documents(documents, F.col("doc_id"), shingle_words)
    return _with_min_label(fingerprinted, max_distance, tree_size).select(
        F.col("label").alias("doc_id"),
        "fingerprint",
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the lowest id is kept, with nulls last and ties broken by content hash. Exact
    duplicates are reduced to one copy, and heavily duplicated rows are salted across tasks.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    fingerprinted = _fingerprint_documents(documents, row_key, shingle_words)
    is_canonical = F.col("label") == F.col("least")
    # Include duplicate keys even if they are dropped, because salting relies on their counts.
    key_stats = materialize(
        _with_min_label(fingerprinted, max_distance, TREE_SIZE)
        .groupBy("label")
        .agg(F.count("*").alias("copies"), F.bool_or(is_canonical).alias("kept"))
        .filter("kept OR copies > 1")
    )
    rows = documents.select(row_key.alias("label"), F.struct("*").alias("row"))
    canonical = salted_lookup(
        rows, key_stats.hint("merge"), ["label"], F.col("copies")
    ).filter("kept")
    if key_stats.filter("kept AND copies > 1").count() == 0:
        return canonical.select("row.*")
    representative = F.min_by("row", F.md5(F.to_json("row"))).alias("row")
    deduplicated = canonical.filter("copies > 1").groupBy("label").agg(representative)
    return (
        canonical.filter("copies = 1")
        .select("label", "row")
        .union(deduplicated)
        .select("row.*")
    )


def compute_fingerprint(
    text: bytes, shingle_words: int, chunk_bytes: int = CHUNK_BYTES
) -> int:
    """Return a text's SimHash: the bits set in more than half of its word shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text shorter than one shingle is treated
    as a single shingle.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words, chunk_bytes):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect near duplicates among distinct fingerprints.

    Trees are broadcast if their measured size allows it, and shuffle-joined to their probes
    otherwise. Each search emits at most one edge per fingerprint rather than every matching pair.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    prepare_workers(fingerprints.sparkSession)
    tree_key = ["band", "shard", "tree"]
    schema = "band int, shard long, tree long, members array<long>, slots array<long>"
    members = repartition_for_fanout(
        _assign_to_trees(fingerprints, max_distance + 1, tree_size), *tree_key
    )
    trees = materialize(members.groupBy(*tree_key).applyInArrow(_build_tree, schema))
    probes = trees.select(
        "band",
        "shard",
        F.col("tree").alias("home"),
        F.col("members").alias("probes"),
        F.explode(F.sequence(F.lit(0), "tree")).alias("tree"),
    )
    searches = repartition_for_fanout(probes, *tree_key, "home").join(
        trees.hint(join_strategy(trees)), tree_key
    )
    return searches.mapInArrow(
        partial(_search_trees, radius=max_distance), "a long, b long"
    )


def _iter_shingles(
    text: bytes, length: int, chunk_bytes: int
) -> Iterator[Iterator[bytes]]:
    """Yield shingles chunk by chunk to avoid holding a long text's full word list in memory."""
    words, word_count = [], 0
    for chunk in split_into_chunks(text, WHITE_SPACE, chunk_bytes):
        chunk_words = chunk.lower().split()
        word_count += len(chunk_words)
        words = words[max(len(words) - length + 1, 0) :] + chunk_words
        yield map(
            b" ".join, zip(*(words[offset:] for offset in range(length)), strict=False)
        )
    if 0 < word_count < length:
        yield iter([b" ".join(words)])


def _fingerprint_documents(
    documents: DataFrame, label: Column, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    prepare_workers(documents.sparkSession)

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_fingerprint(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    fingerprint = compute_fingerprints(sanitized_text().cast("binary"))
    return materialize(
        documents.select(label.alias("label"), fingerprint.alias("fingerprint"))
    )


def _with_min_label(
    fingerprinted: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Add ``least``, the component's minimum ``label``. Equal fingerprints share one node."""
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("label"), F.count("*"))
    )
    edges = find_fingerprint_links(nodes.select("fingerprint"), max_distance, tree_size)
    min_labels = propagate_min_label(nodes.toDF("node", "label", "copies"), edges)
    components = min_labels.toDF("fingerprint", "least", "copies")
    return salted_lookup(fingerprinted, components, ["fingerprint"], F.col("copies"))


def _assign_to_trees(
    fingerprints: DataFrame, num_bands: int, tree_size: int
) -> DataFrame:
    """Assign each fingerprint to a tree for every band in which it collides with another."""
    boundaries = [BITS * band // num_bands for band in range(num_bands + 1)]
    bands = [
        F.shiftrightunsigned(F.shiftleft("fingerprint", start), BITS - (end - start))
        for start, end in pairwise(boundaries)
    ]
    banded = fingerprints.select(
        "fingerprint", F.posexplode(F.array(bands)).alias("band", "bits")
    )
    num_shards = max(math.ceil(fingerprints.count() / tree_size), 1)
    shard_size = F.sum("count").over(Window.partitionBy("band", "shard"))
    collision_buckets = materialize(
        banded.groupBy("band", "bits")
        .count()
        .filter(F.col("count") > 1)
        .withColumn("shard", F.pmod(F.xxhash64("bits"), F.lit(num_shards)))
        .withColumn("trees", F.ceil(shard_size / tree_size))
    )
    tree_id = F.pmod(F.xxhash64("band", "fingerprint"), "trees").alias("tree")
    sharded = salted_lookup(banded, collision_buckets, ["band", "bits"], F.col("count"))
    return sharded.select("band", "shard", tree_id, "fingerprint")


def _build_tree(members: pa.Table) -> pa.Table:
    tree = BKTree.build(np.sort(members["fingerprint"].to_numpy()))
    key = {name: members[name][:1] for name in ("band", "shard", "tree")}
    return pa.table({**key, "members": [tree.values], "slots": [tree.slots]})


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(batch["probes"], batch["members"], batch["slots"], strict=True):
            probes, members, slots = (cell.values.to_numpy() for cell in row)
            tree = BKTree(members, slots)
            nodes = np.union1d(probes, members)
            roots = np.arange(len(nodes))
            for start in range(0, len(probes), PROBES_PER_BATCH):
                a, b = tree.search(probes[start : start + PROBES_PER_BATCH], radius)
                union_components(
                    roots, np.searchsorted(nodes, a), np.searchsorted(nodes, b)
                )
            non_root_mask = nodes != nodes[roots]
            yield pa.record_batch(
                {"a": nodes[non_root_mask], "b": nodes[roots[non_root_mask]]}
            )
