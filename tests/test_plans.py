"""Tests for query plan helpers, checked against brute force and under data skew."""

import time
from itertools import accumulate, combinations, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from cowatch.operators.ranking import UNKNOWN_USER, classify_scores
from cowatch.plans.broadcast import LIMIT_SETTING, broadcast_if_small, fits_broadcast
from cowatch.plans.neighbor_index import NeighborIndex
from cowatch.plans.ordering import top_with_near_ties, with_position, with_running_total
from cowatch.plans.salting import salted_lookup
from cowatch.plans.tiles import expand_group_pairs, cross_join_arrays
from cowatch.plans.workspace import (
    CLEANUP_SETTING,
    materialize,
    scratch_path,
    shared_checkpoint_dir,
    write_through,
)
from tests.support import make_df, get_physical_plan, rows, settings


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def list_shuffle_files():
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    return set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))


def test_tiled_cross_join_emits_each_pair_once(spark):
    records = [
        (1, [5, 1, 3, 3, 9], [2, 8, 4]),
        (2, [7], [7]),
        (3, [], [1]),
        (4, [1], None),
    ]
    df = make_df(
        spark, "id int, left array<int>, right array<int>", records
    ).withColumns(
        {side: F.arrays_zip(F.col(side).alias("x")) for side in ("left", "right")}
    )
    expected = [
        (i, a, b) for i, left, right in records for a, b in product(left, right or [])
    ]
    assert rows(cross_join_arrays(df, "left", "right", side=2)) == sorted(expected)


def test_tile_pruning_keeps_all_upper_triangle_pairs(spark):
    values = [1, 2, 3, 3, 3, 4, 5, 6, 7]
    df = spark.range(1).select(F.arrays_zip(F.lit(values).alias("x")).alias("list"))
    actual = rows(cross_join_arrays(df, "list", "list", side=2, rising="x"))
    assert [(a, b) for a, b in actual if a <= b] == sorted(
        (a, b) for a, b in product(values, values) if a <= b
    )
    assert (7, 1) not in actual


def test_large_array_cross_join_is_spread_across_partitions(spark):
    movies = F.arrays_zip(F.sequence(F.lit(1), F.lit(3000)).alias("movie"))
    pairs = cross_join_arrays(
        spark.range(1).withColumn("basket", movies), "basket", "basket"
    )
    assert get_max_partition_fraction(pairs) < 0.25


def test_expand_group_pairs_emits_each_member_pair_once(spark):
    groups = {1: range(10, 17), 2: range(5), 3: [99]}
    members = [(group, member) for group, ids in groups.items() for member in ids]
    group_pairs = [(1, 1, "within"), (1, 2, "between"), (3, 3, "alone")]
    pairs = expand_group_pairs(
        make_df(spark, "group_a long, group_b long, kind string", group_pairs),
        make_df(spark, "group long, member long", members),
        side=2,
    )
    within = [(a, b, "within") for a, b in combinations(groups[1], 2)]
    between = [(a, b, "between") for a, b in product(groups[2], groups[1])]
    assert rows(pairs) == sorted(within + between)


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_neighbor_index_partitions_by_user_despite_movie_skew(spark, limit):
    cells = [(a, b, a + b) for a, b in product(range(4), range(6))]
    ratings = [(user, 0) for user in range(600)] + [(7, 1), (7, 1), (8, 3), (9, 42)]
    with settings(spark, {LIMIT_SETTING: limit}):
        index = NeighborIndex(
            make_df(spark, "movie_a long, movie_b long, n long", cells)
        )
    expanded = index.expand(make_df(spark, "user_id long, movie_a long", ratings))

    assert ("Broadcast" in get_physical_plan(expanded)) == (limit != "0")
    expected = sorted((u, *c) for u, a in ratings for c in cells if c[0] == a)
    assert rows(expanded, "user_id", "movie_a", "movie_b", "n") == expected
    assert get_max_partition_fraction(expanded) < 0.25
    user_partitions = expanded.select("user_id", F.spark_partition_id()).distinct()
    assert user_partitions.count() == 600


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_spreads_hot_key_across_partitions(spark, monkeypatch, how):
    monkeypatch.setattr("cowatch.plans.salting.ROWS_PER_SALT", 20)
    skewed_df = spark.range(3000).withColumn("key", F.greatest("id", F.lit(2000)))
    lookup_df = skewed_df.groupBy("key").count().filter("key < 2900")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        joined = salted_lookup(skewed_df, lookup_df, ["key"], F.col("count"), how)
        assert rows(joined) == rows(skewed_df.join(lookup_df, "key", how))
        assert get_max_partition_fraction(joined) < 0.25


def test_salted_lookup_spreads_hot_key_with_identical_rows(spark, monkeypatch):
    monkeypatch.setattr("cowatch.plans.salting.ROWS_PER_SALT", 50)
    tags = F.create_map(F.lit("kind"), F.lit("copy")).alias("tags")
    duplicates_df = spark.range(1600, numPartitions=32).select(
        F.lit(7).alias("key"), tags
    )
    lookup_df = materialize(duplicates_df.groupBy("key").count())
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        joined = salted_lookup(duplicates_df, lookup_df, ["key"], F.col("count"))
        assert rows(joined, "key", "tags.kind", "count") == [(7, "copy", 1600)] * 1600
        assert get_max_partition_fraction(joined) < 0.3


def test_broadcast_depends_on_size_of_nested_values(spark):
    def make_nested_df(width):
        texts = F.array_repeat(F.struct(F.repeat(F.lit("x"), width)), 10)
        return spark.range(10).withColumn("texts", texts)

    def is_broadcast(width):
        return "Broadcast" in get_physical_plan(
            spark.range(9).join(broadcast_if_small(make_nested_df(width)), "id")
        )

    with settings(spark, {LIMIT_SETTING: "10000"}):
        assert fits_broadcast(make_nested_df(1).limit(0))
        assert is_broadcast(1)
        assert not is_broadcast(100)


def test_running_total_carries_across_partitions(spark):
    numbers = spark.range(500).withColumn("amount", F.col("id") % 7)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = with_running_total(numbers, "total", F.col("amount"), [F.desc("id")])
    ids = range(499, -1, -1)
    expected = zip(ids, accumulate(i % 7 for i in ids), strict=True)
    assert "SinglePartition" not in get_physical_plan(totals)
    assert rows(totals, "id", "total") == sorted(expected)


def test_positions_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = with_position(spark.range(500), "position", [F.desc("id")], first=0)
    assert rows(numbered) == [(i, 499 - i) for i in range(500)]


def test_near_ties_are_ordered_by_id(spark):
    values = [(1, 4, 0.5 + 4e-13), (1, 3, 0.5), (1, 2, 0.5 - 4e-13), (1, 1, 0.5 - 1e-9)]
    df = make_df(spark, "group int, id int, value double", values)
    ranked = top_with_near_ties(df, "group", "value", "id", 2)
    assert rows(ranked, "rank", "id") == [(1, 2), (2, 3)]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "anything")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("save", [materialize, write_through])
def test_saving_removes_shuffle_files_and_keeps_source_usable(spark, save):
    counts = spark.range(900).groupBy(F.col("id") % 3).count()
    files_before = list_shuffle_files()
    saved = save(counts)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= files_before
    assert rows(saved) == rows(counts) == rows(counts) == [(0, 300), (1, 300), (2, 300)]
    assert spark.conf.get(CLEANUP_SETTING, None) is None


def test_null_user_ids_are_classified_as_unknown_without_skew(spark):
    null_user_id = F.when(F.col("id") < 0, F.col("id")).alias("user_id")
    scores = spark.range(3200, numPartitions=32).select(
        null_user_id, F.lit(1).alias("movie_id")
    )
    seen = make_df(
        spark, "user_id bigint, movie_id bigint", [(user, 1) for user in range(32)]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        classified = classify_scores(scores, seen)
        assert get_max_partition_fraction(classified) < 0.5
        assert rows(classified.groupBy("verdict").count()) == [(UNKNOWN_USER, 3200)]


def test_materialize_preserves_disabled_shuffle_cleanup_setting(spark):
    with settings(spark, {CLEANUP_SETTING: "false"}):
        materialize(spark.range(9).distinct())
        assert spark.conf.get(CLEANUP_SETTING, None) == "false"
