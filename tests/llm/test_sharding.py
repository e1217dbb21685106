import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cowatch.llm import queries
from cowatch.llm.sharding import with_shards, write_shards
from tests.llm.support import (
    make_documents_df,
    make_documents_from_texts,
    add_conflicting_columns,
)
from tests.support import rows


def make_multi_source_documents(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return make_documents_df(
        spark, [(n, f"text {n}", "en", source) for n, source in enumerate(sources)]
    )


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, n in enumerate(sizes) for slot in range(n)
    ]


def test_shards_and_their_prefixes_preserve_source_proportions(spark):
    source_sizes = {"web": 2003, "books": 701, None: 290, "rare": 7}
    assignments = rows(
        with_shards(make_multi_source_documents(spark, source_sizes), 7),
        "shard",
        "slot",
        "source",
    )
    assert_shards_balanced_and_contiguous([row[:2] for row in assignments], 7)
    for shard_id in range(7):
        sources = [source for shard, _, source in assignments if shard == shard_id]
        for prefix in (sources, sources[:50]):
            for source, size in source_sizes.items():
                assert prefix.count(source) == pytest.approx(
                    size * len(prefix) / 3001, abs=2
                )


def test_small_sources_are_spread_across_shards(spark):
    sharded = with_shards(
        make_multi_source_documents(
            spark, {"web": 800, **{f"site {n}": 1 for n in range(400)}}
        ),
        4,
    )
    web_counts = Counter(rows(sharded.filter("source = 'web'"), "shard"))
    assert all(170 <= count <= 230 for count in web_counts.values())


def test_assignments_depend_on_seed_not_input_partitioning(spark):
    documents = make_multi_source_documents(spark, {"web": 60, "books": 40})
    baseline, repartitioned, reseeded = (
        rows(with_shards(df, 3, seed), "doc_id", "shard", "slot")
        for df, seed in ((documents, 1), (documents.repartition(5), 1), (documents, 2))
    )
    assert baseline == repartitioned != reseeded


def test_assignments_are_unchanged_when_sources_exceed_broadcast_limit(spark, request):
    documents = make_multi_source_documents(
        spark, {"web": 200, **{f"site {n}": 2 for n in range(50)}}
    )
    expected = rows(with_shards(documents, 3))
    request.getfixturevalue("no_broadcasts")
    request.getfixturevalue("small_salts")
    assert rows(with_shards(documents, 3)) == expected


def test_assigns_shard_and_slot_to_all_edge_case_rows(spark):
    values = [
        (None, None),
        (None, None),
        (1, ""),
        (1, "same id"),
        (2, "long " * 300_000),
    ]
    documents = add_conflicting_columns(
        make_documents_df(spark, values), "_row", "rank", "place", "a.b"
    )
    sharded = with_shards(add_conflicting_columns(documents, "SHARD", "slot"), 8)
    assert rows(sharded.drop("shard", "slot")) == rows(documents)
    assert_shards_balanced_and_contiguous(rows(sharded, "shard", "slot"), 8)
    assert with_shards(make_documents_from_texts(spark, []), 8).collect() == []


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(
        with_shards(make_multi_source_documents(spark, {"web": 60, "books": 30}), 3),
        f"{tmp_path}/out",
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_query_assigns_every_document_to_a_shard(spark, medium_data, corpus):
    result = queries.stratified_shards(spark, medium_data)
    assert_shards_balanced_and_contiguous(rows(result, "shard", "slot"), 8)
    assert rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard") == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, row in corpus.items()
        for text in [row["text"].encode()]
    )
