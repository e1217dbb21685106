import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cowatch.llm import queries, simhash
from cowatch.llm.bk_tree import BKTree
from tests.llm.support import (
    make_documents_df,
    reference_connected_components,
    make_documents_from_texts,
    add_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, rows


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{h:064b}" for h in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def brute_force_dedup(texts):
    """Return each document's fingerprint and the smallest ID in its connected component."""
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    return fingerprints, reference_connected_components(fingerprints, edges)


def make_clustered_fingerprints():
    """Generate random walks of 1-3 bit flips per step, plus a cluster differing only in low bits."""
    rng, fingerprints = random.Random(12), set()
    for _ in range(20):
        value = rng.getrandbits(64)
        for _ in range(15):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            fingerprints.add(value)
    fingerprints |= {rng.getrandbits(16) for _ in range(200)}
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference_regardless_of_chunk_size(length):
    fragments = [
        "Ab",
        "c",
        "É",
        "😀",
        " ",
        " ",
        "\t",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
        "\x1c",
        "\xa0",
    ]
    rng = random.Random(13)
    for _ in range(500):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        actual = simhash.compute_fingerprint(
            text.encode(), length, rng.choice([1, 7, 1000])
        )
        assert actual % 2**64 == reference_fingerprint(text, length), text


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = [0, -1, *make_clustered_fingerprints()]
    actual = BKTree.build(np.array(values[:300])).search(np.array(values[::3]), radius)
    expected = [
        (a, b)
        for a in values[::3]
        for b in values[:300]
        if hamming_distance(a, b) <= radius
    ]
    assert sorted(zip(*actual, strict=True)) == sorted(expected)


@pytest.mark.parametrize(("radius", "broadcast"), [(2, True), (3, False)])
def test_small_tree_size_preserves_connected_components(
    spark, request, radius, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    values = make_clustered_fingerprints()
    df = make_df(spark, "fingerprint bigint", [(value,) for value in values])
    edges = simhash.find_fingerprint_links(df, radius, tree_size=16)
    assert ("BroadcastHashJoin" in get_physical_plan(edges)) == broadcast
    expected_edges = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius
    ]
    assert reference_connected_components(
        values, rows(edges)
    ) == reference_connected_components(values, expected_edges)


@pytest.mark.usefixtures("small_salts")
def test_large_exact_and_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(14)
    words = [f"word{n}" for n in range(150)]
    near_duplicates = [" ".join([*words[:i], "new", *words[i:]]) for i in range(100)]
    texts = (
        ["same text"] * 100
        + near_duplicates
        + [" ".join(rng.sample(words, 20)) for _ in range(100)]
    )
    rng.shuffle(texts)
    result = simhash.find_near_duplicate_documents(
        make_documents_from_texts(spark, texts), tree_size=8
    )
    fingerprints, component_ids = brute_force_dedup(dict(enumerate(texts)))
    assert (
        len(set(component_ids.values())) < len(set(fingerprints.values())) < len(texts)
    )
    assert rows(result, "doc_id", "component_id") == list(component_ids.items())


def make_edge_case_documents(spark):
    long_text = " ".join(f"word{n}" for n in range(100_000))
    values = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (5, long_text),
        (4, f"{long_text} more"),
        (None, long_text.upper()),
    ]
    values += [
        (6, "twice", "en"),
        (6, "twice", "en"),
        (6, "same id"),
        (None, "only without id"),
    ]
    return add_conflicting_columns(
        make_documents_df(spark, values), "_key", "_copies", "row", "fingerprint"
    )


def test_assigns_components_to_edge_case_rows(spark):
    components = rows(
        simhash.find_near_duplicate_documents(make_edge_case_documents(spark)),
        "doc_id",
        "component_id",
    )
    assert components[:2] == [(None, None), (None, 4)]
    assert components[2:] == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 6),
        (6, 6),
        (6, 6),
    ]


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    documents = make_edge_case_documents(spark)
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert [(row[0], row[1] and row[1][-7:]) for row in rows(deduplicated)] == [
        (None, "hout id"),
        (1, None),
        (4, "99 more"),
        (6, "same id"),
        (6, "twice"),
    ]
    assert set(rows(deduplicated)) <= set(rows(documents))


@pytest.mark.usefixtures("small_salts")
def test_salts_skewed_keys_for_both_kept_and_dropped_rows(spark):
    values = [(1, "the original"), (2, "another text"), (3, "a third one")]
    values += [(None, None), (2, "another text"), (9, "THE ORIGINAL")] * 100
    documents = add_conflicting_columns(
        make_documents_df(spark, values), "label", "copies", "kept", "_salt", "a.b"
    )
    documents = documents.withColumn("tags", F.create_map(F.lit("kind"), F.lit("web")))
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert re.search(
        r"hashpartitioning\(label#\d+, _salt", get_physical_plan(deduplicated)
    )
    assert rows(deduplicated, "doc_id", "text") == [(None, None), *values[:3]]


def test_handles_empty_input(spark):
    assert (
        simhash.drop_near_duplicates(make_documents_from_texts(spark, [])).collect()
        == []
    )


def test_query_matches_brute_force(spark, medium_data, corpus):
    fingerprints, component_ids = brute_force_dedup(
        {doc_id: row["text"] for doc_id, row in corpus.items()}
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in corpus
    )
    assert len(set(component_ids.values())) < len(corpus)
    assert rows(queries.simhash_duplicates(spark, medium_data)) == expected
