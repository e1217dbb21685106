import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from cowatch.llm import queries
from cowatch.llm.best_fit import best_fit_decreasing
from cowatch.llm.packing import assemble_sequences, tokenize_into_pieces, with_placement
from cowatch.llm.word_encoder import WordEncoder
from cowatch.llm.workers import vocabulary_path
from tests.llm.support import (
    make_documents_df,
    make_documents_from_texts,
    add_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer_path():
    return vocabulary_path(queries.PACKING_TOKENIZER)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


def reference_best_fit(lengths, capacity):
    """Run naive best-fit decreasing, scanning all bins per item, and return sorted bin loads."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_validated_bin_loads(placements):
    """Assert that bin IDs and offsets are contiguous, and return sorted bin loads."""
    loads = Counter()
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.integers(1, 40),
    strategies.lists(strategies.integers(0, 39), max_size=150),
)
def test_batched_best_fit_matches_item_by_item_reference(capacity, raw_lengths):
    lengths = [raw_length % capacity + 1 for raw_length in raw_lengths]
    placements = [
        (
            run.first_bin + i // run.per_bin,
            run.filled + i % run.per_bin * run.length,
            run.length,
        )
        for run in best_fit_decreasing(Counter(lengths), capacity)
        for i in range(run.end_item - run.first_item)
    ]
    assert get_validated_bin_loads(placements) == reference_best_fit(lengths, capacity)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(4)
    counts = {length: rng.randrange(10**9) for length in range(1, 2049)}
    runs = list(best_fit_decreasing(counts, 2048))
    assert runs[-1].end_item == sum(counts.values())
    assert len(runs) < 20_000


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    fragments = [
        "it",
        "'s",
        "'",
        "ΟΔΟΣ",
        "İ",
        "e",
        "\u0301",
        "漢字",
        "😀",
        "12",
        "!?",
        "<|endoftext|>",
    ]
    fragments += [
        " ",
        " ",
        "\n",
        "\t",
        "\x0b",
        "\x0c",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\0",
    ]
    rng = random.Random(5)
    path = vocabulary_path(name)
    encoder = WordEncoder(Path(path).read_bytes(), cache_bytes=30_000)
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(200)
        ]
        assert encoder.encode(pa.array(["cut off", *texts])[1:]) == reference_token_ids(
            path, texts
        )


def test_packing_preserves_all_tokens_of_edge_case_documents(spark, tokenizer_path):
    values = [(1, None), (2, ""), (3, "a " * 15), (4, "a " * 16), (None, "no id")]
    values += [(5, "twice"), (5, "twice"), (6, "long words follow " * 20_000)]
    documents = add_conflicting_columns(
        make_documents_df(spark, values), "piece", "length", "token_ids"
    )
    pieces = tokenize_into_pieces(documents, tokenizer_path, capacity=16)
    packed = with_placement(
        add_conflicting_columns(pieces, "_row", "row", "item", "offset"), capacity=16
    )
    ids_with_eos = [
        ids + bytes(4)
        for ids in reference_token_ids(tokenizer_path, [t or "" for _, t in values])
    ]
    expected = Counter(
        (doc_id, ids[offset : offset + 64])
        for (doc_id, _), ids in zip(values, ids_with_eos, strict=True)
        for offset in range(0, len(ids), 64)
    )
    unpacked = Counter(
        (doc_id, row.token_ids[4 * start : 4 * end])
        for row in assemble_sequences(packed).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 16], strict=True
        )
    )
    assert unpacked == expected
    assert rows(packed.select("_row", "row").distinct()) == [("own _row", "own row")]


def test_handles_empty_input(spark, tokenizer_path):
    assert (
        with_placement(
            tokenize_into_pieces(make_documents_from_texts(spark, []), tokenizer_path)
        ).count()
        == 0
    )


def test_query_matches_global_best_fit_packing(
    spark, medium_data, corpus, tokenizer_path
):
    result = queries.packed_pieces(spark, medium_data)
    encoded = reference_token_ids(
        tokenizer_path, [row["text"] for row in corpus.values()]
    )
    expected = sorted(
        (doc_id, offset // 8192, offset // 4, len(piece) // 4, zlib.crc32(piece))
        for doc_id, ids in zip(corpus, encoded, strict=True)
        for offset in range(0, len(ids) + 4, 8192)
        for piece in [(ids + bytes(4))[offset : offset + 8192]]
    )
    assert rows(result, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    loads = get_validated_bin_loads(rows(result, "sequence_id", "offset", "length"))
    assert loads == reference_best_fit([piece[3] for piece in expected], 2048)
