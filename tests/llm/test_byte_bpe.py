import base64
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken

from cowatch.llm import queries
from cowatch.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    with_decoded_bytes,
    with_token_ids,
)
from cowatch.llm.workers import vocabulary_path
from tests.llm.support import (
    make_documents_df,
    make_documents_from_texts,
    add_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, rows


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def plain(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("chunk_chars", [1, 3, 10])
def test_chunking_does_not_change_token_ids(ranks_path, plain, chunk_chars):
    fragments = [
        "it",
        "'s",
        "'",
        "ll",
        "é",
        "\u0301",
        "漢字",
        "。",
        "😀",
        "12",
        "!",
        "<|endoftext|>",
    ]
    fragments += [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\0",
    ]
    rng = random.Random(6)
    codec = Codec(Path(ranks_path).read_bytes())
    for _ in range(1500):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        assert codec.encode(text, chunk_chars).tolist() == plain.encode_ordinary(
            text
        ), text


def test_edge_case_documents_round_trip_losslessly(spark, ranks_path):
    values = [(None, "no id"), (1, None), (2, ""), (3, "twice"), (3, "twice")]
    values += [
        (4, "wörter 😀\n" * 50_000),
        (5, " " * 1_200_000 + "x"),
        (6, "a" * 200_000),
    ]
    documents = add_conflicting_columns(
        make_documents_df(spark, values), "token_ids", "decoded"
    )
    decoded = with_decoded_bytes(with_token_ids(documents, ranks_path), ranks_path)
    assert rows(decoded, "doc_id", "decoded") == [
        (i, (text or "").encode()) for i, text in values
    ]
    assert (
        with_token_ids(make_documents_from_texts(spark, []), ranks_path).collect() == []
    )


def test_decoding_returns_raw_bytes_or_null(spark, ranks_path, plain):
    partial_utf8_token = plain.encode_single_token(b"\xc3")
    token_id_lists = [[partial_utf8_token], [], None, [1, None], [-1], [10**6]]
    encoded = make_df(
        spark, "n int, token_ids array<int>", list(enumerate(token_id_lists))
    )
    decoded = rows(with_decoded_bytes(encoded, ranks_path), "n", "decoded")
    assert [content for _, content in decoded] == [b"\xc3", b"", None, None, None, None]


def test_query_matches_tiktoken_and_encodes_once(spark, medium_data, corpus, plain):
    result = queries.byte_bpe_round_trip(spark, medium_data)
    assert get_physical_plan(result).count(
        "encode("
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert rows(result) == sorted(
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for doc_id, row in corpus.items()
        for ids in [plain.encode_ordinary(row["text"])]
    )
