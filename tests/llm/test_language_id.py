import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cowatch.llm import language_id, queries
from cowatch.llm.language_id import (
    filter_identified_languages,
    learn_profiles,
    with_language,
)
from tests.llm.support import (
    make_documents_df,
    make_documents_from_texts,
    add_conflicting_columns,
)
from tests.support import rows

TRAINING_TEXTS = {
    "en": "The weather is fine, and they think that the other thing is with their brother.",
    "de": "Ich weiß nicht, ob die Schüler schon über die schöne Brücke gegangen sind!",
    "ru": "Сегодня хорошая погода, и мы пойдём гулять в большой парк у реки.",
}


def reference_ngram_profile(text, size):
    counts = Counter(
        f" {word} "[start : start + n]
        for word in re.findall(r"[^\W\d_]+", text.lower())
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    values = [
        (None, word, lang)
        for lang, text in TRAINING_TEXTS.items()
        for word in text.split()
    ]
    values += [(1, None, "en"), (2, "123", "digits"), (3, "unlabelled", None)]
    return learn_profiles(
        add_conflicting_columns(make_documents_df(spark, values), "gram", "n"), size=100
    )


def test_profiles_rank_ngrams_from_all_labelled_texts(profiles):
    assert profiles.ngrams == {
        lang: reference_ngram_profile(text, 100)
        for lang, text in TRAINING_TEXTS.items()
    }


@pytest.mark.parametrize(
    "text", ["the brothers", "SCHÖNE Schüler", "парк", "q", "their Brücke"]
)
def test_identify_minimizes_out_of_place_distance(profiles, text):
    text_profile = reference_ngram_profile(text, 100)
    distance, lang = min(
        (
            sum(
                abs(ngrams.index(g) - rank) if g in ngrams else 100
                for rank, g in enumerate(text_profile)
            ),
            lang,
        )
        for lang, ngrams in profiles.ngrams.items()
    )
    assert profiles.identify(text) == (
        lang,
        pytest.approx(1 - distance / len(text_profile) / 100),
    )


@pytest.mark.parametrize("chunk_chars", [1, 2, 7])
def test_chunking_does_not_change_ngram_counts(chunk_chars):
    unchunked, chunked = (
        language_id.count_ngrams(TRAINING_TEXTS["de"], n) for n in (1000, chunk_chars)
    )
    assert [array.tolist() for array in chunked] == [
        array.tolist() for array in unchunked
    ]


def test_handles_edge_case_rows_and_scans_long_text_in_full(spark, profiles):
    long_text = TRAINING_TEXTS["en"] * 2_000 + TRAINING_TEXTS["ru"] * 20_000
    values = [
        (None, "the other"),
        (1, None),
        (2, ""),
        (3, "1 ² _ \u0301"),
        *[(4, "schön")] * 2,
    ]
    documents = add_conflicting_columns(
        make_documents_df(spark, [*values, (5, long_text), (6, "漢字")]), "score"
    )
    assert rows(
        with_language(documents, profiles), "doc_id", "lang_pred", F.col("score") > 0
    ) == [
        (None, "en", True),
        *[(doc_id, "und", False) for doc_id in (1, 2, 3)],
        *[(4, "de", True)] * 2,
        (5, "ru", True),
        (6, "de", False),
    ]
    filtered = rows(filter_identified_languages(documents, profiles), "doc_id", "score")
    assert filtered == [(doc_id, "own score") for doc_id in (None, 4, 4, 5)]


def test_handles_empty_training_set(spark):
    empty_profiles = learn_profiles(make_documents_from_texts(spark, []))
    documents = make_documents_from_texts(spark, ["word", "1"])
    assert (
        rows(with_language(documents, empty_profiles), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert rows(filter_identified_languages(documents, empty_profiles), "text") == [
        ("word",)
    ]
    assert (
        with_language(make_documents_from_texts(spark, []), empty_profiles).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_data, corpus, tmp_path):
    held_out_ids = {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_label = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    documents = queries.read_documents(spark, medium_data).withColumn(
        "lang", masked_label
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert len(predictions) == len(corpus)
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    assert all(row.lang_pred != "xx" and 0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == corpus[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
