"""Tests for the corpus pipeline stages. The email address and numbers are synthetic."""

import base64
import random
import string

import corpus_pipeline
from cowatch.llm import queries
from cowatch.plans.workspace import write_through
from tests.llm.support import (
    make_documents_df,
    make_documents_from_texts,
    add_conflicting_columns,
)
from tests.support import rows

SAMPLE_TEXT = (
    "The weather is fine, and they think that the other thing is with their brother."
)
OTHER_TEXT = (
    "Another brother went there with the others, and then the weather was better."
)


def iter_stage_outputs(spark, documents):
    for _, stage in corpus_pipeline.STAGES:
        documents = write_through(stage(spark, documents, ""))
        yield documents


def test_each_stage_processes_previous_stage_output(spark):
    pii_text = f"{OTHER_TEXT} Write to me@example.com or 10.1.2.3."
    long_text = f"{OTHER_TEXT} " * 3000
    values = [
        (1, None, "en"),
        (2, "", "en"),
        (3, "12 34", "en"),
        (4, "漢字"),
        (None, "the other"),
    ]
    values += [(5, SAMPLE_TEXT, "en"), (5, SAMPLE_TEXT, "en"), (6, SAMPLE_TEXT.upper())]
    values += [(7, pii_text), (8, long_text, "en")]
    documents = add_conflicting_columns(
        make_documents_df(spark, values), "score", "fingerprint", "_row", "length"
    )
    language_filtered, deduplicated, redacted, packed = iter_stage_outputs(
        spark, documents
    )
    assert (
        language_filtered.dtypes
        == deduplicated.dtypes
        == redacted.dtypes
        == documents.dtypes
    )
    assert [doc_id for (doc_id,) in rows(language_filtered, "doc_id")] == [
        None,
        5,
        5,
        6,
        7,
        8,
    ]
    assert [doc_id for (doc_id,) in rows(deduplicated, "doc_id")] == [None, 5, 7, 8]
    expected_texts = {
        None: "the other",
        5: SAMPLE_TEXT,
        7: f"{OTHER_TEXT} Write to <EMAIL> or <IP>.",
        8: long_text,
    }
    assert rows(redacted, "doc_id", "text", "n_chars") == [
        (i, t, len(t)) for i, t in expected_texts.items()
    ]
    assert rows(packed.filter("piece = 0"), "doc_id") == rows(deduplicated, "doc_id")
    assert (
        max(length for _, length in rows(packed.groupBy("sequence_id").sum("length")))
        == 2048
    )


def test_drops_unknown_languages_and_noise_but_keeps_short_texts(
    spark, medium_data, corpus
):
    rng = random.Random(1)
    # Random noise plus Finnish, Polish and Turkish sentences, all synthetic.
    unknown_texts = [
        *(
            "".join(rng.choices(string.ascii_lowercase + " " * 5, k=n))
            for n in (80, 400, 3000)
        ),
        base64.b64encode(rng.randbytes(600)).decode(),
        "Eilen illalla kävelimme järven rannalla ja katselimme, kuinka aurinko laski hitaasti.",
        "Wczoraj wieczorem poszliśmy nad jezioro i patrzyliśmy, jak słońce zachodzi za lasem.",
        "Dün akşam göl kıyısında yürüdük ve güneşin ormanın arkasında yavaşça batışını izledik.",
    ]
    values = [(-9, text, lang) for text in unknown_texts for lang in (None, "en")]
    values += [(-3, "the other"), (-2, "und"), (-1, "de la")]
    documents = queries.read_documents(spark, medium_data).unionByName(
        make_documents_df(spark, values)
    )
    filtered = corpus_pipeline.keep_known_languages(spark, documents, "")
    assert [doc_id for (doc_id,) in rows(filtered, "doc_id")] == [
        -3,
        -2,
        -1,
        *sorted(corpus),
    ]


def test_handles_empty_input(spark):
    assert [
        result.count()
        for result in iter_stage_outputs(spark, make_documents_from_texts(spark, []))
    ] == [0] * 4


def test_pipeline_removes_only_duplicates_from_corpus(spark, medium_data):
    packed = corpus_pipeline.run(spark, medium_data)
    components = queries.simhash_duplicates(spark, medium_data)
    assert rows(packed.filter("piece = 0"), "doc_id") == sorted(
        set(rows(components, "component_id"))
    )
