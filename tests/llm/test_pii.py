"""Test PII handling against a reference regex scan. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from cowatch.llm import queries
from cowatch.llm.pii import redact_personal_data, with_personal_data
from tests.llm.support import (
    PYTHON_PLAN_MARKERS,
    make_documents_df,
    make_documents_from_texts,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, rows

VALID_CARD_NUMBER = "4111111111111111"


def digits(value):
    return [int(c) for c in value if c.isdigit()]


def passes_luhn(value):
    reversed_digits = digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts):
    scanned = with_personal_data(make_documents_from_texts(spark, texts))
    return [spans for _, spans in rows(scanned, "doc_id", "personal_data")]


def test_base_spans_match_reference_on_adversarial_texts(spark):
    fragments = [
        VALID_CARD_NUMBER,
        "a@b.co",
        "x.y",
        "@",
        "+1",
        "+",
        "(555)",
        "10.0.0.1",
        "255.",
        "256.",
        "0001.",
    ]
    fragments += [
        "123",
        "4111 1111-",
        "7",
        " ",
        " ",
        "-",
        ".",
        "_",
        "é",
        "😀",
        "\ufeff",
        "\n",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [
        "a@b.co_c@d.ef",
        "1.2.3.4.5.6.7.8",
        "1.2.3.99999999999",
        "0" * 30 + "1.2.3.4",
    ]
    for text, spans in zip(texts, collect_pii_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_PII_RULES
        ] == reference_pii_spans(text), text


def test_checksums_validate_candidate_matches(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": ["iban"],
        "GB83 WEST 1234 5698 7654 32": [],
        "DE89370400440532013000": ["iban"],
        "4111111111111112": [],
        f"{VALID_CARD_NUMBER} 1229": ["pan"],
        f"{VALID_CARD_NUMBER} {VALID_CARD_NUMBER}": ["pan", "pan"],
        "routing 123456780": ["routing"],
        "routing 123456781": [],
        "123-45-6789": ["ssn"],
        "666-45-6789": [],
    }
    kinds = [
        [span.kind for span in spans] for spans in collect_pii_spans(spark, list(cases))
    ]
    assert dict(zip(cases, kinds, strict=True)) == cases


def test_context_keywords_adjust_confidence_score(spark):
    cases = {
        f"see {VALID_CARD_NUMBER}": [0.8],
        f"VISA: {VALID_CARD_NUMBER}": [1.0],
        f"{VALID_CARD_NUMBER} is the order": [0.55],
        f"card{' ' * 60}{VALID_CARD_NUMBER}": [0.8],
        f"discard {VALID_CARD_NUMBER}": [0.8],
        "dial 202-555-0143": [],
        "😀 call 202-555-0143": [0.65],
        "part 123-45-6789": [],
    }
    scores = [
        [span.score for span in spans]
        for spans in collect_pii_spans(spark, list(cases))
    ]
    assert dict(zip(cases, scores, strict=True)) == cases


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        "😀 a@b.co,\ufeff10.0.0.1\ufeff!": "😀 <EMAIL>,\ufeff<IP>\ufeff!",
        f"x{VALID_CARD_NUMBER}@10.0.0.1 ok": "<EMAIL> ok",
        f"{VALID_CARD_NUMBER}+1 202 555 0143": "<CARD><PHONE>",
        "nothing in 2024": "nothing in 2024",
        "": "",
        None: None,
    }
    redacted = rows(
        redact_personal_data(make_documents_from_texts(spark, list(cases))),
        "doc_id",
        "text",
    )
    assert [text for _, text in redacted] == list(cases.values())


def test_long_runs_and_many_spans_do_not_hang_or_overflow(spark):
    runs = ["a" * 500_000, "1" * 500_000, "1 " * 250_000, "+1" + "(" * 500_000]
    texts = [*runs, "a@b" + ".c" * 250_000, "é a@b.co " * 30_000]
    redacted = rows(
        redact_personal_data(make_documents_from_texts(spark, texts)), "doc_id", "text"
    )
    assert [text for _, text in redacted] == [*runs, "<EMAIL>", "é <EMAIL> " * 30_000]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = make_documents_df(spark, [(None, "a@b.co"), (1, None), (1, None)])
    result = with_personal_data(
        add_conflicting_columns(documents, "personal_data", "start", "x")
    )
    assert rows(result, "doc_id", "start", F.size("personal_data")) == [
        (None, "own start", 1),
        *[(1, "own start", 0)] * 2,
    ]
    assert with_personal_data(make_documents_from_texts(spark, [])).count() == 0
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"\xff a@b.co").cast("string").alias("text")
    )
    assert rows(redact_personal_data(invalid_utf8_df)) == [("\ufffd <EMAIL>",)]


def test_query_matches_reference_without_python_udfs_or_shuffle(
    spark, medium_data, corpus
):
    result = queries.personal_data(spark, medium_data)
    assert not any(
        marker in get_physical_plan(result)
        for marker in (*PYTHON_PLAN_MARKERS, "Exchange")
    )
    reports = result.collect()
    assert len(reports) == len(corpus) and any(report.spans for report in reports)
    for report in reports:
        spans = reference_pii_spans(corpus[report.doc_id]["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            report.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert report.spans.startswith(serialized_spans)
        assert list(report[1:5]) == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PII_RULES
        ]
