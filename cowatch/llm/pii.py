"""PII detection and redaction using built-in Spark functions, without a shuffle.

For each kind of PII, a regular expression finds candidate spans, a validator checks them, and
nearby context words raise or lower each span's confidence score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.functions.arrays import let
from cowatch.llm import checksums
from cowatch.llm.spans import redact, running_sums, with_text_slicer
from cowatch.llm.texts import sanitized_text

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
MIN_SCORE = 0.5
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.25
CONTEXT_BEFORE = 48
CONTEXT_AFTER = 24


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Every ``pattern`` match must contain one of ``marks``."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting: Sequence[str]
    opposing: Sequence[str]
    marks: str = "0-9"


# Context words that suggest a card number, a phone number or a non-personal identifier.
CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "karte",
    "tarjeta",
)
PHONE_WORDS = (
    "phone",
    "call",
    "mobile",
    "fax",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "part", "sku", "isbn")

# Quantifiers are possessive and anchored to the start of a run. They match the same text as the
# greedy forms, but avoid rescanning a long run from every position or overflowing the stack.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
DIGIT_SEQUENCE = r"[0-9](?:[ -]?[0-9]){12,}+"
INTERNATIONAL_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
CARD_LAYOUT = (
    r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
)
# A card number next to other digits (e.g. an expiry date), so the full sequence fails the checksum.
CARD_IN_DIGIT_SEQUENCE = (
    rf"(?<![0-9])(?:{CARD_LAYOUT}(?=[ -][0-9])|(?<=[0-9][ -]){CARD_LAYOUT}(?![0-9]))"
)
SOCIAL_SECURITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
ROUTING = r"\b[0-9]{9}\b"
NATIONAL_PHONE = (
    r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
)

# These base scores are high enough to stay above MIN_SCORE even with the context penalty.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        EMAIL,
        F.isnotnull,
        0.9,
        ("email", "mail", "contact"),
        ("placeholder",),
        marks="@",
    ),
    Recognizer(
        "ip",
        IP_ADDRESS,
        checksums.is_ip_address,
        0.8,
        ("ip", "host", "client"),
        ("version",),
    ),
    Recognizer(
        "card", DIGIT_SEQUENCE, checksums.is_card_number, 0.8, CARD_WORDS, SERIAL_WORDS
    ),
    Recognizer(
        "phone",
        INTERNATIONAL_PHONE,
        checksums.is_phone_number,
        0.8,
        PHONE_WORDS,
        SERIAL_WORDS,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban", IBAN, checksums.is_iban, 0.8, ("iban", "bank", "account"), SERIAL_WORDS
    ),
    Recognizer(
        "pan",
        CARD_IN_DIGIT_SEQUENCE,
        checksums.is_card_number,
        0.55,
        CARD_WORDS,
        SERIAL_WORDS,
    ),
    Recognizer(
        "ssn",
        SOCIAL_SECURITY,
        checksums.is_social_security_number,
        0.55,
        ("ssn", "social security"),
        SERIAL_WORDS,
    ),
    Recognizer(
        "routing",
        ROUTING,
        checksums.is_routing_number,
        0.3,
        ("routing", "aba"),
        SERIAL_WORDS,
    ),
    Recognizer(
        "tel", NATIONAL_PHONE, checksums.is_phone_number, 0.3, PHONE_WORDS, SERIAL_WORDS
    ),
)


def with_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``personal_data``: the ``kind``, ``start``, ``end`` and ``score`` of each PII span.

    Spans are ordered by recognizer, then by start. Spans of the same kind never overlap, and a
    rejected candidate is not retried as a shorter match. Null or empty text yields no spans.
    """
    spans = personal_data(sanitized_text(), min_score, recognizers)
    return documents.withColumn("personal_data", spans)


def redact_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, preserving all rows and other columns.

    Text without PII is unchanged, and null text stays null.
    """

    def redact_text(text: Column) -> Column:
        return let(
            personal_data(text, min_score, recognizers),
            lambda spans: redact(text, spans),
        )

    return documents.withColumn(
        "text", F.when(F.isnotnull("text"), let(sanitized_text(), redact_text))
    )


def personal_data(
    text: Column, min_score: float, recognizers: Sequence[Recognizer]
) -> Column:
    """Return the validated PII spans in ``text`` that score at least ``min_score``."""
    # A cheap prefilter skips all recognizers for text that has none of their required characters.
    prefilter_pattern = (
        f"[{''.join(sorted({recognizer.marks for recognizer in recognizers}))}]"
    )

    def find_spans(text_col: Column) -> Column:
        valid_spans = F.concat(
            *(_find_valid_spans(text_col, recognizer) for recognizer in recognizers)
        )
        return F.when(text_col.rlike(prefilter_pattern), valid_spans).otherwise(
            F.array().cast(SPANS_TYPE)
        )

    return F.filter(let(text, find_spans), lambda span: span.score >= min_score)


def _find_valid_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's valid spans. Offsets are computed only if there is a valid match."""

    def build_spans(matches: Column, slice_text: Callable) -> Column:
        gaps = F.slice(F.split(text, recognizer.pattern), 1, F.size(matches))
        end_offsets = running_sums(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )

        def build_span(match: Column, end: Column) -> Column:
            start = end - F.length(match)
            left_context = slice_text(
                F.greatest(start - CONTEXT_BEFORE, F.lit(0)), start
            )
            context = F.concat_ws(
                " ", left_context, slice_text(end, end + CONTEXT_AFTER)
            )
            fields = F.struct(
                F.lit(recognizer.kind),
                start,
                end,
                _score_with_context(context, recognizer),
            )
            return F.when(recognizer.is_valid(match), fields)

        return F.filter(
            F.zip_with(matches, end_offsets, build_span), lambda span: span.isNotNull()
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda matches: F.when(
            F.exists(matches, lambda match: recognizer.is_valid(match)),
            with_text_slicer(
                text, lambda slice_text: build_spans(matches, slice_text)
            ).cast(SPANS_TYPE),
        ).otherwise(F.array().cast(SPANS_TYPE)),
    )


def _score_with_context(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    adjustment = CONTEXT_BOOST * contains_any(
        recognizer.supporting
    ) - CONTEXT_PENALTY * contains_any(recognizer.opposing)
    return F.round(
        F.greatest(F.least(recognizer.score + adjustment, F.lit(1.0)), F.lit(0.0)), 2
    )
