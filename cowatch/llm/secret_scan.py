"""Detect credentials in text and code by their low compressibility.

Identifiers, words and placeholders repeat their context or common programming vocabulary, so they
add few bytes to a compressed text, whereas a generated secret barely compresses. A string's
*novelty* is the number of bytes it adds per character when zstandard, primed with a dictionary of
identifiers, compresses it after its context. A string that follows a sensitive word is reported if
its novelty is close to that of a random string with the same length, alphabet and context. Matches
of a few regex rules are reported regardless of novelty.
"""

import random
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.llm.spans import redact
from cowatch.llm.texts import sanitized_text
from cowatch.llm.workers import prepare_workers

# Regex rules for credential assignments, access key ids and long hex strings.
RULES = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
MIN_ASSIGNED_CHARS = 6
NOVEL = "novel"

# Keywords and identifier suffixes that often precede a credential.
SENSITIVE_WORDS = (
    "auth authorization bearer cookie credential key passphrase passwd password private pwd "
    "secret session signature token"
).split()
SENSITIVE = re.compile(rf"(?i:{'|'.join(SENSITIVE_WORDS)})s?(?![a-z])", re.ASCII)
SENSITIVE_WINDOW_CHARS = 40
CANDIDATE = re.compile(
    r"[A-Za-z0-9+/_][A-Za-z0-9+/_.~!@#$%^&*-]{14,}[A-Za-z0-9+/_]={0,2}"
)
# Lines end at a literal newline or an escaped one, as in a JSON string.
LINE = re.compile(r"(.*?)(?:\r?\n|(?:\\r)?\\n|\Z)")
# Prefix and suffix of a value on its own line: indentation, quotes, bullets, comments, etc.
OPENING = re.compile(r"""(?:[^\w+/]|\+(?=\s*["']))*(?:[bru]["'](?=[\w+/]))?""")
CLOSING = re.compile(r"[^\w:=({\[]*?(?:\Z|\s#|\s//)")
# The last line of a wrapped value can be too short to match CANDIDATE.
REMAINDER = re.compile(
    rf"[A-Za-z0-9+/_][A-Za-z0-9+/_-]{{0,14}}={{0,2}}(?={CLOSING.pattern})"
)
ARMOR_HEADER = re.compile(r"\W*(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash): ")

# Common identifier and placeholder fragments used to seed the compression dictionary.
COMMON_WORDS = (
    "access account address admin application authentication buffer cache callback certificate "
    "changeme client config configuration connection context controller create database default "
    "development directory encryption environment error example exception factory file function "
    "generate get handler header here identifier index input instance internal length local "
    "localhost manager message method name number object options output parameter path placeholder "
    "production property provider public redacted refresh replace request resource response result "
    "server service settings storage string test timeout update user username validate value "
    "variable version your 0123456789 abcdefghijklmnopqrstuvwxyz"
).split()
# Multi-word identifiers, e.g. snake_case or camelCase. Generated secrets don't match this pattern,
# so a frequently copied secret can't enter the dictionary and evade detection.
IDENTIFIER = r"(?<!\w)[A-Za-z][a-z]{1,15}+(?:[_A-Z][a-z]{2,15}+){1,5}+(?!\w)"
DICTIONARY_SIZE = 2000
CONTEXT_CHARS = 256
COMPRESSION_LEVEL = 15
# Fraction of the random-string baseline, which drops with length as coding overhead is amortized.
MIN_NOVELTY = 0.75
# Out-of-dictionary words compress poorly, so identifiers and paths need a higher threshold.
MIN_NOVELTY_OF_WORDS = 0.9
WORDS = re.compile(
    r"(?:(?:[A-Z]?[a-z]{2,15}(?![a-z])|[A-Z]{2,15}(?![A-Za-z]))[0-9]{0,3}|[\W_])+"
)
RANDOM_DRAWS = 5
# Typical secret alphabets, ignoring case and punctuation, smallest first.
ALPHABETS = (
    string.digits,
    string.digits + "abcdef",
    string.ascii_lowercase,
    string.digits + string.ascii_lowercase,
)
# Fraction of a candidate its alphabet must cover, so a prefix like "sk_live_" doesn't widen it.
ALPHABET_SHARE = 0.9
# Signature segment of a signed token such as a JWT, which is random even if the claims are not.
SIGNATURE = re.compile(r"\.((?=[A-Za-z_-]*[0-9-])[A-Za-z0-9_-]{43,})=*$")
SECRETS_TYPE = (
    "array<struct<kind string, start int, end int, value_start int, novelty double>>"
)


class Secret(NamedTuple):
    """A detected span in code points. The credential runs from ``value_start`` to ``end``."""

    kind: str
    start: int
    end: int
    value_start: int
    novelty: float


class SecretScanner:
    """Scans texts for secrets one at a time, reusing a dictionary-primed compressor."""

    def __init__(
        self, identifiers: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
    ):
        # Matches near the dictionary's end are cheapest, so the most frequent identifier goes last.
        content = (
            "_".join([*COMMON_WORDS, *SENSITIVE_WORDS, *identifiers[::-1]])
            .encode()
            .lower()
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=COMPRESSION_LEVEL)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        )
        self._min_novelty = min_novelty

    def scan(self, text: str) -> list[Secret]:
        """Return the secrets in ``text`` sorted by start offset, breaking ties by rule order."""
        lowered = text.lower()
        has_keyword = any(word in lowered for word in SENSITIVE_WORDS)
        rule_secrets = [
            Secret(
                kind, *match.span(), match.start(1), self.novelty(text, *match.span(1))
            )
            for kind, rule in RULES.items()
            if has_keyword or kind != "assign"
            for match in rule.finditer(text)
            if len(match[1]) >= MIN_ASSIGNED_CHARS
        ]
        novel_secrets = list(self._novel(text, rule_secrets)) if has_keyword else []
        return sorted(rule_secrets + novel_secrets, key=lambda secret: secret.start)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a span adds to its context.

        Other occurrences of the span are removed from the context so repeated secrets are still
        detected. Case is ignored so identifiers match across naming conventions.
        """
        return self._novelty_after(_extract_context(text, start, end), text[start:end])

    def _novelty_after(self, context: bytes, candidate: str) -> float:
        compress = self._compressor.compress
        added_bytes = len(compress(context + candidate.encode().lower())) - len(
            compress(context)
        )
        return max(added_bytes, 0) / len(candidate)

    def _looks_random(self, text: str, start: int, end: int) -> bool:
        """Test a span against random strings in the same context, falling back to its signature."""
        candidate = text[start:end]
        context = _extract_context(text, start, end)
        baseline = fmean(
            self._novelty_after(context, sample)
            for sample in _generate_random_strings(candidate)
        )
        if WORDS.fullmatch(candidate):
            baseline *= MIN_NOVELTY_OF_WORDS / MIN_NOVELTY
        # Cap the baseline at one byte per character; anything above that is coding overhead.
        if self._novelty_after(context, candidate) >= self._min_novelty * min(
            baseline, 1
        ):
            return True
        signature = SIGNATURE.search(text, start, end)
        return bool(signature) and self._looks_random(text, *signature.span(1))

    def _novel(self, text: str, known_secrets: list[Secret]) -> Iterator[Secret]:
        reported_mask = bytearray(len(text))
        for secret in known_secrets:
            reported_mask[secret.start : secret.end] = b"\1" * (
                secret.end - secret.start
            )
        for spans in _find_sensitive_values(text):
            new_spans = [
                (start, end) for start, end in spans if 0 in reported_mask[start:end]
            ]
            if new_spans and any(self._looks_random(text, *span) for span in spans):
                for start, end in new_spans:
                    yield Secret(
                        NOVEL, start, end, start, self.novelty(text, start, end)
                    )


def common_identifiers(documents: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """Return the top ``size`` identifiers by document frequency, breaking ties by name."""
    identifiers = F.array_distinct(
        F.regexp_extract_all(sanitized_text(), F.lit(IDENTIFIER), 0)
    )
    counts = (
        documents.select(F.explode(identifiers).alias("name")).groupBy("name").count()
    )
    return [name for name, _ in counts.orderBy(F.desc("count"), "name").take(size)]


def with_secrets(
    documents: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Add ``secrets``, an array of :class:`Secret` structs, without a shuffle.

    ``identifiers`` primes the compressor; see :func:`common_identifiers`. A rule's span covers its
    full match, including the variable name of an assignment. Spans of the same kind never overlap.
    Null or empty texts have no spans, and a multiline value has one span per line.
    ``min_novelty`` is a fraction of the novelty of random strings.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf(SECRETS_TYPE)
    def scan_secrets(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(identifiers, min_novelty)
        field_types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
        secret_type = pa.struct(zip(Secret._fields, field_types, strict=True))
        return pa.array(
            [scanner.scan(text.as_py()) for text in texts], pa.list_(secret_type)
        )

    return documents.withColumn("secrets", scan_secrets(sanitized_text()))


def redact_secrets(scanned: DataFrame) -> DataFrame:
    """Replace each of the ``secrets`` in ``text`` with its kind, keeping variable names."""
    spans = F.transform(
        "secrets", lambda secret: secret.withField("start", secret.value_start)
    )
    return scanned.withColumn(
        "text", F.when(F.isnotnull("text"), redact(sanitized_text(), spans))
    )


def _find_sensitive_values(text: str) -> Iterator[list[tuple[int, int]]]:
    """Yield each value in the scope of a sensitive word as a list of spans, one per line.

    The scope covers a short window on the same line, a candidate at the start of the next line,
    and consecutive lines that contain only a candidate. Blank lines and PEM headers don't end it.
    Equal-width lines and a shorter final line are grouped as one wrapped value, because individual
    lines of a key may be compressible.
    """
    spans: list[tuple[int, int]] = []
    in_scope = near_keyword = False
    for line in LINE.finditer(text):
        start, end = line.span(1)
        content_start = OPENING.match(text, start, end).end()
        if content_start == end:
            continue
        leading = CANDIDATE.match(text, content_start, end) if in_scope else None
        standalone = (
            leading if leading and CLOSING.match(text, leading.end(), end) else None
        )
        fragment = standalone or (
            REMAINDER.match(text, content_start, end) if spans else None
        )
        if spans and not (fragment and _is_continuation(spans, fragment[0])):
            yield spans
            spans, fragment = [], standalone
        if fragment:
            spans.append(fragment.span())
        for match in CANDIDATE.finditer(
            text, fragment.end() if fragment else start, end
        ):
            inherits_scope = (
                near_keyword
                and match.start() == content_start
                and not WORDS.fullmatch(match[0])
            )
            if inherits_scope or _follows_sensitive_word(text, match.start()):
                if not spans and CLOSING.match(text, match.end(), end):
                    spans = [match.span()]
                else:
                    yield [match.span()]
        extends_scope = standalone or (
            in_scope and ARMOR_HEADER.match(text, start, end)
        )
        in_scope = bool(extends_scope or SENSITIVE.search(text, start, end))
        near_keyword = in_scope and _follows_sensitive_word(text, end)
    if spans:
        yield spans


def _follows_sensitive_word(text: str, pos: int) -> bool:
    return bool(
        SENSITIVE.search(
            text[max(pos - SENSITIVE_WINDOW_CHARS, 0) : pos].rpartition("\n")[2]
        )
    )


def _is_continuation(spans: list[tuple[int, int]], fragment: str) -> bool:
    """Return whether ``fragment`` continues a wrapped value rather than being an identifier."""
    prev_width, last_width = (end - start for start, end in (spans[-2:][0], spans[-1]))
    # The first line can be shorter than the rest if it also contains the variable name.
    if last_width < prev_width or (len(fragment) > last_width and len(spans) > 1):
        return False
    if len(fragment) == last_width or not WORDS.fullmatch(fragment):
        return True
    # A base64 tail can look like a word, but makes the total length a multiple of four.
    total_length = sum(end - start for start, end in spans) + len(fragment)
    return total_length % 4 == 0 and (len(spans) > 1 or fragment.endswith("="))


def _extract_context(text: str, start: int, end: int) -> bytes:
    candidate = text[start:end]
    window_chars = CONTEXT_CHARS + len(candidate)
    before = text[max(start - window_chars, 0) : start].replace(candidate, "")[
        -CONTEXT_CHARS:
    ]
    after = text[end : end + window_chars].replace(candidate, "")[:CONTEXT_CHARS]
    return f"{after}\n{before}".encode().lower()


def _generate_random_strings(candidate: str) -> Iterator[str]:
    """Yield fixed-seed random strings with the candidate's length and case-folded alphabet."""
    punctuation = set(candidate).intersection(string.punctuation)
    counts = Counter(filter(str.isalnum, candidate.lower()))
    min_covered = ALPHABET_SHARE * counts.total()
    alphabet = next(
        chars for chars in ALPHABETS if sum(counts[c] for c in chars) >= min_covered
    )
    if candidate not in (candidate.lower(), candidate.upper()):
        # After folding mixed case, each letter is twice as likely as a digit.
        alphabet += alphabet.lstrip(string.digits)
    rng = random.Random(0)
    for _ in range(RANDOM_DRAWS):
        yield "".join(rng.choices([*alphabet, *sorted(punctuation)], k=len(candidate)))
