"""Language identification using n-gram rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a text or a language. Each document is assigned
the language whose profile has the smallest out-of-place distance to its own.
"""

import json
import sys
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.llm.texts import sanitized_text
from cowatch.llm.workers import prepare_workers
from cowatch.plans.ordering import top_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 500
# A text must reach this fraction of the median score for its language and length. Sharing only the
# alphabet scores about a third of the median, and a mix of two known languages about two thirds.
MIN_FRACTION_OF_MEDIAN = 0.5
# Fallback threshold for languages without labelled texts. Below it, almost no common n-grams match.
MIN_SCORE = 0.2
NUM_LENGTH_BUCKETS = 32
CHUNK_CHARS = 256 * 1024
# Bits per code point when packing an n-gram of up to three code points into one integer.
CODE_BITS = 21
CODE_MASK = 2**CODE_BITS - 1
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams, most frequent first. A missing n-gram has rank penalty ``size``."""

    ngrams: Mapping[str, Sequence[str]]
    size: int = PROFILE_SIZE

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        if not self.ngrams or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        languages, vocabulary, ranks = self._table
        grams, counts = count_ngrams(text)
        profile = grams[
            np.argsort(-counts, kind="stable")[: min(DOCUMENT_PROFILE_SIZE, self.size)]
        ]
        indices = np.minimum(np.searchsorted(vocabulary, profile), len(vocabulary) - 1)
        language_ranks = ranks.take(indices, axis=1)
        is_known = (vocabulary[indices] == profile) & (language_ranks >= 0)
        penalties = np.where(
            is_known, np.abs(language_ranks - np.arange(len(profile))), self.size
        )
        distances = penalties.sum(axis=1)
        nearest = distances.argmin()
        return languages[nearest], float(
            1 - distances[nearest] / (len(profile) * self.size)
        )

    @cached_property
    def _table(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The sorted languages, sorted n-gram vocabulary and rank matrix (-1 where missing)."""
        languages = sorted(self.ngrams)
        packed = [
            np.array([*map(_pack_ngram, self.ngrams[name])], np.int64)
            for name in languages
        ]
        vocabulary = np.unique(np.concatenate(packed))
        ranks = np.full(
            (len(languages), len(vocabulary)), -1, np.min_scalar_type(-self.size)
        )
        for row, grams in zip(ranks, packed, strict=True):
            row[np.searchsorted(vocabulary, grams)] = np.arange(len(grams))
        return languages, vocabulary, ranks


def learn_profiles(documents: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Rank n-grams by frequency for each ``lang``, breaking ties by length, then code point order.

    Rows with no language or no letters are ignored. Counts are pre-aggregated within each task and
    then summed by language and n-gram, so a dominant language does not cause skew. More than
    ``MAX_LANGUAGES`` labels raise ``ValueError``, which bounds the data collected and broadcast.
    """
    prepare_workers(documents.sparkSession)
    counts = (
        documents.where(F.isnotnull("lang"))
        .select(F.col("lang").cast("string"), sanitized_text().alias("text"))
        .mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_per_group(counts, "lang", [F.desc("n"), "gram"], size)
    ngrams_by_lang = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram"))).gram
    )
    profiles = ngrams_by_lang.take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(
        {lang: [*map(_unpack_ngram, grams)] for lang, grams in profiles}, size
    )


def with_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the text.

    Ties go to the language that sorts first. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if there are no profiles.
    """
    prediction = _predict_language(documents.sparkSession, profiles)
    return documents.withColumns(
        {"lang_pred": prediction.lang, "score": prediction.score}
    )


def learn_min_scores(
    documents: DataFrame, profiles: LanguageProfiles
) -> dict[str, list[float]]:
    """Return the score threshold for each ``lang`` and log2 text length bucket.

    Thresholds are based on the median score of the labelled texts, which is robust to some noisy
    data. An empty bucket falls back to the nearest populated one, preferring the shorter on a tie.
    """
    if "lang" not in documents.columns:
        return {}
    lang = F.col("lang").cast("string")
    # Rounding bounds the distinct values the exact median tracks, regardless of the row count.
    score = F.round(_predict_language(documents.sparkSession, profiles).score, 3)
    medians = (
        documents.where(lang.isin(list(profiles.ngrams)))
        .select(
            lang.alias("lang"), _length_bucket().alias("length"), score.alias("score")
        )
        .groupBy("lang", "length")
        .agg(F.median(F.when(F.col("score") > 0, F.col("score"))))
    )
    medians_by_lang: dict[str, dict[int, float]] = {}
    for name, bucket, median in medians.collect():
        if median is not None:
            medians_by_lang.setdefault(name, {})[bucket] = median

    def get_threshold(scores: dict[int, float], bucket: int) -> float:
        return (
            MIN_FRACTION_OF_MEDIAN
            * scores[min(sorted(scores), key=lambda n: abs(n - bucket))]
        )

    return {
        name: [
            get_threshold(medians_by_lang[name], n) for n in range(NUM_LENGTH_BUCKETS)
        ]
        for name in medians_by_lang
    }


def filter_identified_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float | dict[str, list[float]] | None = None,
) -> DataFrame:
    """Keep the rows whose text is in one of the profiled languages, preserving all columns.

    ``min_score`` is a number or the result of :func:`learn_min_scores`. By default it is learned
    from the labelled rows of ``documents``. Pass it explicitly for unlabelled data, or the filter
    will drop little besides text in other scripts. If there are no profiles to compare against,
    all texts containing a letter are kept.
    """
    if not profiles.ngrams:
        return documents.where(sanitized_text().rlike(r"\p{L}"))
    prediction = _predict_language(documents.sparkSession, profiles)
    threshold = (
        learn_min_scores(documents, profiles) if min_score is None else min_score
    )
    if isinstance(threshold, dict):
        threshold_map = F.from_json(
            F.lit(json.dumps(threshold)), "map<string, array<double>>"
        )
        learned_threshold = F.get(
            F.try_element_at(threshold_map, prediction.lang), _length_bucket()
        )
        threshold = F.coalesce(learned_threshold, F.lit(MIN_SCORE))
    return documents.where(
        (prediction.lang != UNDETERMINED) & (prediction.score >= threshold)
    )


def count_ngrams(
    text: str, chunk_chars: int = CHUNK_CHARS
) -> tuple[np.ndarray, np.ndarray]:
    """Count the character 1- to 3-grams of lowercased words, padded with a space on each side.

    Returns the packed n-grams in ascending order, and their counts.
    """
    trigrams, trigram_counts = _count_trigrams(f" {text}  ", chunk_chars)
    bigrams, bigram_counts = _count_prefixes(trigrams, trigram_counts)
    unigrams, unigram_counts = _count_prefixes(bigrams, bigram_counts)
    within_word = np.concatenate(
        [
            unigrams != SPACE,
            bigrams != SPACE << CODE_BITS | SPACE,
            trigrams >> CODE_BITS & CODE_MASK != SPACE,
        ]
    )
    grams = np.concatenate([unigrams, bigrams, trigrams])
    return (
        grams[within_word],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[within_word],
    )


def _count_trigrams(text: str, chunk_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Count all character trigrams, processing the text in chunks."""

    def count_chunk(start: int) -> tuple[np.ndarray, np.ndarray]:
        chunk = text[start : start + chunk_chars + 2].encode("utf-32-le")
        codes = _build_lowercase_table().take(np.frombuffer(chunk, "<u4"))
        packed = (codes[:-2] << CODE_BITS | codes[1:-1]) << CODE_BITS | codes[2:]
        return np.unique(packed, return_counts=True)

    trigrams, counts = count_chunk(0)
    for chunk_trigrams, chunk_counts in map(
        count_chunk, range(chunk_chars, len(text) - 2, chunk_chars)
    ):
        trigrams, inverse = np.unique(
            np.append(trigrams, chunk_trigrams), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(np.int64)
    return trigrams, counts


def _count_prefixes(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of sorted n-grams that differ only in their last character."""
    prefixes = grams >> CODE_BITS
    starts = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]]))
    return prefixes[starts], np.add.reduceat(counts, starts)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map letter and combining mark code points to lowercase, and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    codes = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
        for c in characters
    )
    return np.fromiter(codes, np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, texts in batch.to_pandas().groupby("lang")["text"]:
            grams, counts = count_ngrams(" ".join(texts))
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
            )


def _predict_language(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    prepare_workers(spark)
    broadcast_profiles = spark.sparkContext.broadcast(profiles)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_profiles.value.identify(text.as_py()) for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    return identify(sanitized_text())


def _length_bucket() -> Column:
    return F.log2(F.greatest(F.length(sanitized_text()), F.lit(1))).cast("int")


def _pack_ngram(gram: str) -> int:
    return sum(ord(c) << CODE_BITS * i for i, c in enumerate(reversed(gram)))


def _unpack_ngram(packed: int) -> str:
    codes = (packed >> CODE_BITS * i & CODE_MASK for i in (2, 1, 0))
    return "".join(chr(code) for code in codes if code)
