"""Queries that run the operators on a dataset directory, each taking ``(spark, data_dir)``.

Large outputs such as token ids are reported as digests, which makes runs easy to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.llm import byte_bpe, language_id, packing, pii, secret_scan
from cowatch.llm.embedding_dedup import find_near_duplicate_vectors
from cowatch.llm.sharding import with_shards
from cowatch.llm.simhash import find_near_duplicate_documents
from cowatch.llm.spans import format_spans
from cowatch.llm.texts import sanitized_text
from cowatch.llm.top_k import top_k_by_inner_product
from cowatch.llm.vectors import quantize
from cowatch.llm.workers import vocabulary_path

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
QUANTIZATION_SCALE = 256
QUERY_EVERY = 50
NEIGHBORS = 5
FOLDS = 4
HELD_OUT_FOLD = 2
SHARDS = 8


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the base kinds."""
    detections = pii.with_personal_data(read_documents(spark, data_dir))
    kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return detections.select(
        "doc_id", *_span_report_columns(F.col("personal_data"), kinds)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and ``kept`` flag."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    documents = read_documents(spark, data_dir)
    pieces = packing.tokenize_into_pieces(documents, vocabulary_path(PACKING_TOKENIZER))
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.with_placement(digests)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks_path = vocabulary_path(BYTE_RANKS)
    encoded = byte_bpe.with_token_ids(read_documents(spark, data_dir), ranks_path)
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_bpe.with_decoded_bytes(encoded, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches by inner product for every 50th id, after integer quantization."""
    vectors = read_embeddings(spark, data_dir)
    vectors = vectors.withColumn("embedding", quantize("embedding", QUANTIZATION_SCALE))
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return top_k_by_inner_product(queries, vectors, NEIGHBORS)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest for the fixed rules."""
    documents = read_documents(spark, data_dir)
    detections = secret_scan.with_secrets(
        documents, secret_scan.common_identifiers(documents)
    )
    return detections.select(
        "doc_id",
        *_span_report_columns(F.col("secrets"), list(secret_scan.RULES)),
        F.array_max("secrets.novelty").alias("max_novelty"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint (16 hex digits) and near-duplicate group."""
    groups = find_near_duplicate_documents(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the ``held_out`` fold."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    documents = read_documents(spark, data_dir)
    documents = documents.withColumn("held_out", fold.eqNullSafe(HELD_OUT_FOLD))
    profiles = language_id.learn_profiles(documents.filter(~F.col("held_out")))
    predictions = language_id.with_language(documents, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight stratified shards with equal row counts.

    Changing the shard count moves every shard boundary, so ``grown_shard`` is always null.
    """
    text_bytes = sanitized_text().cast("binary")
    return with_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def _span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
