"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous
stage. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.llm import language_id, packing, pii, simhash
from cowatch.llm.queries import PACKING_TOKENIZER, read_documents
from cowatch.llm.rows import unique_column_name
from cowatch.llm.workers import vocabulary_path
from cowatch.plans.workspace import scratch_path, write_through
from cowatch.session import get_session
from cowatch.sources.folders import require_absent


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language profile learned from the labelled documents.

    Texts that are null, empty or contain no letters are also dropped. A ``lang`` label is not
    required, and if no document has one, every text containing a letter is kept.
    """
    return language_id.filter_identified_languages(
        docs, language_id.learn_profiles(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near duplicates.

    Identical rows also count as duplicates, and all texts without words form a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed.

    No rows are dropped. Rows with no PII or a null text are unchanged.
    """
    original_col = unique_column_name(docs, "_original")
    redacted = pii.redact_personal_data(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and placement in a packed sequence.

    A null or empty text yields a single-token chunk. Duplicate rows are each packed.
    """
    chunks = packing.tokenize_into_pieces(docs, vocabulary_path(PACKING_TOKENIZER))
    return packing.with_placement(chunks.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_path: str | None = None) -> DataFrame:
    """Run all stages on a dataset's documents and return the output of the final stage.

    Each stage's output is written under its name in ``work_path``, which defaults to a path in the
    shared scratch directory.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = work_path or scratch_path(spark, "corpus")
    require_absent(spark, output_dir)
    for name, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--work-path", required=True, help="a new folder for each stage's result"
    )
    args = parser.parse_args()
    run(get_session(), args.data_dir, args.work_path)


if __name__ == "__main__":
    main()
