"""Jobs that validate and merge input, quarantining rejected records in ``<output>.rejected``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.operators.histories import explode_histories, upsert_histories
from cowatch.operators.ranking import classify_scores
from cowatch.operators.ratings import (
    merge_rating_sources,
    invalid_ratings,
    valid_ratings,
)
from cowatch.plans.workspace import materialize
from cowatch.sources.block_files import read_rating_blocks
from cowatch.sources.folders import require_absent
from cowatch.sources.history_files import read_histories, write_histories
from cowatch.sources.lines import ParseResult, union_rejected, file_name, quarantine
from cowatch.sources.rating_files import read_ratings
from cowatch.sources.score_files import read_scores
from cowatch.sources.tables import read_table
from cowatch.sources.title_files import read_titles


def ingest_ratings(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    strict: bool = False,
    keep_lines: bool = False,
) -> None:
    """Load rating files into a typed table.

    With ``strict``, the first invalid line fails the job before anything is written. With
    ``keep_lines``, each row also includes its raw input line.
    """
    require_absent(spark, output_path)
    ratings = read_ratings(spark, ratings_path)
    quarantine(ratings.rejected, output_path, strict)
    table = ratings.accepted if keep_lines else ratings.accepted.drop("line")
    table.write.parquet(output_path)


def ingest_titles(spark: SparkSession, titles_path: str, output_path: str) -> None:
    """Load the titles file into a table with one title per movie."""
    require_absent(spark, output_path)
    titles = read_titles(spark, titles_path)
    quarantine(titles.rejected, output_path)
    titles.accepted.write.parquet(output_path)


def consolidate_sources(
    spark: SparkSession,
    table_path: str,
    blocks_path: str,
    ratings_path: str,
    histories_path: str,
    output_path: str,
) -> None:
    """Merge a ratings table with block, rating and history files, in that order of precedence."""
    require_absent(spark, output_path)
    table = read_table(spark, "ratings", table_path)
    row_json = F.to_json(F.struct(*table.columns)).alias("line")
    histories = read_histories(spark, histories_path)
    sources = {
        "ratings": ParseResult(
            valid_ratings(table),
            invalid_ratings(table).select(file_name(), row_json, "status"),
        ),
        "blocks": read_rating_blocks(spark, blocks_path),
        "lines": read_ratings(spark, ratings_path),
        "histories": ParseResult(
            explode_histories(histories.accepted), histories.rejected
        ),
    }
    rejected = (
        s.rejected.withColumn("source", F.lit(name)) for name, s in sources.items()
    )
    quarantine(reduce(DataFrame.unionByName, rejected), output_path)
    merge_rating_sources(
        {name: s.accepted for name, s in sources.items()}
    ).write.parquet(output_path)


def merge_history_files(
    spark: SparkSession, histories_path: str, ratings_path: str, output_path: str
) -> DataFrame:
    """Upsert a batch of rating files into existing histories and write one line per user.

    Returns the merged histories, with per-user counts of ``added`` and ``changed`` movies.
    """
    require_absent(spark, output_path)
    histories = read_histories(spark, histories_path)
    new_ratings = read_ratings(spark, ratings_path)
    quarantine(union_rejected(histories, new_ratings), output_path)
    merged = materialize(upsert_histories(histories.accepted, new_ratings.accepted))
    write_histories(merged, output_path)
    return merged


def screen_scores(
    spark: SparkSession, scores_path: str, histories_path: str, output_path: str
) -> DataFrame:
    """Classify saved scores against history files and write a table partitioned by ``verdict``.

    The verdict is ``kept`` if the movie can be recommended, ``seen`` if it is already in the user's
    history, or ``unknown_user`` if the user has no history. Returns the written table.
    """
    require_absent(spark, output_path)
    scores = read_scores(spark, scores_path)
    histories = read_histories(spark, histories_path)
    quarantine(union_rejected(scores, histories), output_path)
    classified = classify_scores(scores.accepted, explode_histories(histories.accepted))
    classified.write.partitionBy("verdict").parquet(output_path)
    return spark.read.schema(classified.schema).parquet(output_path)
