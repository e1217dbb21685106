"""End-to-end jobs that turn ratings into a published model or recommendation lists."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.fields import format_title_score
from cowatch.jobs.inputs import read_valid_ratings
from cowatch.operators.matrix import build_cooccurrence, normalize
from cowatch.operators.ranking import (
    LIST_SIZE,
    attach_titles,
    collect_recommendation_lists,
    top_n,
)
from cowatch.operators.ratings import count_ratings, invalid_ratings, valid_ratings
from cowatch.operators.recommend import TITLED_LIST_COLUMNS, recommend
from cowatch.operators.scoring import score_candidates, scoring_model
from cowatch.sources.block_files import read_rating_blocks
from cowatch.sources.folders import is_complete, replace_folder, require_absent
from cowatch.sources.lines import quarantine
from cowatch.sources.score_files import write_report
from cowatch.sources.tables import read_table
from cowatch.sources.title_files import read_titles

logger = logging.getLogger(__name__)


def publish_model(spark: SparkSession, ratings_path: str, output_path: str) -> None:
    """Write the co-occurrence matrix as a table, with candidate totals and normalized weights."""
    require_absent(spark, output_path)
    ratings = read_valid_ratings(spark, ratings_path)
    normalize(build_cooccurrence(count_ratings(ratings))).write.parquet(output_path)


def recommend_from_table(
    spark: SparkSession,
    ratings_path: str,
    titles_path: str,
    output_path: str,
    n: int = LIST_SIZE,
    round_terms: bool = True,
) -> None:
    """Write each user's top unseen movies, with titles, from a ratings table and a titles file."""
    require_absent(spark, output_path)
    ratings = read_table(spark, "ratings", ratings_path)
    titles = read_titles(spark, titles_path)
    rejected = invalid_ratings(ratings).unionByName(
        titles.rejected, allowMissingColumns=True
    )
    quarantine(rejected, output_path)
    recommend(valid_ratings(ratings), titles.accepted, n, round_terms).write.parquet(
        output_path
    )


def recommend_from_blocks(
    spark: SparkSession,
    blocks_path: str,
    titles_path: str,
    work_path: str,
    n: int = LIST_SIZE,
    strict: bool = False,
) -> None:
    """Run the full pipeline from raw block files to the report, resuming an interrupted run.

    The ``ratings``, ``histories``, ``matrix`` and ``scores`` tables are written under ``work_path``
    unless already complete. ``recommendations`` and the text ``report`` depend on ``n`` and the
    titles, so every run overwrites them. New block files require a new work directory.
    With ``strict``, an invalid line fails the run and leaves any existing report unchanged.
    """

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{work_path}/{name}"
        if is_complete(spark, path):
            logger.info("stage %s is complete, skipping it", name)
        else:
            replace_folder(spark, path, build().write.parquet)
        return spark.read.parquet(path)

    def parse_blocks() -> DataFrame:
        parsed = read_rating_blocks(spark, blocks_path)
        quarantine(parsed.rejected, f"{work_path}/ratings", strict)
        return parsed.accepted

    recommendations_path = f"{work_path}/recommendations"
    report_path = f"{work_path}/report"
    titles = read_titles(spark, titles_path)
    quarantine(titles.rejected, recommendations_path, strict)
    ratings = run_stage("ratings", parse_blocks)
    histories = run_stage("histories", lambda: count_ratings(ratings))
    matrix = run_stage("matrix", lambda: build_cooccurrence(histories))
    scores = run_stage(
        "scores", lambda: score_candidates(histories, scoring_model(matrix))
    )

    recommendations = attach_titles(top_n(scores, n), titles.accepted).select(
        *TITLED_LIST_COLUMNS
    )
    replace_folder(spark, recommendations_path, recommendations.write.parquet)
    entries = spark.read.parquet(recommendations_path).withColumn(
        "entry", format_title_score(F.col("title"), F.col("score"))
    )
    write_report(collect_recommendation_lists(entries, "entry"), report_path)
