"""Queries that run the text-file jobs on a dataset's archived files and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.jobs import end_to_end, ingest, input_check, text_chain
from cowatch.operators.histories import seen_movies
from cowatch.operators.ranking import KEPT, SEEN, UNKNOWN_USER
from cowatch.plans.workspace import scratch_path
from cowatch.queries.dataset import Dataset
from cowatch.sources.history_files import history_line, parse_histories, read_histories
from cowatch.sources.lines import OK, quarantine_path
from cowatch.sources.matrix_files import matrix_line, read_cooccurrence
from cowatch.sources.score_files import read_scores, report_line, titled_score_line


def preprocess_rating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw block files, write the ratings out by movie and return them."""
    blocks_path = Dataset(spark, data_dir).text_folder("rating_blocks")
    return text_chain.preprocess_blocks(
        spark, blocks_path, scratch_path(spark, "ratings")
    )


def user_histories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one history line per user from the rating files."""
    output_path = scratch_path(spark, "histories")
    text_chain.build_histories(
        spark, Dataset(spark, data_dir).text_folder("rating_lines"), output_path
    )
    entry_count = F.size("history").cast("long").alias("entries")
    return read_histories(spark, output_path).accepted.select(
        "user_id", entry_count, history_line()
    )


def cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-occurrence matrix from the history files."""
    output_path = scratch_path(spark, "matrix")
    text_chain.build_matrix(
        spark, Dataset(spark, data_dir).text_folder("history_lines"), output_path
    )
    return read_cooccurrence(spark, output_path).accepted.select("*", matrix_line())


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the users in the rating files against the matrix saved from the history files."""
    dataset = Dataset(spark, data_dir)
    histories_path = dataset.text_folder("history_lines")
    ratings_path = dataset.text_folder("rating_lines")
    return read_scores(
        spark, _save_scores(spark, histories_path, ratings_path)
    ).accepted


def titled_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved scores for each user's unseen movies, with titles."""
    titled_scores = _save_titled_scores(
        Dataset(spark, data_dir), scratch_path(spark, "titled")
    )
    return titled_scores.select(
        "user_id", "movie_id", "title", "score", titled_score_line()
    )


def recommendation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one report line per user with their top five titles and scores."""
    titled_scores_path = scratch_path(spark, "titled")
    _save_titled_scores(Dataset(spark, data_dir), titled_scores_path)
    report = text_chain.build_report(
        spark, titled_scores_path, scratch_path(spark, "report")
    )
    return report.select("user_id", F.size("movies").alias("entries"), report_line())


def report_from_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report by running all four text jobs on the rating files alone."""
    dataset = Dataset(spark, data_dir)
    work_dir = scratch_path(spark, "chain")
    ratings_path = dataset.text_folder("rating_lines")
    titles_path = dataset.text_folder("title_lines")
    report = text_chain.recommend_from_rating_files(
        spark, ratings_path, titles_path, work_dir, compress=True
    )
    return report.select("user_id", F.size("movies").alias("entries"), report_line())


def recommend_from_raw_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable pipeline on the raw block files and return each user's top five movies."""
    dataset = Dataset(spark, data_dir)
    work_dir = scratch_path(spark, "chain")
    blocks_path = dataset.text_folder("rating_blocks")
    titles_path = dataset.text_folder("title_lines")
    end_to_end.recommend_from_blocks(spark, blocks_path, titles_path, work_dir)
    return spark.read.parquet(f"{work_dir}/recommendations")


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating line with its validation status and, if accepted, its parsed values."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "ratings")
    ingest.ingest_ratings(
        spark, dataset.path("rating_lines"), output_path, keep_lines=True
    )
    accepted = spark.read.parquet(output_path).withColumn("status", F.lit(OK))
    rejected = spark.read.parquet(quarantine_path(output_path))
    lines = accepted.unionByName(rejected, allowMissingColumns=True)
    return lines.select("line", "status", "user_id", "movie_id", "rating")


def check_text_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid line count and the first invalid line for each input text file."""
    dataset = Dataset(spark, data_dir)
    findings = input_check.check_inputs(
        spark,
        scratch_path(spark, "findings"),
        ratings_path=dataset.path("rating_lines"),
        blocks_path=dataset.path("rating_blocks"),
        histories_path=dataset.path("history_lines"),
        titles_path=dataset.path("title_lines"),
    )
    file_name = F.when(F.col("source") == "titles", "titles").otherwise(
        F.col("file_name")
    )
    return findings.withColumn("file_name", file_name)


def load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load titles deduplicated by movie, keeping the last occurrence in the titles file."""
    output_path = scratch_path(spark, "titles")
    ingest.ingest_titles(
        spark, Dataset(spark, data_dir).text_folder("title_lines"), output_path
    )
    return spark.read.parquet(output_path)


def load_seen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's seen movies from the history files."""
    return seen_movies(
        parse_histories(Dataset(spark, data_dir).table("history_lines")).accepted
    )


def split_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify scores as kept, seen or rejected using the history files, and summarize by user."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "screened")
    histories_path = dataset.text_folder("history_lines")
    scores_path = _save_scores(
        spark, histories_path, dataset.text_folder("rating_lines")
    )
    classified_scores = ingest.screen_scores(
        spark, scores_path, histories_path, output_path
    )
    verdict = F.col("verdict")
    return classified_scores.groupBy("user_id").agg(
        F.when(F.bool_or(verdict == UNKNOWN_USER), "rejected")
        .otherwise("known")
        .alias("status"),
        F.count("*").alias("scores"),
        F.count_if(verdict == SEEN).alias("seen"),
        F.count_if(verdict == KEPT).alias("kept"),
        F.max(F.when(verdict == KEPT, F.col("score"))).alias("best_score"),
    )


def consolidate_rating_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings from all four sources by user and movie, flagging conflicts."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "consolidated")
    ingest.consolidate_sources(
        spark,
        table_path=dataset.path("ratings"),
        blocks_path=dataset.text_folder("rating_blocks"),
        ratings_path=dataset.text_folder("rating_lines"),
        histories_path=dataset.text_folder("history_lines"),
        output_path=output_path,
    )
    return spark.read.parquet(output_path)


def merge_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating files into the histories and return one line per user."""
    dataset = Dataset(spark, data_dir)
    histories_path = dataset.text_folder("history_lines")
    ratings_path = dataset.text_folder("rating_lines")
    merged = ingest.merge_history_files(
        spark, histories_path, ratings_path, scratch_path(spark, "merged")
    )
    entry_count = F.size("history").cast("long").alias("entries")
    return merged.select("user_id", entry_count, "added", "changed", history_line())


def _save_scores(spark: SparkSession, histories: str, ratings: str) -> str:
    matrix_path = scratch_path(spark, "matrix")
    scores_path = scratch_path(spark, "scores")
    text_chain.build_matrix(spark, histories, matrix_path)
    text_chain.score_ratings(spark, matrix_path, ratings, scores_path, compress=True)
    return scores_path


def _save_titled_scores(dataset: Dataset, output_path: str) -> DataFrame:
    ratings_path = dataset.text_folder("rating_lines")
    histories_path = scratch_path(dataset.spark, "histories")
    scores_path = _save_scores(
        dataset.spark, dataset.text_folder("history_lines"), ratings_path
    )
    text_chain.build_histories(dataset.spark, ratings_path, histories_path)
    titles_path = dataset.text_folder("title_lines")
    return text_chain.title_candidates(
        dataset.spark,
        histories_path,
        titles_path,
        scores_path,
        output_path,
        compress=True,
    )
