"""The recommender as a pipeline of jobs that exchange data through text files.

Every job quarantines rejected lines in the table ``<output>.rejected``. With ``strict``, a rejected
line fails the job before it writes anything. All jobs except the report fail if their output
directory exists. Scores are many times larger than the ratings; ``compress`` writes them as
gzip files, which every job reads transparently.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cowatch.jobs.input_check import check_inputs
from cowatch.operators.histories import explode_histories, build_user_histories
from cowatch.operators.matrix import build_cooccurrence_from_histories
from cowatch.operators.ranking import (
    KEPT,
    LIST_SIZE,
    UNKNOWN_USER,
    attach_titles,
    collect_recommendation_lists,
    classify_scores,
    top_n,
)
from cowatch.operators.ratings import count_ratings
from cowatch.operators.scoring import score_movies, scoring_model
from cowatch.plans.batches import prefilter_top_n
from cowatch.plans.broadcast import broadcast_if_small
from cowatch.plans.workspace import materialize, write_through
from cowatch.sources.block_files import read_rating_blocks
from cowatch.sources.folders import sibling_path, replace_folder, require_absent
from cowatch.sources.history_files import read_histories, write_histories
from cowatch.sources.lines import (
    OK,
    ParseResult,
    union_rejected,
    project_by_status,
    quarantine,
    read_lines,
    split_by_status,
)
from cowatch.sources.matrix_files import read_cooccurrence, write_cooccurrence
from cowatch.sources.rating_files import read_ratings, write_ratings_by_movie
from cowatch.sources.score_files import (
    SCORE_FIELDS,
    TITLED_FIELDS,
    check_score_lines,
    check_titled_lines,
    write_report,
    write_scores,
    write_titled_scores,
)
from cowatch.sources.title_files import read_titles


def preprocess_blocks(
    spark: SparkSession, blocks_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Convert raw block files to ``user,movie,rating`` text files, partitioned by movie.

    Returns the ratings so that downstream steps can skip listing and parsing every partition.
    """
    require_absent(spark, output_path)
    ratings = read_rating_blocks(spark, blocks_path)
    quarantine(ratings.rejected, output_path, strict)
    write_ratings_by_movie(ratings.accepted, output_path)
    return ratings.accepted


def build_histories(
    spark: SparkSession, ratings_path: str, output_path: str, strict: bool = False
) -> None:
    """Group ratings by user and write one history line per user."""
    require_absent(spark, output_path)
    ratings = read_ratings(spark, ratings_path)
    quarantine(ratings.rejected, output_path, strict)
    write_histories(build_user_histories(ratings.accepted), output_path)


def build_matrix(
    spark: SparkSession, histories_path: str, output_path: str, strict: bool = False
) -> None:
    """Build and write the movie co-occurrence matrix from history lines."""
    require_absent(spark, output_path)
    histories = read_histories(spark, histories_path)
    quarantine(histories.rejected, output_path, strict)
    write_cooccurrence(
        build_cooccurrence_from_histories(histories.accepted), output_path
    )


def score_ratings(
    spark: SparkSession,
    matrix_path: str,
    ratings_path: str,
    output_path: str,
    round_terms: bool = True,
    strict: bool = False,
    compress: bool = False,
) -> None:
    """Multiply ratings by a saved matrix and write all scores, including already rated movies."""
    require_absent(spark, output_path)
    matrix = read_cooccurrence(spark, matrix_path)
    ratings = read_ratings(spark, ratings_path)
    quarantine(union_rejected(matrix, ratings), output_path, strict)
    model = scoring_model(materialize(matrix.accepted), symmetric=False)
    rating_counts = materialize(count_ratings(ratings.accepted))
    write_scores(score_movies(rating_counts, model, round_terms), output_path, compress)


def title_candidates(
    spark: SparkSession,
    histories_path: str,
    titles_path: str,
    scores_path: str,
    output_path: str,
    truncate_at_comma: bool = False,
    seen_as_ratings: bool = False,
    strict: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Filter seen movies out of saved scores, join the titles and write the result.

    With ``seen_as_ratings``, the histories path holds ``user,movie,rating`` lines. Scores of users
    without a history can't be filtered and go to ``<output>.unknown_users``. Returns the written
    rows with their movie ids, which the text output omits.
    """
    require_absent(spark, output_path)
    seen = _read_seen(spark, histories_path, seen_as_ratings)
    titles = read_titles(spark, titles_path, truncate_at_comma)
    # The scores are by far the largest input, so parse and join them once for all outputs.
    lines = project_by_status(
        check_score_lines(read_lines(spark, scores_path)), *SCORE_FIELDS
    )
    scores = split_by_status(
        write_through(classify_scores(lines, seen.accepted)), *SCORE_FIELDS, "verdict"
    )
    quarantine(union_rejected(seen, titles, scores), output_path, strict)

    unknown_user_scores, candidates = (
        scores.accepted.filter(F.col("verdict") == v) for v in (UNKNOWN_USER, KEPT)
    )
    unknown_users_path = sibling_path(output_path, "unknown_users")
    replace_folder(
        spark,
        unknown_users_path,
        lambda path: write_scores(unknown_user_scores, path, compress),
    )
    titled_scores = attach_titles(
        candidates.drop("verdict"), broadcast_if_small(titles.accepted)
    )
    write_titled_scores(titled_scores, output_path, compress)
    return titled_scores


def build_report(
    spark: SparkSession,
    titled_scores_path: str,
    report_path: str,
    n: int = LIST_SIZE,
    keep_all_up_to: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a report of each user's top-scoring titles, overwriting any existing report.

    Ties are broken by title. Returns the recommendation lists in the report.
    """
    max_rank = max(n, (keep_all_up_to or 0) + 1)
    candidate_lines = _prefilter_top_n_lines(
        read_lines(spark, titled_scores_path), max_rank
    )
    lines = project_by_status(check_titled_lines(candidate_lines), *TITLED_FIELDS)
    # Keep the rows that can affect a list in a single pass. Invalid lines are grouped by input
    # partition under a key that matches no user, where they tie at rank 1 and are all retained.
    lines = lines.withColumn(
        "group", F.coalesce("user_id", -1 - F.spark_partition_id())
    )
    rank = F.rank().over(Window.partitionBy("group").orderBy(F.desc("score"), "title"))
    is_top_ranked = F.col("place") <= max_rank
    top_lines = materialize(lines.withColumn("place", rank).filter(is_top_ranked))
    titled_scores = split_by_status(top_lines, *TITLED_FIELDS)
    quarantine(titled_scores.rejected, report_path, strict)
    recommendations = collect_recommendation_lists(
        top_n(titled_scores.accepted, n, keep_all_up_to, "title"), "entry"
    )
    write_report(recommendations, report_path)
    return recommendations


def recommend_from_rating_files(
    spark: SparkSession,
    ratings_path: str,
    titles_path: str,
    work_path: str,
    n: int = LIST_SIZE,
    strict: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Run the full pipeline from rating files to the report, keeping all intermediate outputs.

    A ``strict`` run first validates the input files, saves the ``findings``, and fails if any
    line is invalid. Returns the recommendation lists in the report.
    """
    histories_path, matrix_path, scores_path, titled_scores_path, report_path = (
        f"{work_path}/{name}"
        for name in ("histories", "matrix", "scores", "titled", "report")
    )
    if strict:
        findings_path = f"{work_path}/findings"
        check_inputs(
            spark, findings_path, ratings_path, titles_path=titles_path, strict=True
        )
    build_histories(spark, ratings_path, histories_path)
    build_matrix(spark, histories_path, matrix_path)
    score_ratings(spark, matrix_path, ratings_path, scores_path, compress=compress)
    title_candidates(
        spark,
        histories_path,
        titles_path,
        scores_path,
        titled_scores_path,
        compress=compress,
    )
    return build_report(spark, titled_scores_path, report_path, n)


def _prefilter_top_n_lines(lines: DataFrame, max_rank: int) -> DataFrame:
    """Drop most valid lines outside each user's top ``max_rank``, without sorting."""
    is_ok = F.col("status") == OK
    scored = check_titled_lines(lines).select(
        F.when(~is_ok, F.col("file_name")).alias("file_name"),
        "line",
        "user_id",
        F.when(is_ok, F.col("score")).alias("score"),
    )
    return prefilter_top_n(scored, "user_id", "score", max_rank).select(
        "file_name", "line"
    )


def _read_seen(spark: SparkSession, path: str, as_ratings: bool) -> ParseResult:
    if as_ratings:
        return read_ratings(spark, path)
    histories = read_histories(spark, path)
    return ParseResult(explode_histories(histories.accepted), histories.rejected)
