"""Tests for the text format readers and writers. The malformed lines are synthetic."""

import gzip
import random

from cowatch.sources.block_files import read_rating_blocks
from cowatch.sources.history_files import read_histories
from cowatch.sources.matrix_files import read_cooccurrence
from cowatch.sources.rating_files import read_ratings, write_ratings_by_movie
from cowatch.sources.score_files import read_scores, read_titled_scores
from cowatch.sources.title_files import read_titles
from tests.support import make_ratings_df, rows, settings, read_sorted_lines, write_text

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


def test_read_ratings_trims_lines_and_reports_rejection_reasons(spark, tmp_path):
    bad_lines = {
        "": "blank",
        "1,10": "short",
        "x,10,5": "bad_user",
        "1,,5": "bad_movie",
    }
    bad_lines |= {"1,10,NaN": "bad_rating", "1,10,0": "out_of_range"}
    path = write_text(
        tmp_path / "a.txt", [" 1,10,4.5 ", "1,10,5,2005-09-06", "1, 010,5", *bad_lines]
    )
    accepted, rejected = read_ratings(spark, path)
    assert rows(accepted.drop("line")) == [(1, 10, 4.5), (1, 10, 5.0), (1, 10, 5.0)]
    assert rows(rejected) == sorted(
        (f"file:{path}", *item) for item in bad_lines.items()
    )


def test_reads_nested_gzipped_and_crlf_files(spark, tmp_path):
    write_text(tmp_path / "one" / "two" / "a.txt", ["1,10,5\r", "2,10,4\r"])
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"3,20,3"))
    assert rows(read_ratings(spark, str(tmp_path)).accepted, "user_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_read_rating_blocks_reports_rejection_reasons(spark, tmp_path):
    write_text(
        tmp_path / "a.txt",
        ["10:", "1,5,2005-09-06", "2,9", "x", "", "x:", "3,3", "20:"],
    )
    write_text(tmp_path / "b.txt", ["4,4", "20:", "1,3"])
    accepted, rejected = read_rating_blocks(spark, str(tmp_path))
    assert rows(accepted) == [(1, 10, 5.0), (1, 20, 3.0)]
    assert dict(rows(rejected, "line", "status")) == {
        "2,9": "out_of_range",
        "x": "malformed",
        "": "blank",
        "x:": "bad_header",
        "3,3": "under_bad_header",
        "4,4": "before_first_header",
    }


def test_headers_are_forward_filled_across_splits_and_segments(spark, tmp_path):
    rng, expected = random.Random(1), []
    for name in ("a.txt", "b.txt"):
        lines = ["7,1"] * 300
        for movie in range(12):
            has_valid_header = rng.random() < 0.7
            users = [rng.randrange(10**6) for _ in range(rng.choice([0, 1, 20, 400]))]
            lines += [
                f"{movie}:" if has_valid_header else "?:",
                *(f"{user},3" for user in users),
            ]
            expected += [(user, movie, 3.0) for user in users if has_valid_header]
        write_text(tmp_path / name, lines)
    with settings(spark, SMALL_SPLIT_CONF):
        accepted, _ = read_rating_blocks(spark, str(tmp_path), segment_lines=16)
    assert rows(accepted) == sorted(expected)


def test_reads_very_long_history(spark, tmp_path):
    line = "1\t" + ",".join(f"{movie}:3.5" for movie in range(50_000))
    accepted, rejected = read_histories(
        spark, write_text(tmp_path / "a.txt", [line, line + ","])
    )
    assert [tuple(entry) for entry in accepted.first().history] == [
        (m, 3.5) for m in range(50_000)
    ]
    assert rows(rejected, "status") == [("malformed",)]


def test_read_titles_keeps_last_version_across_splits(spark, tmp_path):
    lines = [f"20,Old name {number}" for number in range(400)]
    path = write_text(
        tmp_path / "titles.txt", [*lines, "20,Blue: The Return", "30,Cats, Dogs"]
    )
    with settings(spark, SMALL_SPLIT_CONF):
        full_titles = rows(read_titles(spark, path).accepted, "title", "versions")
        truncated_titles = rows(
            read_titles(spark, path, truncate_at_comma=True).accepted, "title"
        )
    assert full_titles == [("Blue: The Return", 401), ("Cats, Dogs", 1)]
    assert truncated_titles == [("Blue: The Return",), ("Cats",)]


def test_matrix_lines_require_two_ids_and_positive_count(spark, tmp_path):
    path = write_text(
        tmp_path / "a.txt", ["10:20\t5000000000", "10:20\t0", "10\t2", "10:20 2"]
    )
    accepted, rejected = read_cooccurrence(spark, path)
    assert (rows(accepted), rejected.count()) == ([(10, 20, 5_000_000_000)], 3)


def test_read_scores_accepts_full_precision_and_scientific_notation(spark, tmp_path):
    lines = ["4\t20:0.30000000000000004", "4\t30:1.0E-4", "4\t40:", "4\tBlue:1.0"]
    accepted, rejected = read_scores(spark, write_text(tmp_path / "a.txt", lines))
    assert (rows(accepted), rejected.count()) == (
        [(4, 20, 0.1 + 0.2), (4, 30, 0.0001)],
        2,
    )


def test_titled_scores_split_at_first_tab_and_last_colon(spark, tmp_path):
    path = write_text(tmp_path / "a.txt", ["4\tBlue: at\t6:11:1.12", "4\tno score"])
    accepted, rejected = read_titled_scores(spark, path)
    assert rows(accepted) == [(4, "Blue: at\t6:11", 1.12, "Blue: at\t6:11:1.12")]
    assert rejected.count() == 1


def test_only_large_movie_partitions_are_split_into_multiple_files(spark, tmp_path):
    ratings = [(user, 1, 4.5) for user in range(100)] + [
        (user, 2, 3) for user in range(10)
    ]
    write_ratings_by_movie(
        make_ratings_df(spark, ratings), str(tmp_path / "out"), lines_per_file=10
    )
    large_dir = tmp_path / "out" / "movie_id=1"
    small_dir = tmp_path / "out" / "movie_id=2"
    assert read_sorted_lines(large_dir) == sorted(
        f"{user},1,4.5" for user in range(100)
    )
    assert read_sorted_lines(small_dir) == [f"{user},2,3" for user in range(10)]
    assert (
        len(list(large_dir.glob("part-*"))) > len(list(small_dir.glob("part-*"))) == 1
    )
