"""Tests that verify the output files of the batch jobs. The malformed lines are synthetic."""

import time
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from cowatch.cli import JOBS, build_parser, main
from cowatch.jobs import end_to_end, ingest, text_chain
from cowatch.jobs.input_check import check_inputs
from cowatch.sources.folders import replace_folder
from cowatch.sources.lines import MalformedInputError
from tests.datasets import DAY, write_table
from tests.support import plans_run, rows, settings, read_sorted_lines, write_text

RATING_BLOCK_LINES = [
    "10:",
    "1,5",
    "2,4",
    "5,3",
    "20:",
    "1,3",
    "2,2",
    "3,5",
    "oops",
    "30:",
    "1,4",
    "3,1",
]
RATING_BLOCK_LINES += ["4,2", "40:", "3,3", "4,5", "6,4", "50:", "6,2"]
TITLE_LINES = [
    "10,Amber Road",
    "20,Old Name",
    "20,Blue: The Return",
    "30,Cats, Dogs",
    "40,Dune Song",
]
EXPECTED_REPORT_LINES = [
    "1 = [Dune Song:1.57]",
    "2 = [Cats, Dogs:1.0, Dune Song:0.29]",
    "3 = [Amber Road:2.2, null:1.5]",
    "4 = [null:2.5, Blue: The Return:1.12, Amber Road:0.4]",
    "5 = [Blue: The Return:0.75, Cats, Dogs:0.38]",
    "6 = [Cats, Dogs:1.0, Blue: The Return:0.5]",
]


@pytest.fixture
def at(tmp_path):
    """Return a path builder for a temp directory seeded with ``blocks`` and ``titles`` inputs."""
    write_text(tmp_path / "blocks" / "a.txt", RATING_BLOCK_LINES)
    write_text(tmp_path / "titles", TITLE_LINES)
    return lambda name: str(tmp_path / name)


def test_each_job_reads_upstream_output(spark, at):
    text_chain.preprocess_blocks(spark, at("blocks"), at("ratings"))
    assert read_sorted_lines(at("ratings/movie_id=10")) == [
        "1,10,5",
        "2,10,4",
        "5,10,3",
    ]
    quarantined = rows(spark.read.parquet(at("ratings.rejected")))
    assert quarantined == [(f"file:{at('blocks/a.txt')}", "oops", "malformed")]

    text_chain.build_histories(spark, at("ratings"), at("histories"))
    assert "1\t10:5,20:3,30:4" in read_sorted_lines(at("histories"))

    text_chain.build_matrix(spark, at("histories"), at("matrix"))
    assert {"10:10\t2", "10:20\t2", "20:10\t2"} <= set(read_sorted_lines(at("matrix")))

    text_chain.score_ratings(spark, at("matrix"), at("ratings"), at("scores"))
    assert {"4\t20:1.12", "4\t30:2.0"} <= set(read_sorted_lines(at("scores")))

    write_text(Path(at("scores/stranger.txt")), ["7\t10:1.0"])
    text_chain.title_candidates(
        spark, at("histories"), at("titles"), at("scores"), at("titled")
    )
    assert "4\tBlue: The Return:1.12" in read_sorted_lines(at("titled"))
    assert read_sorted_lines(at("titled.unknown_users")) == ["7\t10:1.0"]

    text_chain.build_report(spark, at("titled"), at("report"))
    assert read_sorted_lines(at("report")) == EXPECTED_REPORT_LINES


def test_asymmetric_matrix_is_normalized_by_candidate_row_sum(spark, at):
    write_text(Path(at("matrix")), ["10:20\t1", "20:20\t2", "20:30\t4", "10:99\t1"])
    write_text(Path(at("ratings")), ["1,10,4"])
    text_chain.score_ratings(
        spark, at("matrix"), at("ratings"), at("scores"), round_terms=False
    )
    assert read_sorted_lines(at("scores")) == [f"1\t20:{4 / 6}"]


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (text_chain.preprocess_blocks, 1),
        (text_chain.build_histories, 1),
        (text_chain.build_matrix, 1),
        (text_chain.score_ratings, 2),
        (text_chain.title_candidates, 3),
        (end_to_end.recommend_from_table, 2),
    ],
)
def test_job_fails_without_writing_when_output_exists(spark, at, tmp_path, job, inputs):
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        job(spark, *[at("titles")] * inputs, at("blocks"))
    assert sorted(tmp_path.rglob("*")) == files_before


def test_report_overwrite_backs_up_previous_version(spark, at):
    write_text(Path(at("titled")), ["1\tb:9.5", "1\tB:9.50", "1\ta:10.0", "1\ta:10.0"])
    text_chain.build_report(spark, at("titled"), at("report"), n=1)
    text_chain.build_report(spark, at("titled"), at("report"), n=3)
    assert read_sorted_lines(at("report")) == ["1 = [a:10.0, a:10.0, B:9.50]"]
    assert read_sorted_lines(at("report.previous")) == ["1 = [a:10.0]"]


def test_report_write_error_fails_job(spark, at):
    write_text(Path(at("titled")), ["1\ta:1.0"])
    with pytest.raises(Py4JJavaError):
        text_chain.build_report(spark, at("titled"), at("titles/below_a_file"))


def test_failed_replace_leaves_folder_unchanged(spark, tmp_path):
    def fail_mid_write(staging_path):
        write_text(Path(staging_path) / "part-0", ["half"])
        raise OSError("disk full")

    write_text(tmp_path / "report" / "part-0", ["whole"])
    with pytest.raises(OSError, match="disk full"):
        replace_folder(spark, str(tmp_path / "report"), fail_mid_write)
    assert read_sorted_lines(tmp_path / "report") == ["whole"]


def test_pipeline_resumes_after_failed_stage(spark, at, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    def list_completed_stage_files():
        stages = ("ratings", "histories", "matrix")
        return {
            file for stage in stages for file in Path(at(f"work/{stage}")).iterdir()
        }

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(end_to_end, "score_candidates", fail)
        end_to_end.recommend_from_blocks(spark, at("blocks"), at("titles"), at("work"))
    files_before = list_completed_stage_files()
    write_text(Path(at("work/scores/part-0.parquet")), ["half-written"])

    end_to_end.recommend_from_blocks(spark, at("blocks"), at("titles"), at("work"))
    assert read_sorted_lines(at("work/report")) == EXPECTED_REPORT_LINES
    assert list_completed_stage_files() == files_before


def test_strict_ingestion_fails_on_malformed_line_without_writing(spark, at):
    valid_path = write_text(Path(at("delivery/good.txt")), ["1,10,5"])
    write_text(Path(at("delivery/bad.txt")), ["1,10"])
    with pytest.raises(MalformedInputError, match=r"short line in .*bad\.txt"):
        ingest.ingest_ratings(spark, at("delivery"), at("table"), strict=True)
    ingest.ingest_ratings(spark, valid_path, at("table"), strict=True)
    assert rows(spark.read.parquet(at("table"))) == [(1, 10, 5.0)]


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (text_chain.preprocess_blocks, 1),
        (text_chain.build_histories, 1),
        (text_chain.build_matrix, 1),
        (text_chain.score_ratings, 2),
        (text_chain.title_candidates, 3),
        (text_chain.build_report, 1),
    ],
)
def test_strict_job_fails_on_wrong_format_without_writing(
    spark, at, tmp_path, job, inputs
):
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(MalformedInputError, match=r"line in .*titles: '\d0,"):
        job(spark, *[at("titles")] * inputs, at("output"), strict=True)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_failed_strict_run_preserves_previous_report(spark, at):
    write_text(Path(at("work/report/part-0")), ["earlier"])
    ratings_path = write_text(Path(at("ratings")), ["1,10,5", "1,20,3", "", "2,10,4"])
    paths = ratings_path, at("titles"), at("work")
    with pytest.raises(MalformedInputError, match=r"bad line 3 in .*ratings"):
        text_chain.recommend_from_rating_files(spark, *paths, strict=True)
    with pytest.raises(MalformedInputError, match="oops"):
        end_to_end.recommend_from_blocks(
            spark, at("blocks"), at("titles"), at("work"), strict=True
        )
    with pytest.raises(MalformedInputError):
        text_chain.build_report(spark, ratings_path, at("work/report"), strict=True)
    assert read_sorted_lines(at("work/report")) == ["earlier"]

    write_text(Path(ratings_path), ["1,10,5", "1,20,3", "2,10,4"])
    text_chain.recommend_from_rating_files(spark, *paths, strict=True)
    assert read_sorted_lines(at("work/report")) == ["2 = [Blue: The Return:2.0]"]


def test_check_inputs_numbers_lines_across_file_splits(spark, at):
    write_text(
        Path(at("ratings/long.txt")),
        ["1,10,5"] * 700 + ["first", "1,10,5", "", "first"],
    )
    write_text(Path(at("ratings/short.txt")), ["1,10,5"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result = check_inputs(
            spark, at("findings"), at("ratings"), at("blocks"), None, at("titles")
        )
    assert [
        (source, Path(name).name, *rest) for source, name, *rest in rows(result)
    ] == [
        ("blocks", "a.txt", len(RATING_BLOCK_LINES), 1, 9, "oops"),
        ("lines", "long.txt", 704, 3, 701, "first"),
        ("lines", "short.txt", 1, 0, None, None),
        ("titles", "titles", len(TITLE_LINES), 0, None, None),
    ]


def test_archive_ingestion_preserves_source_file_names_in_quarantine(spark, at):
    lines = [
        ("monday/a.txt", 1, "1,10,5"),
        ("monday/a.txt", 2, "x,10,5"),
        ("b.txt", 1, ""),
    ]
    archive_path = write_table(Path(at("delivery.parquet")), "rating_lines", lines)
    ingest.ingest_ratings(spark, archive_path, at("table"))
    rejected = rows(spark.read.parquet(at("table.rejected")), "file_name", "status")
    assert rejected == [("b.txt", "blank"), ("monday/a.txt", "bad_user")]


def test_title_candidates_scans_scores_once_and_accepts_ratings_as_seen(spark, at):
    seen_path = write_text(Path(at("seen")), ["1,10,5"])
    scores_path = write_text(
        Path(at("scores.txt")), ["1\t10:2.0", "1\t40:1.0", "2\t10:3.0", "?", "?"]
    )
    paths = seen_path, at("titles"), scores_path, at("out")
    with plans_run(spark) as plans:
        text_chain.title_candidates(spark, *paths, seen_as_ratings=True)
    assert sum("scores.txt" in plan for plan in plans) == 1
    assert read_sorted_lines(at("out")) == ["1\tDune Song:1.0"]
    assert read_sorted_lines(at("out.unknown_users")) == ["2\t10:3.0"]
    assert rows(spark.read.parquet(at("out.rejected")), "line") == [("?",)] * 2


def test_report_quarantines_all_malformed_lines_and_truncates_long_lists(spark, at):
    valid_lines = [
        "1\ta:3.0",
        "1\tb:2.0",
        "1\tc:1.0",
        "1\td:0.5",
        "2\ta:2.0",
        "2\ta:2.0",
    ]
    titled_scores_path = write_text(Path(at("titled")), [*valid_lines, *["?"] * 9, ""])
    text_chain.build_report(
        spark, titled_scores_path, at("report"), n=1, keep_all_up_to=2
    )
    assert read_sorted_lines(at("report")) == ["1 = [a:3.0]", "2 = [a:2.0, a:2.0]"]
    assert spark.read.parquet(at("report.rejected")).count() == 10


def test_build_matrix_scales_with_distinct_movies_not_history_length(spark, at):
    counts = {10: 500_000, 20: 300_000, 30: 200_000}
    entries = ",".join(
        f"{movie}:3" for movie, count in counts.items() for _ in range(count)
    )
    histories_path = write_text(Path(at("histories")), [f"1\t{entries}"])
    start = time.monotonic()
    text_chain.build_matrix(spark, histories_path, at("matrix"))
    assert time.monotonic() - start < 120
    expected = [f"{a}:{b}\t{counts[a] * counts[b]}" for a in counts for b in counts]
    assert read_sorted_lines(at("matrix")) == expected


def test_build_matrix_reads_merged_histories(spark, at):
    histories_path = write_text(
        Path(at("histories")), ["1\t10:2,20:5", "1\t10:3", "2\t10:1"]
    )
    updates_path = write_text(Path(at("delivery")), ["1,20,1", "1,20,2", "3,30,4.5"])
    merged = ingest.merge_history_files(
        spark, histories_path, updates_path, at("merged")
    )
    assert read_sorted_lines(at("merged")) == ["1\t10:3,20:2", "2\t10:1", "3\t30:4.5"]
    assert rows(merged, "user_id", "added", "changed") == [
        (1, 0, 1),
        (2, 0, 0),
        (3, 1, 0),
    ]
    text_chain.build_matrix(spark, at("merged"), at("matrix"), strict=True)
    assert read_sorted_lines(at("matrix")) == [
        "10:10\t1",
        "10:20\t1",
        "20:10\t1",
        "20:20\t1",
    ]


def test_consolidation_applies_source_priority_and_tags_rejects_with_source(spark, at):
    table_path = write_table(
        Path(at("table")), "ratings", [(1, 10, 2.0, DAY), (1, 20, 9.0, DAY)]
    )
    blocks_path = write_text(Path(at("raw")), ["10:", "1,5", "20:", "1,3", "bad block"])
    lines_path = write_text(
        Path(at("lines")), ["1,20,3", "1,30,1", "1,30,4", "bad line"]
    )
    histories_path = write_text(Path(at("histories")), ["1\t30:5,40:1", "bad history"])
    ingest.consolidate_sources(
        spark, table_path, blocks_path, lines_path, histories_path, at("out")
    )
    assert rows(spark.read.parquet(at("out")).drop("user_id")) == [
        (10, 2.0, "ratings", 2, True),
        (20, 3.0, "blocks", 2, False),
        (30, 4.0, "lines", 3, True),
        (40, 1.0, "histories", 1, False),
    ]
    assert rows(spark.read.parquet(at("out.rejected")), "source", "status") == [
        ("blocks", "malformed"),
        ("histories", "malformed"),
        ("lines", "short"),
        ("ratings", "out_of_range"),
    ]


def test_cli_passes_typed_options_to_job(spark, at, monkeypatch):
    monkeypatch.setattr("cowatch.cli.get_session", lambda settings: spark)
    write_text(
        Path(at("titled")), ["1\ta:3.0", "1\tb:2.0", "1\tc:1.0", "2\ta:2.0", "2\tb:1.0"]
    )
    path_args = ["--titled-scores-path", at("titled"), "--report-path", at("report")]
    main(["build-report", *path_args, "--n", "1", "--keep-all-up-to", "2"])
    assert read_sorted_lines(at("report")) == ["1 = [a:3.0]", "2 = [a:2.0, b:1.0]"]


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert "-path" in capsys.readouterr().out
