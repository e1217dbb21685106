"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cowatch.jobs import (
    end_to_end,
    ingest,
    input_check,
    maintenance,
    saved_model,
    text_chain,
    training,
)
from cowatch.queries.registry import all_queries
from cowatch.session import get_session
from cowatch.sources.folders import require_absent
from cowatch.streaming import activity, factors, serving, tables
from cowatch.streaming.runner import Pace


def run_query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> None:
    """Run a registered query on a dataset directory and write the result as a table."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"no query is called {name!r}; choose from {', '.join(queries)}"
        )
    require_absent(spark, output_path)
    queries[name](spark, data_dir).write.parquet(output_path)


JOBS = (
    text_chain.preprocess_blocks,
    text_chain.build_histories,
    text_chain.build_matrix,
    text_chain.score_ratings,
    text_chain.title_candidates,
    text_chain.build_report,
    text_chain.recommend_from_rating_files,
    end_to_end.recommend_from_table,
    end_to_end.recommend_from_blocks,
    end_to_end.publish_model,
    saved_model.recommend_from_model,
    input_check.check_inputs,
    ingest.ingest_ratings,
    ingest.ingest_titles,
    ingest.consolidate_sources,
    ingest.merge_history_files,
    ingest.screen_scores,
    maintenance.save_ratings,
    maintenance.merge_feed,
    maintenance.save_matrix,
    maintenance.update_matrix,
    maintenance.erase_accounts,
    maintenance.publish_lists,
    maintenance.refresh_lists,
    training.train_star_model,
    training.tune_star_model,
    training.train_like_model,
    training.train_viewing_factors,
    training.recommend_by_factors,
    training.recommend_to_new_users,
    training.publish_movie_vectors,
    training.publish_segments,
    tables.land_feed,
    tables.track_ratings,
    tables.track_histories,
    tables.track_matrix,
    serving.track_lists,
    serving.answer_likes,
    activity.track_trends,
    activity.track_sessions,
    activity.track_conversions,
    factors.track_factors,
    run_query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Any failure exits with a non-zero status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cowatch").setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark_conf = dict(options.pop("conf"))
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    job(get_session(spark_conf), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        "cowatch", description="Movie recommendations on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        # For optional annotations such as ``int | None``, parse the value as the first type.
        arg_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        option = f"--{_to_kebab_case(name)}"
        default = parameter.default
        if arg_type is SparkSession:
            continue
        if arg_type is Pace:
            _add_options(parser, Pace)
        elif default is parameter.empty:
            parser.add_argument(option, type=arg_type, required=True)
        else:
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else {"type": arg_type}
            )
            parser.add_argument(
                option, default=default, help=f"default: {default}", **kwargs
            )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
