"""The command line: whole jobs on text files, and any query on a data folder."""

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from termgrid.catalog import all_queries
from termgrid.plans.auctions.loading import load_bids
from termgrid.plans.auctions.summaries import run_auction_summary
from termgrid.plans.headlines.reports import run_topic_report
from termgrid.plans.headlines.vocabulary import load_headlines
from termgrid.plans.places.loading import load_places, quarantine_faults
from termgrid.plans.places.reports import run_join_report
from termgrid.session import build_session
from termgrid.sources.tables import read_lines
from termgrid.storage.files import require_new_path
from termgrid.storage.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    if job is None:
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        job(SparkSession.getActiveSession() or build_session(), **options)
    except (ValueError, FileExistsError) as error:
        parser.exit(2, f"termgrid: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termgrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable | None, summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    topics = add_command(
        "topics",
        run_topic_report,
        "report each year's leading topic terms",
        "input_path",
        "output",
    )
    topics.add_argument(
        "n_stop", type=int, help="how many of the commonest words are stopwords"
    )
    topics.add_argument(
        "n_topics", type=int, help="how many of the next words are topic terms"
    )
    topics.add_argument("k", type=int, help="how many topic terms to list per year")

    join = add_command(
        "join",
        run_join_report,
        "report close and similar places",
        "left_path",
        "right_path",
        "output",
    )
    join.add_argument("max_distance", type=float)
    join.add_argument("min_similarity", type=float)
    join.add_argument(
        "--skip-invalid",
        action="store_true",
        help="skip invalid lines instead of stopping",
    )
    join.add_argument(
        "--many-files",
        action="store_true",
        help="keep ids as written and write in parallel",
    )

    auctions = add_command(
        "auctions", run_auction_summary, "summarise a bid log", "input_path", "output"
    )
    auctions.add_argument(
        "-k", type=int, default=5, help="how many of the busiest auctions to list"
    )

    for name, loader, summary, input_args in (
        (
            "load-headlines",
            load_headlines,
            "load headline files into a table",
            ["input_path"],
        ),
        ("load-bids", load_bids, "load bid logs into a table", ["input_path"]),
        (
            "load-places",
            load_places,
            "load two directories into a table",
            ["left_path", "right_path"],
        ),
        (
            "check-places",
            quarantine_faults,
            "store the faulty lines of two directories",
            ["left_path", "right_path"],
        ),
    ):
        add_command(
            name,
            _make_text_file_job(loader, input_args),
            summary,
            *input_args,
            "output",
        )

    add_command("list", None, "list the queries")
    query = add_command(
        "query",
        _run_query,
        "run a query on a data folder and store its rows as Parquet",
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("result_path")
    query.add_argument(
        "settings", nargs="*", type=_parse_setting, metavar="parameter=value"
    )
    return parser


def _make_text_file_job(loader: Callable, input_args: Sequence[str]) -> Callable:
    def job(spark: SparkSession, output: str, **paths: str) -> None:
        loader(*(read_lines(spark, paths[name]) for name in input_args), output)

    return job


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    result_path: str,
    settings: list[tuple[str, Any]],
) -> None:
    require_new_path(spark, result_path)
    write_table(all_queries()[name](spark, data_dir, **dict(settings)), result_path)


def _parse_setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected parameter=value, got {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value
