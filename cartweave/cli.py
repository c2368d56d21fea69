"""Command-line interface. Errors exit the process with a traceback and a non-zero status."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cartweave import jobs, plans
from cartweave.models.settings import DEFAULT_SETTINGS, AlsSettings
from cartweave.session import build_session
from cartweave.sources import filesystem, text_files
from cartweave.sources.tables import write_table
from cartweave.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in find_queries().items():
            print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartweave").setLevel(logging.INFO)
    with build_session(
        f"cartweave {args.command}", dict(args.conf)
    ) as spark, scratch_scope(spark):
        args.run(spark, args)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name != "inputs":
            module = import_module(f"{plans.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Run a parsed command with ``args.run(spark, args)``."""
    parser = argparse.ArgumentParser(
        prog="cartweave", description="Co-purchase recommendations."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    def add_command(
        name: str, handler: Callable, input_help: str, output_help: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("--input", required=True, help=input_help)
        command.add_argument("--output", required=True, help=output_help)
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_spark_setting,
            metavar="KEY=VALUE",
        )
        return command

    dump_help = "a dump file, or a folder of them"
    export_help = "the CSV export"
    recommend = add_command("recommend", _recommend, dump_help, export_help)
    recommend.add_argument(
        "--single-file", action="store_true", help="write one file, not parts"
    )
    evaluate = add_command(
        "evaluate", _evaluate, dump_help, "a folder for the export, model and reports"
    )
    publish = add_command("publish", _publish, dump_help, export_help)
    publish.add_argument(
        "--work", required=True, help="a folder for the finished stages"
    )
    for command in (recommend, evaluate):
        command.add_argument(
            "--users", type=int, default=10, help="how many products get a list"
        )
    for command in (recommend, evaluate, publish):
        command.add_argument(
            "--top", type=int, default=10, help="the length of each list"
        )
        _add_model_options(command)
    _add_model_options(
        add_command(
            "compare", _compare, dump_help, "a folder for the models and their figures"
        )
    )

    report = add_command(
        "report", _report, export_help, "a folder for the report tables"
    )
    report.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)
    report.add_argument(
        "--wide", action="store_true", help="add the grid with a column per item"
    )
    archive = add_command(
        "archive", _archive, "a text file, or a folder of them", "the folder of tables"
    )
    archive.add_argument(
        "--table", choices=["dump_lines", "export_lines"], default="dump_lines"
    )
    query = add_command(
        "query",
        _query,
        "the folder of tables",
        "a folder for the result and other output",
    )
    query.add_argument(
        "name", choices=find_queries(), metavar="name", help="see the list command"
    )
    return parser


def _add_model_options(command: argparse.ArgumentParser) -> None:
    model_group = command.add_argument_group("model settings")
    for setting in fields(AlsSettings):
        if setting.type is bool:
            model_group.add_argument(f"--{setting.name}", action="store_true")
        else:
            model_group.add_argument(
                f"--{setting.name}",
                type=setting.type,
                default=setting.default,
                help="default: %(default)s",
            )


def _model_settings(args: argparse.Namespace) -> AlsSettings:
    return AlsSettings(
        **{field.name: getattr(args, field.name) for field in fields(AlsSettings)}
    )


def _spark_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """train on a dump and export recommendations for some products"""
    options = args.users, args.top, _model_settings(args), args.single_file
    jobs.recommend_job(spark, args.input, args.output, *options)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """train on part of a dump, measure the error on the rest, export and report"""
    jobs.evaluate_job(
        spark, args.input, args.output, args.users, args.top, _model_settings(args)
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """compare how explicit training, implicit training and popularity rank held-out links"""
    jobs.ranking_job(spark, args.input, args.output, _model_settings(args))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """publish recommendations for every product, resuming after a stop"""
    jobs.publish_job(
        spark, args.input, args.work, args.output, args.top, _model_settings(args)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """compute the top titles and the score grid of an export"""
    jobs.report_job(spark, args.input, args.output, args.seed, args.wide)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """store text files as a line table that the queries can read"""
    write_table(
        text_files.read_numbered_lines(spark, args.input), args.output, args.table
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run one query and store its rows as the table 'result'"""
    if filesystem.is_same_path(spark, args.input, args.output):
        raise ValueError("the output folder must not be the folder of input tables")
    query = find_queries()[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": args.output} if accepts_output_dir else {}
    write_table(query(spark, args.input, **options), args.output, "result")
