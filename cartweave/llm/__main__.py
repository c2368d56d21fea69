"""Run a corpus query: ``python -m cartweave.llm NAME --input TABLES --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartweave.llm import queries
from cartweave.session import build_session
from cartweave.workspace import scratch_scope

COMMANDS = {
    "toxicity": queries.toxicity_scores,
    "personal-data": queries.personal_data_spans,
    "licenses": queries.license_matches,
    "quality": queries.quality_decisions,
    "packing": queries.cost_balanced_sequences,
    "token-matrices": queries.packed_token_matrices,
    "simhash": queries.simhash_groups,
    "sentencepiece": queries.sampled_segmentations,
    "embeddings": queries.embedding_groups,
    "language": queries.predicted_languages,
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its input and output directories."""
    parser = argparse.ArgumentParser(
        prog="cartweave.llm", description="Prepare training data."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        command = commands.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("--input", required=True, help="the folder of tables")
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the query, write the result as Parquet and clean up its scratch tables."""
    with scratch_scope(spark):
        COMMANDS[args.command](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    arguments = parse_arguments()
    with build_session(f"cartweave {arguments.command}") as session:
        run(session, arguments)
