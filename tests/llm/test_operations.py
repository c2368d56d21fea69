"""Tests for running the corpus operators from the CLI and under executor loss."""

import pytest

from cartweave.llm import __main__ as cli
from cartweave.llm import queries
from tests.support import assert_rows, collect_sorted_rows

SHUFFLING_QUERIES = [
    queries.cost_balanced_sequences,
    queries.embedding_groups,
    queries.packed_token_matrices,
    queries.personal_data_spans,
    queries.predicted_languages,
    queries.simhash_groups,
]


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    output = str(tmp_path / "decisions")
    cli.run(
        spark, cli.parse_arguments(["quality", "--input", data_dir, "--output", output])
    )
    assert_rows(
        spark.read.parquet(output),
        collect_sorted_rows(queries.quality_decisions(spark, data_dir)),
    )
