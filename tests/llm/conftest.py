"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartweave.sources.tables import create_local_dataframe
from tests.llm.samples import SCHEMA

# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_NAMES = (
    "score Predicted kept fingerprint key start ids label rank digest kind row shard root node "
    "pii_spans piece_ids license_matches lang_pred a.b"
).split()


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from ``(doc_id, text)`` rows, with extra columns to test name collisions."""

    def build_documents(rows, partitions=2):
        docs = create_local_dataframe(spark, rows, SCHEMA).repartition(partitions)
        extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
        return docs.select(
            "*", F.lit(None).cast("string").alias("source"), *extra_columns
        )

    return build_documents


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])
