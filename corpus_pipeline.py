"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the folder containing the corpus tables. All but the last preserve the input columns.

In every stage, text is never truncated, null text is treated as empty, and empty input produces
empty output. Other columns may be null or have any name: they pass through unchanged until
packing drops them.

Run with ``spark-submit corpus_pipeline.py --input TABLES --output FOLDER``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.llm import personal_data, quality, queries, simhash, toxicity
from cartweave.llm.stages import StageResult, run_stages
from cartweave.session import build_session
from cartweave.sources.tables import read_saved_table
from cartweave.workspace import delete_materialized, materialize_step


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored 0.5 or higher by a toxicity model trained on the labels in ``sf_dir``.

    Empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return toxicity.remove_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are empty, too short, repetitive or incompressible.

    Lower bounds are calibrated on the ratios of all input texts, and a text exactly at a threshold
    is kept. Duplicate rows are either all kept or all dropped.
    """
    return quality.remove_low_quality(docs, quality.calibrate_lower_bounds(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per group of exact or near duplicates.

    Keeps the lowest ID (nulls last), with ties broken by hash. All empty texts form one group.
    """
    return simhash.remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present.

    All rows are kept, including duplicates, and null text stays null. Overlapping spans are merged.
    """
    redacted = personal_data.redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into cost-balanced sequences.

    Returns one row per piece. Empty text yields only the EOS token. Ties are broken by ``doc_id``.
    """
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in the shared folder.

    Each stage's output is deleted once the next stage completes.
    """
    docs = read_saved_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = (
            materialize_step(spark, partial(stage, spark, docs, sf_dir)),
            docs,
        )
        delete_materialized(previous_docs)
    return docs


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> list[StageResult]:
    """Like :func:`run`, but keep each stage's output in ``output_dir`` and resume if interrupted.

    The last result's path holds the packed pieces.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir, other_tables=["labels"])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("--input", required=True, help="the folder of tables")
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    arguments = parser.parse_args()
    with build_session("corpus pipeline") as session:
        for result in build(session, arguments.input, arguments.output):
            print(*result, sep="\t")
