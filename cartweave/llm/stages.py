"""Run a resumable pipeline of corpus stages and report each stage's row counts."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartweave.sources import filesystem
from cartweave.sources.tables import read_saved_table, table_path
from cartweave.workspace import scratch_scope

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's input and output row counts, and the path of its Parquet output."""

    name: str
    rows_in: int
    rows_out: int
    path: str


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    other_tables: Sequence[str] = (),
) -> list[StageResult]:
    """Apply the stages to ``documents``, checkpointing each stage's output under ``output_dir``.

    Each output directory is keyed by the file fingerprints of ``documents`` and ``other_tables``,
    and the stage names up to and including its own. A rerun therefore skips completed stages and
    recomputes from where the input or pipeline differs. Rename a stage whenever its code or
    settings change. Nothing in ``output_dir`` is ever overwritten or deleted.
    """
    input_paths = [
        table_path(data_dir, table) for table in ("documents", *other_tables)
    ]
    lineage = [filesystem.fingerprint(spark, path) for path in input_paths]
    docs = read_saved_table(spark, data_dir, "documents")
    results = []
    row_count = docs.count()
    for name, stage in stages:
        lineage.append(name)
        digest = hashlib.sha256(repr(lineage).encode()).hexdigest()[:16]
        write = partial(_write_stage, stage, docs, data_dir)
        path = filesystem.ensure_version(spark, f"{output_dir}/{name}-{digest}", write)
        docs = spark.read.parquet(path)
        rows_in, row_count = row_count, docs.count()
        results.append(StageResult(name, rows_in, row_count, path))
        logger.info("%s: %d rows in, %d out, at %s", *results[-1])
    return results


def _write_stage(stage: Stage, docs: DataFrame, data_dir: str, path: str) -> None:
    with scratch_scope(docs.sparkSession):
        stage(docs.sparkSession, docs, data_dir).write.parquet(path)
