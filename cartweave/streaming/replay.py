"""Backfill a streaming job from a stored table.

The rows are copied once, unchanged, to the job's ``inbox`` folder and streamed from there in
several micro-batches. A rerun reuses that copy and resumes from the job's checkpoint. To ingest
more rows later, write them to the inbox.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.numbers import hash_bucket, total
from cartweave.operators.sharding import estimate_task_count
from cartweave.sources import filesystem, text_files
from cartweave.streaming.base import StreamJob

MAX_BATCH_BYTES = 8 * 2**30


def replay_rows(
    job: StreamJob,
    df: DataFrame,
    num_batches: int = 3,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a table through ``job`` and return the job's result.

    Uses at least ``num_batches`` micro-batches, and more if needed to limit each task to roughly
    the job's ``task_rows``. Each micro-batch reads a single file or at most ``max_bytes``.
    """
    spark = job.spark
    inbox = f"{job.folder}/inbox"
    row_count = df.count()
    num_partitions = estimate_task_count(spark, row_count)
    num_batches = max(
        num_batches, math.ceil(row_count / (num_partitions * job.task_rows))
    )
    writer = df.write.option("maxRecordsPerFile", math.ceil(row_count / num_batches))
    filesystem.write_once(spark, inbox, writer.mode("overwrite").parquet)

    staged = spark.read.schema(df.schema).parquet(inbox)
    max_file_size = staged.select(F.max("_metadata.file_size")).first()[0] or 1
    files_per_trigger = min(
        len(staged.inputFiles()) // num_batches, max_bytes // max_file_size
    )
    reader = spark.readStream.option("maxFilesPerTrigger", max(1, files_per_trigger))
    job.catch_up(reader.schema(df.schema).parquet(inbox), num_partitions)
    return job.result()


def replay_files(
    job: StreamJob,
    lines: DataFrame,
    num_batches: int = 3,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a table of text lines through ``job`` as text files and return the job's result.

    All parts of a split file must arrive together, so the job catches up between batch writes.
    Uses at least ``num_batches`` batches, averaging at most ``max_bytes`` of text each.
    """
    total_bytes = lines.agg(total(F.octet_length("line_text"))).first()[0]
    num_batches = max(num_batches, math.ceil(total_bytes / max_bytes))
    spark, inbox = job.spark, f"{job.folder}/inbox"
    for batch_index in range(num_batches):
        batch_lines = lines.filter(hash_bucket(num_batches, "file_name") == batch_index)
        write_batch = partial(text_files.write_lines, batch_lines, mode="overwrite")
        filesystem.write_once(spark, f"{inbox}/delivery-{batch_index}", write_batch)
        # A previous run may have partially written the next batch, so finish it before reading.
        if not filesystem.exists(spark, f"{inbox}/delivery-{batch_index + 1}"):
            job.catch_up(text_files.scan_files(spark, inbox, streaming=True))
    return job.result()
