"""Helpers for applying Arrow batch functions to a text column and adding the results as columns."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cartweave.llm.arrays import bounded_slices, to_bytes

# Bytes of text per chunk. Working memory scales with the larger of this and the longest text.
CHUNK_BYTES = 2 << 20

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def map_text(
    kernel: Callable[..., pa.Array],
    return_type: DataType | str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel(texts, *extra_cols)`` to size-bounded chunks, producing one value per row.

    A text is never split across chunks. Only the text and ``extra_cols`` are serialized to Python;
    all other columns stay in the JVM.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(to_bytes(batch.field(0))[1], chunk_bytes):
                yield kernel(*batch[row_slice].flatten())

    # Mark as nondeterministic so the optimizer does not run it for both a filter and a projection.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(
        F.struct(sanitized_text(), *extra_cols)
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input is too small for one split per core."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        docs.repartition(parallelism)
        if estimated_bytes < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into top-level columns, replacing existing columns of the same name."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct)
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)
