"""Small NumPy steps that tasks apply to their own Arrow batches."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Tasks receive this module with their closures, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a double-precision matrix."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unpack_symmetric(upper: np.ndarray, size: int) -> np.ndarray:
    """Symmetric matrices from their upper triangles, which lie along the last axis."""
    position = np.zeros((size, size), dtype=int)
    position[np.triu_indices(size)] = np.arange(size * (size + 1) // 2)
    return np.asarray(upper)[..., np.maximum(position, position.T)]


def gram_matrix(rows: DataFrame, vector: str, size: int) -> np.ndarray:
    """The sum of the outer products of a column's vectors, each task adding up its own."""

    def partial_sum(batches: Batches) -> Batches:
        matrices = (to_matrix(batch[0]) for batch in batches)
        gram = sum((matrix.T @ matrix for matrix in matrices), np.zeros((size, size)))
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    cells = rows.select(vector).mapInArrow(partial_sum, "cell bigint, value double")
    sums = dict(cells.groupBy("cell").sum("value").collect())
    return np.array([sums.get(cell, 0.0) for cell in range(size * size)]).reshape(
        size, size
    )


def sum_consecutive_by_key(batches: Batches) -> Batches:
    """Add up the ``sums`` vectors of consecutive rows with the same ``key``, across batches."""
    open_run = None
    for batch in batches:
        if open_run is not None:
            batch = pa.concat_batches([open_run.cast(batch.schema), batch])
        runs = pc.run_end_encode(batch["key"])
        starts = np.r_[0, np.asarray(runs.run_ends)[:-1]]
        sums = from_matrix(np.add.reduceat(to_matrix(batch["sums"]), starts))
        summed = pa.record_batch({"key": runs.values, "sums": sums})
        open_run = summed[-1:]
        if len(summed) > 1:
            yield summed[:-1]
    if open_run is not None:
        yield open_run
