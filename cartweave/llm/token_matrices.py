"""Pack token ids into binary training matrices using best-fit decreasing (Ding et al., 2024).

A document is split only if it is longer than a row. The output is Parquet with one file per
matrix and one record per row:

``sequence_id``   the shard number shifted left by 32 bits, plus the row number
``n_tokens``      the number of tokens, excluding padding
``doc_ids``       the document id of each segment
``starts``        each segment's token offset within its document
``cu_seqlens``    the cumulative segment lengths, from 0 to ``n_tokens``
``input_ids``     the row's token ids, padded to full width
``position_ids``  positions that reset to 0 at each segment; 0 in the padding
``dtype``         the NumPy dtype of the binary ``input_ids`` and ``position_ids`` columns
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartweave.functions.kernels import Batches
from cartweave.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    to_list_array,
    concat_ranges,
    to_bytes,
)
from cartweave.llm.token_pieces import (
    SEQUENCE_BITS,
    SHARD_BYTES,
    Shard,
    Tokenizer,
    map_shards,
    tokenize_and_shard,
)

_ROWS_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, doc_ids array<bigint>, starts array<bigint>, "
    "cu_seqlens array<int>, input_ids binary, position_ids binary, dtype string"
)
_BATCH_IDS = 1 << 20


@dataclass(frozen=True)
class Matrices:
    """Training inputs: token and position id matrices, and per-row cumulative segment lengths."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]

    @classmethod
    def of(cls, table: pa.Table) -> "Matrices":
        """View one or more stored rows, such as an output file, as matrices."""
        dtype = table["dtype"][0].as_py()
        input_ids, position_ids = (
            to_bytes(table[name].combine_chunks())[0]
            .view(dtype)
            .reshape(len(table), -1)
            for name in ("input_ids", "position_ids")
        )
        return cls(input_ids, position_ids, table["cu_seqlens"].to_pylist())


def write_matrices(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    width: int = 4096,
    pad_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into rows of ``width`` tokens, write them to a new directory and read it back.

    Every input row is packed, including duplicates and rows with a null ``doc_id``. A null or
    empty text yields only the end token, and a long text is split every ``width`` tokens without
    truncation. Segments of equal length are placed in ``doc_id`` order. Empty input gives an empty
    table. Other columns are ignored.
    """
    dtype = tokenizer.id_type if max(width - 1, pad_id) < 2**16 else "<u4"
    pieces_df = tokenize_and_shard(docs, tokenizer, width, shard_bytes)
    packed_df = map_shards(
        pieces_df, tokenizer, partial(_pack_shard, dtype, width, pad_id), _ROWS_SCHEMA
    )
    packed_df.write.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(packed_df.schema).parquet(path)


def best_fit_decreasing(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return each item's row, placing items longest first where they leave the least capacity."""
    capacity_tree = _CapacityTree(width)
    n_rows = 0
    row_assignments = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        if capacity_tree.largest >= length:
            row, capacity = capacity_tree.take_tightest(length)
        else:
            row, capacity, n_rows = n_rows, width, n_rows + 1
        row_assignments[item_idx] = row
        capacity_tree.add(row, capacity - length)
    return row_assignments


class _CapacityTree:
    """Open rows indexed by remaining capacity, with a range-maximum segment tree for lookups."""

    def __init__(self, width: int):
        self._leaves = 1 << width.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(width)]

    @property
    def largest(self) -> int:
        return self._tree[1]

    def add(self, row: int, capacity: int) -> None:
        self._rows[capacity].append(row)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int]:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        capacity = node - self._leaves
        if len(self._rows[capacity]) == 1:
            self._set(capacity, 0)
        return self._rows[capacity].pop(), capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node = node // 2


def _pack_shard(dtype: str, width: int, pad_id: int, shard: Shard) -> Batches:
    lengths = np.diff(shard.bounds)
    row_assignments = best_fit_decreasing(lengths, width)
    order = np.lexsort((-lengths, row_assignments))
    row_offsets = lengths_to_offsets(np.bincount(row_assignments))
    rows_per_batch = max(1, _BATCH_IDS // width)
    for first_row in range(0, len(row_offsets) - 1, rows_per_batch):
        batch_offsets = row_offsets[first_row : first_row + rows_per_batch + 1]
        piece_idx = order[batch_offsets[0] : batch_offsets[-1]]
        yield _build_matrix_batch(
            shard,
            piece_idx,
            batch_offsets - batch_offsets[0],
            first_row,
            dtype,
            width,
            pad_id,
        )


def _build_matrix_batch(
    shard: Shard,
    piece_idx: np.ndarray,
    row_offsets: np.ndarray,
    first_row: int,
    dtype: str,
    width: int,
    pad_id: int,
) -> pa.RecordBatch:
    """Build a batch of consecutive matrix rows from ordered piece indices and row offsets."""
    n_rows = len(row_offsets) - 1
    lengths = shard.bounds[piece_idx + 1] - shard.bounds[piece_idx]
    token_offsets = lengths_to_offsets(lengths)
    n_tokens = np.diff(token_offsets[row_offsets])
    cu_seqlens = np.insert(
        token_offsets[1:]
        - np.repeat(token_offsets[row_offsets[:-1]], np.diff(row_offsets)),
        row_offsets[:-1],
        0,
    )
    token_mask = (np.arange(width) < n_tokens[:, None]).ravel()

    def pad_rows(values: np.ndarray, pad_value: int) -> pa.Array:
        matrix = np.full(n_rows * width, pad_value, dtype)
        matrix[token_mask] = values.astype(dtype)
        return from_bytes(matrix, width * np.arange(n_rows + 1)).cast(pa.binary())

    return pa.record_batch(
        {
            "sequence_id": (shard.number << SEQUENCE_BITS)
            + first_row
            + np.arange(n_rows),
            "n_tokens": n_tokens,
            "doc_ids": to_list_array(shard.column("doc_id", piece_idx), row_offsets),
            "starts": to_list_array(shard.column("start", piece_idx), row_offsets),
            "cu_seqlens": to_list_array(
                cu_seqlens.astype(np.int32), row_offsets + np.arange(n_rows + 1)
            ),
            "input_ids": pad_rows(
                shard.ids_at(shard.bounds[piece_idx], lengths), pad_id
            ),
            "position_ids": pad_rows(concat_ranges(0, lengths), 0),
            "dtype": pa.repeat(dtype, n_rows),
        }
    )
