"""Pack documents into sequences with roughly equal transformer compute cost."""

import heapq
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartweave.functions.kernels import Batches
from cartweave.llm.arrays import bounded_slices, lengths_to_offsets, from_bytes
from cartweave.llm.token_pieces import (
    SEQUENCE_BITS,
    SHARD_BYTES,
    Shard,
    Tokenizer,
    map_shards,
    tokenize_and_shard,
)

_PACKED_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, cost double, ids binary"
)
_BATCH_IDS = 1 << 20


@dataclass(frozen=True)
class CostModel:
    """Compute cost of a piece of ``n`` tokens: ``linear * n + quadratic * n ** 2``.

    A layer with hidden size ``d`` takes about ``24 * d ** 2 * n`` operations for its projections
    and ``4 * d * n ** 2`` for attention within the piece. The defaults use that ratio for a hidden
    size of 2048.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, num_tokens):
        return num_tokens * (self.linear + self.quadratic * num_tokens)


def pack_by_cost(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 4096,
    cost: CostModel = CostModel(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A piece covers ``length`` tokens from position ``start`` in a document of ``doc_tokens``
    tokens; ``ids`` stores its token ids as little-endian 32-bit integers. It is placed at
    ``offset`` in ``sequence_id``, which is filled contiguously from 0. Each shard uses the minimum
    number of sequences, so its total padding is less than one sequence. See
    :func:`balance_sequences` for the algorithm and tie-breaking rules.

    All rows are packed, including duplicates and rows with a null ``doc_id``. Null or empty text
    produces only the end token, and long text is split without truncation. Empty input produces
    no pieces. Other columns are ignored.
    """
    pieces = tokenize_and_shard(docs, tokenizer, capacity, shard_bytes)
    return map_shards(
        pieces, tokenizer, partial(_pack_shard, capacity, cost), _PACKED_SCHEMA
    )


def balance_sequences(
    lengths: list[int], capacity: int, cost: CostModel
) -> list[tuple[int, ...]]:
    """Assign items to sequences, returning ``(sequence, offset, item, item_offset, length)`` tuples.

    Items are processed longest first, and each goes to the lowest-cost sequence it fits in. An
    item that fits nowhere is split: its prefix fills the sequence with the most free space, and
    the remainder is requeued with ``item_offset`` advanced past that prefix. Ties are broken by
    lowest item index and lowest sequence index.
    """
    pending = sorted((-length, item, 0) for item, length in enumerate(lengths))
    sequences = range(-(-sum(lengths) // capacity))
    # Lengths never increase, so a sequence that fits one item stays available until it is next used.
    available = [(0.0, sequence, capacity) for sequence in sequences]
    too_full = []
    placements = []
    while pending:
        neg_size, item, item_offset = heapq.heappop(pending)
        length = -neg_size
        while too_full and (-too_full[0][0] >= length or not available):
            neg_size, total_cost, sequence = heapq.heappop(too_full)
            heapq.heappush(available, (total_cost, sequence, -neg_size))
        total_cost, sequence, free_space = heapq.heappop(available)
        piece_length = min(length, free_space)
        placements.append(
            (sequence, capacity - free_space, item, item_offset, piece_length)
        )
        if piece_length < length:
            heapq.heappush(
                pending, (piece_length - length, item, item_offset + piece_length)
            )
        if piece_length < free_space:
            heapq.heappush(
                too_full,
                (piece_length - free_space, total_cost + cost(piece_length), sequence),
            )
    return sorted(placements)


def _pack_shard(capacity: int, cost: CostModel, shard: Shard) -> Batches:
    placements = np.array(
        balance_sequences(np.diff(shard.bounds).tolist(), capacity, cost), np.int64
    )
    for row_slice in bounded_slices(lengths_to_offsets(placements[:, -1]), _BATCH_IDS):
        sequence, offset, item, item_offset, length = placements[row_slice].T
        ids = shard.ids_at(shard.bounds[item] + item_offset, length).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": shard.column("doc_id", item),
                "start": pc.add(shard.column("start", item), item_offset),
                "length": length,
                "doc_tokens": shard.column("doc_tokens", item),
                "sequence_id": (shard.number << SEQUENCE_BITS) + sequence,
                "offset": offset,
                "cost": cost(length.astype(float)),
                "ids": from_bytes(ids, lengths_to_offsets(length)).cast(pa.binary()),
            }
        )
