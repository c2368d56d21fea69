"""Find near-duplicate documents with SimHash (Charikar, 2002) and a Gray-order index.

Spark sorts the distinct fingerprints by Gray rank and splits them into blocks of bounded size. The
blocks are the index's upper nodes: their shared bits determine which block pairs can contain a
match, and a task searches each candidate pair top-down. See :mod:`cartweave.llm.gray_index`.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.kernels import Batches
from cartweave.graph.partitions import find_component_roots
from cartweave.llm import gray_index
from cartweave.llm.arrays import lengths_to_offsets, to_list_array, row_sums
from cartweave.llm.columns import doc_id, map_text
from cartweave.operators.joins import join_lookup
from cartweave.operators.sharding import estimate_task_count
from cartweave.workspace import materialize

BLOCK_SIZE = 1 << 18

_HASH_SEED = 42
_ROW_KEY = ["unnamed", "id", "digest"]
_BLOCKS_SCHEMA = "rotation int, first bigint, last bigint, ones bigint, zeros bigint, codes array<bigint>"


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of ``text``.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is
    ``shingle_words`` words joined by spaces, or all the words of a shorter text. A bit is set if
    it is set in the XXH64 hash (seed 42) of more than half the shingles, including duplicates, so
    a tie or a text with no words gives zero.
    """
    return map_text(partial(_compute_fingerprints, shingle_words), "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum id).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``; no link is
    missed. Texts are never truncated. Null and empty texts have fingerprint zero and are linked
    like any other. Duplicate rows are preserved. A row with a null id can connect other rows but
    never supplies the component id, which is null if every id in the component is null. Empty
    input gives empty output, and other columns are ignored.
    """
    fingerprints_df = docs.select(
        doc_id(), fingerprint(shingle_words).alias("fingerprint")
    )
    with_roots_df = _with_component_roots(fingerprints_df, max_distance, block_size)
    component_ids_df = with_roots_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(with_roots_df, component_ids_df, "root").drop("root")


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and then by the remaining columns cast to a string.
    """
    key_exprs = doc_id().isNull(), F.coalesce(doc_id(), F.lit(0)), F.xxhash64("text")
    key_cols = [expr.alias(name) for expr, name in zip(key_exprs, _ROW_KEY)]
    fingerprints_df = docs.select(
        *key_cols, fingerprint(shingle_words).alias("fingerprint")
    )
    groups = _with_component_roots(fingerprints_df, max_distance, block_size).groupBy(
        "root"
    )
    retained_keys_df = groups.agg(F.min(F.struct(*_ROW_KEY)).alias("key")).select(
        "key.*"
    )

    # Use positional names so that columns can be packed into a struct regardless of their names.
    fields = [f"column_{position}" for position in range(len(docs.columns))]
    non_text_fields = [
        field for field, column in zip(fields, docs.columns) if column.lower() != "text"
    ]
    first_row = F.min_by(
        F.struct(*fields), F.struct(*non_text_fields).cast("string")
    ).alias("row")
    # The join reuses the aggregate's partitioning, so the texts are shuffled once.
    distinct_df = (
        docs.select("*", *key_cols)
        .toDF(*fields, *_ROW_KEY)
        .groupBy(*_ROW_KEY)
        .agg(first_row)
    )
    return (
        distinct_df.join(retained_keys_df, _ROW_KEY, "left_semi")
        .select("row.*")
        .toDF(*docs.columns)
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges giving the same components as all fingerprint pairs within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    distinct_df = materialize(fingerprints.select("fingerprint").distinct())
    starts = gray_index.segment_starts(max_distance)
    n_partitions = estimate_task_count(
        distinct_df.sparkSession, len(starts) * distinct_df.count()
    )
    rotations = F.array(
        *(_rotate_left(F.col("fingerprint"), start) for start in starts)
    )
    ranked_df = distinct_df.select(F.posexplode(rotations).alias("rotation", "code"))
    ranked_df = ranked_df.withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    blocks_df = materialize(
        ranked_df.repartitionByRange(n_partitions, "rotation", "rank")
        .sortWithinPartitions("rotation", "rank")
        .drop("rank")
        .mapInArrow(partial(_build_blocks, block_size), _BLOCKS_SCHEMA)
    )

    pairs_df = _candidate_block_pairs(blocks_df.drop("codes"), max_distance)
    for side in ("left", "right"):
        codes_df = blocks_df.select("rotation", "first", "codes").toDF(
            "rotation", side, f"{side}_codes"
        )
        pairs_df = join_lookup(pairs_df, codes_df, ["rotation", side], "left")
    search = partial(_search_blocks, max_distance)
    return pairs_df.repartition(n_partitions).mapInArrow(
        search, "low bigint, high bigint"
    )


def _with_component_roots(
    df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Add ``root``, the representative fingerprint of the row's connected component."""
    df = materialize(df)
    roots_df = find_component_roots(hamming_links(df, max_distance, block_size))
    with_roots_df = join_lookup(
        df, roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return with_roots_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, shingle_counts = [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        # On bytes, lower() and split() only handle ASCII letters and whitespace.
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)
        )
        hashes.append(np.fromiter(digests, np.uint64))
        shingle_counts.append(len(hashes[-1]))
    hashes = np.concatenate(hashes)
    offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(32, dtype=np.uint64):
        # Count two bit positions at once, one in each 32-bit half of the sum.
        bit_counts = row_sums(
            hashes >> bit & np.uint64(1 << 32 | 1), offsets, np.uint64
        )
        has_majority = (
            2 * bit_counts.view(np.uint32).reshape(-1, 2) > np.diff(offsets)[:, None]
        )
        fingerprints |= has_majority.astype(np.uint32).view(np.uint64).ravel() << bit
    return pa.array(fingerprints.view(np.int64))


def _rotate_left(code: Column, bits: int) -> Column:
    return F.shiftleft(code, bits).bitwiseOR(F.shiftrightunsigned(code, -bits % 64))


def _build_blocks(size: int, batches: Batches) -> Batches:
    """Group sorted codes into single-rotation index blocks and record each block's shared bits."""
    for rotation, codes in _chunk_by_rotation(batches, size):
        yield pa.record_batch(
            {
                "rotation": pa.array([rotation], pa.int32()),
                "first": codes[:1],
                "last": codes[-1:],
                "ones": [np.bitwise_and.reduce(codes)],
                "zeros": [np.bitwise_and.reduce(~codes)],
                "codes": to_list_array(codes, [0, len(codes)]),
            }
        )


def _chunk_by_rotation(batches: Batches, size: int) -> Iterator[tuple[int, np.ndarray]]:
    rotation, buffer = None, np.empty(0, np.int64)
    for batch in batches:
        rotations, codes = map(np.asarray, batch.columns)
        for next_rotation in np.unique(rotations).tolist():
            if next_rotation != rotation and len(buffer):
                yield rotation, buffer
                buffer = buffer[:0]
            rotation = next_rotation
            buffer = np.append(buffer, codes[rotations == next_rotation])
            while len(buffer) >= size:
                yield rotation, buffer[:size]
                buffer = buffer[size:]
    if len(buffer):
        yield rotation, buffer


def _candidate_block_pairs(blocks_df: DataFrame, max_distance: int) -> DataFrame:
    """Return block pairs whose shared bits allow a match, plus each block with a null ``right``.

    Matching codes have the same top segment. Blocks are contiguous ranges of one sort order, so
    two blocks can only share a top segment that appears at the start or end of both.
    """
    rotations = range(max_distance + 1)
    ends_by_rotation = [
        gray_index.segment_ends(max_distance, rotation) for rotation in rotations
    ]
    shifts = F.lit([[64 - end for end in ends] for ends in ends_by_rotation])
    top_segments_sql = "array(shiftrightunsigned(first, shifts[0]), shiftrightunsigned(last, shifts[0]))"
    nodes_df = blocks_df.withColumn("shifts", shifts[F.col("rotation")])
    nodes_df = nodes_df.withColumn(
        "top", F.explode(F.array_distinct(F.expr(top_segments_sql)))
    )
    diff_bits_sql = "(a.ones & b.zeros) | (a.zeros & b.ones)"
    distance_conditions = (
        F.expr(
            f"bit_count(shiftrightunsigned({diff_bits_sql}, a.shifts[{max_diff_bits}]))"
        )
        <= max_diff_bits
        for max_diff_bits in rotations
    )
    pairs_df = (
        nodes_df.alias("a")
        .join(nodes_df.alias("b"), ["rotation", "top"])
        .filter(reduce(and_, distance_conditions, F.expr("a.first < b.first")))
        .select("rotation", "a.first", "b.first")
    )
    self_pairs_df = blocks_df.select("rotation", "first", F.lit(None))
    return pairs_df.toDF("rotation", "left", "right").union(self_pairs_df)


def _search_blocks(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        for rotation, *blocks in zip(
            batch["rotation"].to_pylist(), *batch.columns[-2:]
        ):
            blocks = [
                np.asarray(block.values).view(np.uint64)
                for block in blocks
                if block.is_valid
            ]
            ends = gray_index.segment_ends(max_distance, rotation)
            roots = gray_index.link_codes(
                blocks[0], blocks[1] if blocks[1:] else None, ends
            )
            codes = np.concatenate(blocks)
            shift = gray_index.segment_starts(max_distance)[rotation]
            fingerprints = (
                codes >> np.uint64(shift) | codes << np.uint64(-shift % 64)
            ).view(np.int64)
            is_non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {
                    "low": fingerprints[roots[is_non_root]],
                    "high": fingerprints[is_non_root],
                }
            )
