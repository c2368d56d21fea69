"""Reproducible, lossless sampling of SentencePiece segmentations (Kudo, 2018).

Forward filtering sums the weights of all segmentations up to each position of a text. Backward
sampling then draws pieces from last to first, each in proportion to the weight of the
segmentations that it would complete.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.llm import transitions
from cartweave.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    from_bytes,
    to_list_array,
    concat_ranges,
    to_struct_array,
    to_bytes,
)
from cartweave.llm.columns import map_text, with_struct_fields

# Runs with no guaranteed piece boundary, such as one repeated letter, are split at about this size
# to avoid straggler tasks. Only pieces that would span a split are excluded.
MAX_SEGMENT_BYTES = 4096

_SPACE_MARK = "▁"
_REPLACEMENT_BYTES = "\ufffd".encode()
_CHUNK_BYTES = 1 << 20
_PROBABILITY_BITS = 32


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: each id's bytes and log probability, and a trie of the pieces.

    The trie stores pieces in reverse byte order; ``piece_at`` maps each state to the piece id it
    matches, or -1. Text is not normalised, because normalisation is lossy.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    adds_space: bool
    trie: np.ndarray
    root: int
    piece_at: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model with byte fallback. It is serialised to tasks, which do not need the file.

        Unigram model scores are log probabilities. BPE model scores are integer merge ranks, which
        are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(model.is_byte(byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]

        surfaces = [b""] * len(model)
        surfaces[model.unk_id()] = _REPLACEMENT_BYTES
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        edges, terminal_states = [{}], []
        for piece_id in normal_ids:
            surfaces[piece_id], state = (
                model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(),
                0,
            )
            for byte in reversed(surfaces[piece_id]):
                state = edges[state].setdefault(byte, len(edges))
                if state == len(edges):
                    edges.append({})
            terminal_states.append(state)
        trie, state_ids = transitions.pack_transitions(edges)
        piece_at = np.full(len(trie), -1, np.int32)
        piece_at[state_ids[terminal_states]] = normal_ids

        scores = np.array(model.get_score(normal_ids))
        if (scores == scores.round()).all():
            zipf = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf / zipf.sum())
        log_probs = np.full(len(model), scores.min())
        log_probs[normal_ids] = scores
        adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        surfaces = pa.array(surfaces, pa.large_binary())
        return cls(
            surfaces, log_probs, byte_ids, adds_space, trie, int(state_ids[0]), piece_at
        )


def encode(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    verify: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, a segmentation sampled in proportion to ``probability ** alpha``.

    Sampling is deterministic given the text, the ``key_col`` value and ``seed``; use a new seed for
    each epoch. Equally likely segmentations are sampled equally often, and duplicate rows get the
    same result. Null keys are valid. A null text returns null and an empty text returns no pieces;
    texts are never truncated. Empty input returns an empty DataFrame. Existing columns are
    preserved unless an output column of the same name overwrites them.

    ``verify`` decodes each sample in the same task and adds ``lossless``, true if it round-trips.
    """
    inner_pairs = _inner_byte_pairs(model)

    def encode_batch(texts: pa.Array, seeds: pa.Array, has_text: pa.Array) -> pa.Array:
        ids = _sample_segmentations(model, inner_pairs, alpha, texts, seeds)
        fields = {
            "piece_ids": (
                pc.if_else(has_text, ids, None) if has_text.false_count else ids
            )
        }
        if verify:
            fields["lossless"] = pc.equal(
                _decode_batch(model, ids), texts.cast(pa.binary())
            )
        return to_struct_array(**fields)

    schema = (
        "piece_ids array<int>, lossless boolean" if verify else "piece_ids array<int>"
    )
    inputs = F.xxhash64(F.lit(seed).cast("bigint"), key_col), F.col("text").isNotNull()
    return with_struct_fields(
        docs, map_text(encode_batch, schema, *inputs, chunk_bytes=_CHUNK_BYTES)
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control ids are skipped. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        bounds = lengths_to_offsets(
            np.asarray(pc.list_value_length(id_lists).fill_null(0))
        )
        decoded = [
            _decode_batch(model, id_lists[chunk])
            for chunk in bounded_slices(bounds, _CHUNK_BYTES)
        ]
        return pa.concat_arrays(decoded)

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))


def _decode_batch(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids = np.asarray(id_lists.flatten().fill_null(-1))
    pieces = model.surfaces.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(model.surfaces)))
    )
    data, piece_bounds = to_bytes(pieces.fill_null(_REPLACEMENT_BYTES))
    counts = np.asarray(pc.list_value_length(id_lists).fill_null(0))
    texts = from_bytes(data, piece_bounds[lengths_to_offsets(counts)]).cast(pa.binary())
    if model.adds_space:
        trimmed = pc.binary_replace_slice(texts, 0, 1, "")
        texts = pc.if_else(pc.starts_with(texts, " "), trimmed, texts)
    return pc.if_else(id_lists.is_valid(), texts, None)


def _inner_byte_pairs(model: PieceModel) -> np.ndarray:
    """Flag byte pairs that can occur inside a piece or character. Any other pair is a boundary."""
    inner_pairs = np.zeros((256, 256), bool)
    inner_pairs[:, 0x80:0xC0] = True
    data, bounds = to_bytes(model.surfaces)
    inner_positions = np.setdiff1d(np.arange(len(data)), bounds)
    inner_pairs[data[inner_positions - 1], data[inner_positions]] = True
    return inner_pairs


def _sample_segmentations(
    model: PieceModel,
    inner_pairs: np.ndarray,
    alpha: float,
    texts: pa.Array,
    seeds: pa.Array,
) -> pa.Array:
    """Run vectorised backward sampling over all segments between guaranteed piece boundaries.

    Segments, which are mostly words, are deduplicated to share their lattice and forward pass.
    """
    data, bounds = to_bytes(texts)
    if model.adds_space:
        non_empty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][non_empty], ord(" "))
        bounds = bounds + lengths_to_offsets(non_empty)
    segment_bounds = _find_segment_boundaries(inner_pairs, data, bounds)
    segments = from_bytes(data, segment_bounds).dictionary_encode()
    distinct_data, distinct_bounds = to_bytes(segments.dictionary)
    lattice = _Lattice(model, alpha, distinct_data, distinct_bounds)

    rng_base = np.repeat(
        np.asarray(seeds) - bounds[:-1],
        np.diff(np.searchsorted(segment_bounds, bounds)),
    )
    starts = segment_bounds[:-1]
    positions = segment_bounds[1:] - 1
    shifts = distinct_bounds[np.asarray(segments.indices)] - starts
    ids_by_end = np.full(len(data), -1, np.int32)
    while len(positions):
        edges = lattice.draw(positions + shifts, _uniform(rng_base + positions))
        ids_by_end[positions] = lattice.pieces[edges]
        positions = positions - lattice.lengths[edges]
        active = np.flatnonzero(positions >= starts)
        starts = starts[active]
        positions = positions[active]
        shifts = shifts[active]
        rng_base = rng_base[active]
    ends = np.flatnonzero(ids_by_end >= 0)
    return to_list_array(ids_by_end[ends], np.searchsorted(ends, bounds))


def _find_segment_boundaries(
    inner_pairs: np.ndarray, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~inner_pairs.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    for segment in np.flatnonzero(np.diff(segment_bounds) > MAX_SEGMENT_BYTES):
        start, end = segment_bounds[segment : segment + 2]
        char_starts = np.flatnonzero((data[start:end] & 0xC0) != 0x80)
        is_boundary[
            start
            + char_starts[np.diff(char_starts // MAX_SEGMENT_BYTES, prepend=0) > 0]
        ] = True
    return np.flatnonzero(is_boundary)


class _Lattice:
    """Candidate pieces ending at each byte of the segments, with forward-filtered probabilities."""

    def __init__(
        self, model: PieceModel, alpha: float, data: np.ndarray, bounds: np.ndarray
    ):
        depth = concat_ranges(1, np.diff(bounds))
        # Reindex bytes by depth so that each step of the forward pass is one contiguous slice.
        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        self._node_of = np.empty(len(data), np.int64)
        self._node_of[by_depth] = np.arange(len(data))
        nodes, self.pieces, self.lengths = _match_pieces(
            model, data, by_depth, depth[by_depth]
        )
        self._first = lengths_to_offsets(np.bincount(nodes, minlength=len(data)))

        end_positions = by_depth[nodes]
        sources = np.where(
            self.lengths < depth[end_positions],
            self._node_of[end_positions - self.lengths],
            -1,
        )
        log_weights = alpha * model.log_probs[self.pieces]
        forward = np.zeros(len(data) + 1)
        first_edges = np.flatnonzero(np.diff(nodes, prepend=-1))
        level_bounds = np.searchsorted(
            first_edges, self._first[lengths_to_offsets(np.bincount(depth)[1:])]
        )
        edge_bounds = np.append(first_edges, len(nodes))
        for start, end in zip(level_bounds[:-1].tolist(), level_bounds[1:].tolist()):
            if start < end:
                edges = slice(edge_bounds[start], edge_bounds[end])
                group_starts = first_edges[start:end]
                log_weights[edges] += forward[sources[edges]]
                forward[nodes[group_starts]] = np.logaddexp.reduceat(
                    log_weights[edges], group_starts - group_starts[0]
                )

        # Fixed-point sums are exact, so a sample does not depend on the rest of the batch.
        scaled_probs = np.ceil(
            np.exp(log_weights - forward[nodes]) * 2**_PROBABILITY_BITS
        ).astype(np.int64)
        self._cumulative = lengths_to_offsets(scaled_probs)

    def draw(self, positions: np.ndarray, random_values: np.ndarray) -> np.ndarray:
        """Sample one edge ending at each position, using the corresponding uniform random value."""
        nodes = self._node_of[positions]
        edges = self._first[nodes]
        edge_stops = self._first[nodes + 1]
        targets = np.minimum(
            self._cumulative[edges] + random_values, self._cumulative[edge_stops] - 1
        )
        pending = np.flatnonzero(self._cumulative[edges + 1] <= targets)
        while len(pending):
            edges[pending] += 1
            pending = pending[self._cumulative[edges[pending] + 1] <= targets[pending]]
        return edges


def _match_pieces(
    model: PieceModel, data: np.ndarray, end_positions: np.ndarray, depth: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the node, id and length of each piece ending at ``end_positions``, sorted by node.

    Characters with no piece of their own fall back to byte pieces.
    """
    is_char_start = (data & 0xC0) != 0x80
    char_index = np.cumsum(is_char_start) - 1
    has_piece = np.zeros(is_char_start.sum(), bool)
    nodes = np.arange(len(end_positions))
    states = np.full(len(end_positions), model.root)
    length = 0
    matches = []
    while len(nodes):
        active, states = transitions.step(
            model.trie, states, data[end_positions[nodes] - length]
        )
        nodes = nodes[active]
        states = states[active]
        length = length + 1
        pieces = model.piece_at[states]
        end_nodes = nodes[pieces >= 0]
        pieces = pieces[pieces >= 0]
        matches.append((end_nodes, pieces, np.full(len(end_nodes), length, np.int32)))
        if length <= 4:
            last_char = char_index[end_positions[end_nodes]]
            first_char = char_index[end_positions[end_nodes] - length + 1]
            has_piece[last_char[last_char == first_char]] = True
        can_extend = depth[nodes] > length
        nodes = nodes[can_extend]
        states = states[can_extend]
    fallback_nodes = np.flatnonzero(~has_piece[char_index[end_positions]])
    matches.append(
        (
            fallback_nodes,
            model.byte_ids[data[end_positions[fallback_nodes]]],
            np.ones(len(fallback_nodes), np.int32),
        )
    )
    nodes, pieces, lengths = map(np.concatenate, zip(*matches))
    order = np.argsort(nodes, kind="stable")
    return nodes[order], pieces[order], lengths[order]


def _uniform(counters: np.ndarray) -> np.ndarray:
    """Map each counter to a uniform 32-bit integer with SplitMix64 (Steele, Lea and Flood, 2014)."""
    mixed = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ mixed >> 31) >> 64 - _PROBABILITY_BITS).view(np.int64)
