"""A hierarchical index of 64-bit codes for Hamming joins (Tang et al., 2015).

In Gray order, adjacent codes share most of their leading bits. Each node covers a contiguous range
of codes and stores the bits common to all of them. Bits that two nodes both store but disagree on
give a lower bound on the Hamming distance between their codes, and this bound never decreases at
deeper levels. A node pair that exceeds the distance budget is therefore pruned along with all its
descendants.

The budget grows with depth. Split the bits into ``distance + 1`` segments arranged in a ring. For
any two codes within ``distance``, there is a starting segment such that the first ``j`` segments
contain fewer than ``j`` differing bits, for every ``j`` (the cycle lemma; Qin and Xiao, 2018).
Building the index for each rotation therefore lets it require an exact match on the leading
segment without missing any pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cartweave.graph.kernels import merge_components

_FANOUT = 4
_MAX_PAIRS = 1 << 14


def segment_starts(distance: int) -> list[int]:
    """Return the starting bit offset of each segment in the ring."""
    return [64 * segment // (distance + 1) for segment in range(distance + 1)]


def segment_ends(distance: int, rotation: int) -> list[int]:
    """Return the cumulative bit lengths of a rotation's segments, ending at 64."""
    starts = segment_starts(distance)
    return sorted((start - starts[rotation] - 1) % 64 + 1 for start in starts)


@dataclass(frozen=True)
class _TreeLevel:
    """Per-node masks of the bits that are set (``ones``) or clear (``zeros``) in all its codes."""

    ones: np.ndarray
    zeros: np.ndarray


def link_codes(
    codes: np.ndarray, other_codes: np.ndarray | None, ends: list[int]
) -> np.ndarray:
    """Join Gray-ordered ``codes`` with ``other_codes`` within the distance budget set by ``ends``.

    Performs a self-join if ``other_codes`` is None. Returns the root (lowest position) of the
    connected component for each element of ``codes`` followed by ``other_codes``. Nodes known to
    be in the same component are skipped, which avoids quadratic work on dense clusters.
    """
    sides = [codes] if other_codes is None else [codes, other_codes]
    height = 1
    while _FANOUT**height < max(map(len, sides)):
        height += 1
    trees = [_build_tree_levels(side, height) for side in sides]
    offset = 0 if other_codes is None else len(codes)
    all_codes = np.concatenate(sides)
    # Linking adjacent codes in Gray order is enough to connect most of a dense cluster.
    adjacent_matches = np.flatnonzero(
        np.bitwise_count(all_codes[:-1] ^ all_codes[1:]) < len(ends)
    )
    roots, edge_batches, node_roots = (
        np.arange(len(all_codes)),
        [np.array([adjacent_matches, adjacent_matches + 1])],
        [],
    )

    stack = [(height, np.zeros((2, 1), np.int64))]
    while stack:
        if not node_roots or sum(edges.shape[1] for edges in edge_batches) > len(roots):
            roots, edge_batches = merge_components(roots, np.hstack(edge_batches)), []
            roots_by_side = roots[: len(codes)], roots[offset:]
            node_roots = [_common_roots(side, height) for side in roots_by_side]
        level, pairs = stack.pop()
        pairs = _within_budget(pairs, trees[0][level], trees[-1][level], ends)
        left = node_roots[0][level][pairs[0]]
        right = node_roots[1][level][pairs[1]]
        pairs = pairs[:, (left != right) | (left < 0)]
        if level:
            sizes = [len(trees[side][level - 1].ones) for side in (0, -1)]
            stack += [
                (level - 1, batch)
                for batch in _iter_child_pairs(pairs, sizes, other_codes is None)
            ]
        elif pairs.size:
            edge_batches.append(pairs + [[0], [offset]])
    return merge_components(roots, np.hstack(edge_batches)) if edge_batches else roots


def _build_tree_levels(codes: np.ndarray, height: int) -> list[_TreeLevel]:
    levels = [_TreeLevel(codes, ~codes)]
    for _ in range(height):
        ones, zeros = levels[-1].ones, levels[-1].zeros
        starts = np.arange(0, len(ones), _FANOUT)
        levels.append(
            _TreeLevel(
                *(np.bitwise_and.reduceat(bits, starts) for bits in (ones, zeros))
            )
        )
    return levels


def _within_budget(
    pairs: np.ndarray, left: _TreeLevel, right: _TreeLevel, ends: list[int]
) -> np.ndarray:
    left_idx, right_idx = pairs
    diff_bits = (
        left.ones[left_idx] & right.zeros[right_idx]
        | left.zeros[left_idx] & right.ones[right_idx]
    )
    in_budget = np.ones(len(diff_bits), bool)
    for budget, end in enumerate(ends):
        in_budget &= np.bitwise_count(diff_bits >> np.uint64(64 - end)) <= budget
    return pairs[:, in_budget]


def _iter_child_pairs(
    pairs: np.ndarray, sizes: list[int], is_self_join: bool
) -> Iterator[np.ndarray]:
    child_offsets = np.indices((_FANOUT, _FANOUT)).reshape(2, 1, -1)
    children = (_FANOUT * pairs[:, :, None] + child_offsets).reshape(2, -1)
    in_bounds = (children[0] < sizes[0]) & (children[1] < sizes[1])
    children = children[
        :, in_bounds & (children[0] <= children[1]) if is_self_join else in_bounds
    ]
    for start in range(0, children.shape[1], _MAX_PAIRS):
        yield children[:, start : start + _MAX_PAIRS]


def _common_roots(roots: np.ndarray, height: int) -> list[np.ndarray]:
    """Return, per level, the component root shared by each node's codes, or -1 if they differ."""
    levels = [roots]
    for _ in range(height):
        starts = np.arange(0, len(levels[-1]), _FANOUT)
        min_root, max_root = (
            ufunc.reduceat(levels[-1], starts) for ufunc in (np.minimum, np.maximum)
        )
        levels.append(np.where(min_root == max_root, min_root, -1))
    return levels
