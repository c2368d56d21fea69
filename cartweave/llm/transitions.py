"""A compressed transition table for a byte-level automaton, with vectorized lookups."""

from collections.abc import Mapping, Sequence

import numpy as np

# Each entry stores the target state in its high bits and the input byte in its low bits.
_LABEL_BITS = 9
_NO_EDGE = 256


def pack_transitions(
    edges: Sequence[Mapping[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Compress sparse transitions into one table by row displacement (Tarjan and Yao, 1979).

    ``edges[s]`` maps an input byte to the next state from ``s``. Returns the table and each
    state's new id, which is the offset of its row.
    """
    size = 512 + 256 * len(edges)
    free_slots = bytearray(b"\x01") * size
    free_offsets = bytearray(b"\x01") * size
    offsets = [0] * len(edges)
    out_degree = None
    slot = 0
    # Place the densest rows first, so that sparser rows can fill the gaps.
    for state in sorted(range(len(edges)), key=lambda state: -len(edges[state])):
        row = list(edges[state]) or [0]
        if len(row) != out_degree:
            out_degree, slot = len(row), 255
        while True:
            slot = free_slots.find(1, slot + 1)
            offset = slot - row[0]
            if free_offsets[offset] and all(free_slots[offset + byte] for byte in row):
                break
        offsets[state], free_offsets[offset] = offset, 0
        for byte in row:
            free_slots[offset + byte] = 0

    table = np.full(max(offsets) + 256, _NO_EDGE, np.int64)
    for offset, row in zip(offsets, edges):
        for byte, target in row.items():
            table[offset + byte] = offsets[target] << _LABEL_BITS | byte
    return table, np.array(offsets)


def step(
    table: np.ndarray, states: np.ndarray, input_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each state has a transition on its input byte, and if so the next state."""
    entries = table.take(states + input_bytes)
    return entries & (2**_LABEL_BITS - 1) == input_bytes, entries >> _LABEL_BITS
