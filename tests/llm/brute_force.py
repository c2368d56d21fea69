"""Brute-force reference implementations used to verify the operators."""

import numpy as np
import xxhash

from tests.llm.samples import split_words

_LOWER_CASE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def compute_simhash(text):
    """Return the unsigned SimHash fingerprint of a text's four-word shingles."""
    words = split_words((text or "").translate(_LOWER_CASE))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_adjacency_matrix(fingerprints, max_distance):
    """Return the adjacency matrix of fingerprints within Hamming distance ``max_distance``."""
    codes = np.array(fingerprints, np.uint64)
    return np.bitwise_count(codes[:, None] ^ codes) <= max_distance


def min_component_ids(adjacency, ids):
    """Return the minimum non-null ID in each node's connected component."""
    labels, previous = np.arange(len(adjacency)), None
    while not np.array_equal(labels, previous):
        labels, previous = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1),
            labels,
        )
    min_ids = {}
    for label, node_id in zip(labels, ids):
        if node_id is not None:
            min_ids[label] = min(node_id, min_ids.get(label, node_id))
    return [min_ids.get(label) for label in labels]
