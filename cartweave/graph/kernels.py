"""Graph kernels that run in memory on a single size-bounded partition of edges."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from cartweave.functions.kernels import Batches

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``roots`` along a 2-by-n edge array and return each node's smallest connected node."""
    roots, edges = roots.copy(), roots[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def local_leaders(batches: Batches) -> Batches:
    """Map each node to the lowest-hash node of its connected component within the partition.

    Reads ``(low, high, low_draw, high_draw)`` and yields ``(node, offered, draw)``, where
    ``offered`` is the candidate leader and the draw columns hold node hashes.
    """
    batch_list = list(batches)
    if not batch_list:
        return
    endpoints = pa.concat_arrays(
        [batch[name] for name in ("low", "high") for batch in batch_list]
    )
    hashes = np.concatenate(
        [batch[name] for name in ("low_draw", "high_draw") for batch in batch_list]
    )
    hash_order = hashes.argsort()
    nodes = endpoints.take(hash_order).unique()
    node_indices = np.asarray(pc.index_in(endpoints, nodes))
    node_hashes = np.empty(len(nodes), dtype=np.int64)
    node_hashes[node_indices] = hashes

    roots = merge_components(np.arange(len(nodes)), node_indices.reshape(2, -1))
    candidates = {
        "node": nodes,
        "offered": nodes.take(roots),
        "draw": node_hashes[roots],
    }
    yield pa.record_batch(candidates)


def peel_locally(batches: Batches, min_degree: int) -> Batches:
    """Iteratively prune a partition's nodes below ``min_degree`` and yield their ``(side, id)``.

    Input edges include ``user_degree`` and ``item_degree``. Each edge is visited at most twice.
    """
    batch_list = list(batches)
    if not batch_list:
        return
    edges, sides, endpoints, degrees = pa.Table.from_batches(batch_list), [], [], []
    for side in ("user", "item"):
        ids, first_idx, node = np.unique(
            edges[f"{side}_id"], return_index=True, return_inverse=True
        )
        sides.append((side, ids, len(degrees)))
        endpoints.append(node + len(degrees))
        degrees += np.asarray(edges[f"{side}_degree"])[first_idx].tolist()
    sources = np.concatenate(endpoints)
    neighbors = np.concatenate(endpoints[::-1])
    neighbors = neighbors[sources.argsort()]
    offsets = np.r_[0, np.bincount(sources).cumsum()]

    frontier = [node for node, degree in enumerate(degrees) if degree < min_degree]
    while frontier:
        node = frontier.pop()
        for neighbor in neighbors[offsets[node] : offsets[node + 1]].tolist():
            degrees[neighbor] -= 1
            if degrees[neighbor] == min_degree - 1:
                frontier.append(neighbor)
    for side, ids, first_idx in sides:
        pruned_ids = ids[
            np.array(degrees[first_idx : first_idx + len(ids)]) < min_degree
        ]
        if len(pruned_ids):
            yield pa.record_batch(
                {"side": pa.repeat(side, len(pruned_ids)), "id": pruned_ids}
            )
