"""Edge list transformations and message passing shared by the graph algorithms."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.operators import dictionary
from cartweave.operators.joins import join_lookup
from cartweave.operators.pairs import both_directions
from cartweave.operators.sharding import sharded_by
from cartweave.workspace import checkpoint, materialize

# Maximum node count for broadcasting the state (a few numbers per node) on every iteration.
MAX_BROADCAST_NODES = 500_000

Combine = Callable[[DataFrame], DataFrame]


def remove_self_links(links: DataFrame) -> DataFrame:
    """Filter out links from a product to itself."""
    return links.filter(F.col("source_asin") != F.col("target_asin"))


def encode_node_ids(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an id dictionary in key order and the links encoded as ``(source, target)`` ids.

    Iterative algorithms shuffle and sort integers much faster than strings.
    """
    links = materialize(links)
    ids = dictionary.assign_dense_ids(dictionary.linked_keys(links))
    encoded = dictionary.encode_links(links, ids).selectExpr(
        "user_id source", "item_id target"
    )
    return ids, materialize(encoded)


def undirected_pairs(links: DataFrame) -> DataFrame:
    """Deduplicate a two-column edge list into ``(low, high)`` pairs, dropping self-loops."""
    endpoint_cols = links.columns
    pairs = links.select(
        F.least(*endpoint_cols).alias("low"), F.greatest(*endpoint_cols).alias("high")
    )
    return pairs.filter("low <> high").distinct()


def neighbor_edges(pairs: DataFrame) -> DataFrame:
    """Expand each ``(low, high)`` pair into ``(node, neighbor)`` edges in both directions."""
    return both_directions(pairs, ["low", "high"], ["node", "neighbor"])


def flag_nodes(
    df: DataFrame, selected_ids: DataFrame, node_count: int, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's dense id is in ``selected_ids``.

    ``selected_ids`` must have one column, named like the id column in ``df``. The ids are packed
    into a bitmap, 64 per row, and broadcast to avoid shuffling ``df`` on all but very large graphs.
    """
    (id_col,) = selected_ids.columns
    word_index = F.shiftright(id_col, 6).alias("_word")
    bit_mask = F.expr(f"shiftleft(1L, int({id_col} % 64))")
    bitmap = selected_ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    if node_count <= 64 * MAX_BROADCAST_NODES:
        bitmap = F.broadcast(bitmap)
    is_selected = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    joined = join_lookup(df.select("*", word_index), bitmap, "_word", "left")
    return joined.select(*df.columns, is_selected.alias(flag_col))


@contextmanager
def message_passing(
    edges: DataFrame, node_count: int, combine: Combine
) -> Iterator[Combine]:
    """Yield a function that sends a row per ``source`` along ``edges`` and materializes the result.

    ``combine`` aggregates the messages by ``target``. The cached edges keep their partitioning:
    a small state is broadcast to avoid a shuffle, and a large state is shuffled to match them.
    """
    if node_count <= MAX_BROADCAST_NODES:
        with sharded_by(edges, "target") as table:
            yield lambda state: checkpoint(
                combine(table.rows.join(F.broadcast(state), "source"))
            )
    else:
        with sharded_by(edges, "source") as table:
            yield lambda state: materialize(combine(table.join(state)))
