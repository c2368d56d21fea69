"""PageRank and random walks on the co-purchase graph. Links must be deduplicated."""

from contextlib import ExitStack
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions import vectors
from cartweave.functions.kernels import gram_matrix
from cartweave.graph.edges import (
    Combine,
    flag_nodes,
    message_passing,
    encode_node_ids,
    remove_self_links,
)
from cartweave.operators.dictionary import with_key
from cartweave.operators.joins import join_lookup
from cartweave.operators.sharding import cached, estimate_aggregation_tasks, sharded_by
from cartweave.workspace import delete_materialized, materialize

_STEPS_PER_CYCLE = 14
# Maximum push iterations on a cached state before it is materialized to truncate its lineage.
_PUSHES_PER_REPARTITION = 4
_ENTRY_KEY = ("node", "ending")


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each linked product's PageRank ``score``, normalised to a mean of 1.

    Score lost at dangling nodes is redistributed uniformly, which only rescales the result, so
    this solves ``score = 1 + damping * inflow`` and normalises once at the end. The maximum
    residual of that equation bounds the relative error of every score, and iteration stops when
    it is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    ids, links = encode_node_ids(links)
    state = ids.selectExpr("product_id AS source", "0D AS score", "1D AS residual")
    history = None
    with message_passing(
        _transition_probabilities(links, damping), ids.count(), _aggregate_inflow
    ) as propagate:
        while not state.filter(F.abs("residual") > tolerance).isEmpty():
            history, previous_history = _propagate_residuals(propagate, state), history
            state = _apply_gmres_update(history)
            delete_materialized(previous_history)
    normalised = F.col("score") / state.agg(F.avg("score")).scalar()
    return with_key(state, ids, "source", "asin").select(
        "asin", normalised.alias("score")
    )


def _aggregate_inflow(messages: DataFrame) -> DataFrame:
    return messages.groupBy(F.col("target").alias("source")).agg(
        F.expr("max(step) + 1 AS step"), F.expr("sum(flow * chance) AS flow")
    )


def _propagate_residuals(propagate: Combine, state: DataFrame) -> DataFrame:
    """Propagate residuals for one cycle, collecting each node's per-step values in ``flows``."""
    iterates = [state.selectExpr("source", "0 AS step", "residual AS flow")]
    for _ in range(_STEPS_PER_CYCLE):
        iterates.append(propagate(iterates[-1]))
    flow_exprs = [
        f"sum(if(step = {step}, flow, 0))" for step in range(_STEPS_PER_CYCLE + 1)
    ]
    by_node = reduce(DataFrame.union, iterates).groupBy("source")
    history = by_node.agg(F.expr(f"array({', '.join(flow_exprs)}) AS flows"))
    history = materialize(history.join(state, "source"))
    delete_materialized(*iterates)
    return history


def _apply_gmres_update(history: DataFrame) -> DataFrame:
    """Add the flows to the scores, weighted as in restarted GMRES (Saad and Schultz, 1986).

    Power iteration gives every flow a weight of 1. Fitting the weights to minimise the next
    residual converges in about a third as many iterations, but can stagnate. The fitted weights
    are used only if they give a lower residual L1 norm than power iteration, which always shrinks
    it by the damping factor per iteration. This guarantees convergence on every graph.
    """
    size = _STEPS_PER_CYCLE
    # Adding flows[i] to the score reduces the residual by reliefs[i] = flows[i] - flows[i + 1].
    reductions_sql = ", ".join(
        f"flows[{step}] - flows[{step + 1}]" for step in range(size)
    )
    history = history.withColumn(
        "reliefs", F.expr(f"array({reductions_sql}, flows[{size}])")
    )
    gram = gram_matrix(history, "reliefs", size + 1)
    scale = np.sqrt(np.diag(gram)[:size])
    scale[scale == 0] = 1
    normal_matrix = gram[:size, :size] / np.outer(scale, scale)
    fitted_weights = (
        1
        + np.linalg.lstsq(normal_matrix, gram[:size, size] / scale, rcond=1e-14)[0]
        / scale
    )
    weighted = history.withColumn("weights", vectors.vector_literal(fitted_weights))
    residual = F.col("flows")[0] - vectors.dot("reliefs", "weights", size)
    last_flow = F.col("flows")[size]
    if not weighted.agg(F.sum(F.abs(residual)) < F.sum(F.abs(last_flow))).first()[0]:
        weighted = history.withColumn("weights", vectors.vector_literal(np.ones(size)))
        residual = last_flow
    score = F.col("score") + vectors.dot("flows", "weights", size)
    return weighted.select("source", score.alias("score"), residual.alias("residual"))


def random_walk_end_probabilities(
    links: DataFrame,
    stop_prob: float = 0.3,
    max_error: float = 0.01,
    min_score: float = 0.02,
) -> DataFrame:
    """Estimate the probability that a walk from ``asin`` ends at another product, ``rec_asin``.

    A walk stops at each product with probability ``stop_prob``, and always at a dangling node.
    ``score`` is a lower bound within ``max_error`` of the true probability. Reverse push runs from
    all end nodes at once and propagates only residuals above a threshold, which bounds the work
    per link (Andersen et al., 2007). End nodes with no residuals left to push drop out of the loop.
    The remaining state stays cached in its partitions, and only pushed residuals are shuffled.
    """
    ids, links = encode_node_ids(remove_self_links(links))
    continue_prob = 1 - stop_prob
    max_residual = max_error * stop_prob / continue_prob
    initial_score = F.when(F.col("is_user"), stop_prob).otherwise(1.0)
    state = ids.select("product_id", "product_id", initial_score, initial_score)
    state = state.toDF("node", "ending", "score", "pending")
    is_candidate = (F.col("node") != F.col("ending")) & (F.col("score") >= min_score)

    # Use a lower push threshold than required to avoid a long tail of nearly idle iterations.
    should_push = F.col("pending") > max_residual / 2
    remaining_residual = F.when(should_push, 0).otherwise(F.col("pending"))
    reverse_edges = _transition_probabilities(links, continue_prob).withColumnRenamed(
        "target", "node"
    )
    node_count, results = ids.count(), []
    links_per_node = links.count() / max(node_count, 1)
    num_partitions, lineage = 0, []
    with sharded_by(reverse_edges, "node") as sharded_edges, ExitStack() as cache_stack:
        while True:
            row_count, frontier_count, unconverged_count = state.agg(
                F.count("*"),
                F.count_if(should_push),
                F.count_if(F.col("pending") > max_residual),
            ).first()
            if not unconverged_count:
                break
            frontier = materialize(state.filter(should_push).drop("score"))
            flagged = flag_nodes(
                state, frontier.select("ending"), node_count, "is_open"
            )
            results.append(
                materialize(flagged.filter(is_candidate & ~F.col("is_open")))
            )
            active_state = (
                flagged.filter("is_open")
                .drop("is_open")
                .withColumn("pending", remaining_residual)
            )
            min_partitions = estimate_aggregation_tasks(
                links.sparkSession, row_count + frontier_count * links_per_node
            )
            if (
                min_partitions > num_partitions
                or len(lineage) > _PUSHES_PER_REPARTITION
            ):
                active_state = materialize(active_state)
                delete_materialized(*lineage)
                # Add headroom so the state can grow before it needs repartitioning.
                num_partitions, lineage = min_partitions * 3 // 2, [active_state]
                active_state = active_state.repartition(num_partitions, *_ENTRY_KEY)
            lineage.append(frontier)
            pushed = sharded_edges.join(frontier).selectExpr(
                "source node", "ending", "pending * chance score"
            )
            pushed = pushed.repartition(num_partitions, *_ENTRY_KEY).withColumn(
                "pending", F.col("score")
            )
            grouped = active_state.union(pushed).groupBy(*_ENTRY_KEY)
            sums = (F.sum(name).alias(name) for name in ("score", "pending"))
            with cache_stack.pop_all():
                state = cache_stack.enter_context(cached(grouped.agg(*sums)))
        results.append(materialize(state.filter(is_candidate)))
    delete_materialized(*lineage)
    score_dfs = (df.select(*_ENTRY_KEY, "score") for df in results)
    candidates = reduce(DataFrame.union, score_dfs)
    decoded = with_key(
        with_key(candidates, ids, "node", "asin"), ids, "ending", "rec_asin"
    )
    return decoded.select("asin", "rec_asin", "score")


def _transition_probabilities(links: DataFrame, continue_prob: float) -> DataFrame:
    """Add each link's transition probability, ``continue_prob`` / out-degree, as ``chance``."""
    probabilities = links.groupBy("source").agg(
        (continue_prob / F.count("*")).alias("chance")
    )
    return join_lookup(links, probabilities, "source")
