"""Expected visit counts for absorbing random walks."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.session import get_shuffle_partitions
from tillwatch.storage import materialize, scratch_folder, write_new_table

# Iterations to run in one Spark query before writing the state and checking for convergence.
_STEPS_PER_CHECK = 12
_SEARCH_DIRECTIONS = 40


def compute_visits_and_hit_probability(
    transition_counts: DataFrame, goal: str
) -> DataFrame:
    """Compute expected ``visits`` to the start and ``goal_chance`` for a walk from each ``node``.

    ``transition_counts`` aggregates observed paths into a ``count`` per ``source`` and ``target``.
    Transition and termination probabilities at each node match those of the observed paths.

    Each node's visit count requires a separate linear system. Nodes are assigned to blocks
    round-robin, and each task solves its block's sparse systems one at a time against the
    aggregated Markov chain. Memory scales with the number of distinct transitions. Returns one row
    per node.
    """
    num_blocks = get_shuffle_partitions(transition_counts.sparkSession)

    def solve_block(chain: pa.Table) -> pa.Table:
        endpoints = np.concatenate([chain["source"], chain["target"]])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        source, target = np.split(node_indices, 2)
        inflow = np.bincount(target, chain["count"].to_numpy(), len(nodes))
        # Scaling by sqrt(inflow) makes the transition matrix non-expansive, so the solver converges.
        scale = np.divide(
            1, np.sqrt(inflow), out=np.zeros(len(nodes)), where=inflow > 0
        )
        weight = chain["count"].to_numpy() * scale[source] * scale[target]

        def apply_laplacian(values: np.ndarray) -> np.ndarray:
            return values - np.bincount(source, weight * values[target], len(nodes))

        def solve_visits(node_mask: np.ndarray) -> np.ndarray:
            return scale * _solve_gcr(apply_laplacian, node_mask * np.sqrt(inflow))

        block_indices = np.flatnonzero(inflow)[chain["block"][0].as_py() :: num_blocks]
        visits = [
            solve_visits(np.arange(len(nodes)) == node)[node] for node in block_indices
        ]
        columns = (
            pa.array(nodes[block_indices], pa.string()),
            np.array(visits),
            solve_visits(nodes == goal)[block_indices],
        )
        return pa.table(columns, ["node", "visits", "goal_chance"])

    block = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block")
    replicated = transition_counts.select(
        "source", "target", "count", block
    ).repartitionById(num_blocks, "block")
    return replicated.groupBy("block").applyInArrow(
        solve_block, "node string, visits double, goal_chance double"
    )


def _solve_gcr(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve matvec(x) = rhs by generalized conjugate residuals (Eisenstat et al., 1983)."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    directions, basis = np.empty((2, _SEARCH_DIRECTIONS, len(rhs)))
    k, tolerance = 0, 1e-14 * np.linalg.norm(rhs)
    while np.linalg.norm(residual) > tolerance:
        basis_vector = matvec(residual)
        coefficients = basis[:k] @ basis_vector
        basis_vector -= coefficients @ basis[:k]
        norm = np.linalg.norm(basis_vector)
        directions[k] = (residual - coefficients @ directions[:k]) / norm
        basis[k] = basis_vector / norm
        step_size = basis[k] @ residual
        solution += step_size * directions[k]
        residual -= step_size * basis[k]
        k = (k + 1) % _SEARCH_DIRECTIONS
    return solution


def compute_expected_visits(
    transitions: DataFrame, initial_weights: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the expected ``visits`` of each ``walk`` to each ``node`` before it terminates.

    ``transitions`` has one row per ``source`` and ``target`` with its ``probability``. A node's
    termination probability is 1 minus the sum of its outgoing probabilities, and every walk must be
    able to terminate. ``initial_weights`` has the starting ``weight`` per ``walk`` and ``node``.
    The result is accurate to about ``tolerance`` relative to each walk's total, and may omit pairs
    that are never visited.

    Iterative joins propagate probability mass along the edges. Long before the remaining mass
    vanishes, its distribution converges and only decays by a constant ratio per step. The remaining
    visits are then summed as a geometric series.
    """
    edges = materialize(_with_self_loops(transitions, initial_weights))
    scratch = scratch_folder(initial_weights.sparkSession)
    visits, mass, previous_mass, ratio = map(
        F.col, ["visits", "moving", "moved", "ratio"]
    )

    # Each step keeps the previous mass as "moved" and adds the incoming mass to each node's visits.
    incoming_mass = mass * F.col("probability")
    join_condition = F.col("node") == F.col("source")
    next_node = F.col("target").alias("node")
    step_aggregates = [
        F.sum(visits * F.col("stays") + incoming_mass).alias("visits"),
        F.sum(incoming_mass).alias("moving"),
        F.sum(mass * F.col("stays")).alias("moved"),
    ]
    decay_ratio = F.coalesce(
        F.try_divide(F.sum(mass), F.sum(previous_mass)), F.lit(0.0)
    )
    residual = F.sum(F.abs(mass - ratio * previous_mass))
    has_converged = residual <= tolerance * F.sum(visits * (1 - ratio) ** 2)

    weight = F.col("weight").cast("double")
    state = initial_weights.select(
        "walk", "node", weight.alias("visits"), weight.alias("moving")
    )
    for iteration in count(1):
        for _ in range(_STEPS_PER_CHECK):
            state = (
                state.join(edges, join_condition)
                .groupBy("walk", next_node)
                .agg(*step_aggregates)
            )
        state = write_new_table(state, scratch / f"state-{iteration}")
        scratch.remove(f"state-{iteration - 1}")
        state_with_ratio = state.join(
            state.groupBy("walk").agg(decay_ratio.alias("ratio")), "walk"
        )
        if (
            state_with_ratio.groupBy("walk")
            .agg(has_converged.alias("done"))
            .filter("NOT done")
            .isEmpty()
        ):
            break
    return state_with_ratio.select(
        "walk", "node", (visits + mass * ratio / (1 - ratio)).alias("visits")
    )


def _with_self_loops(transitions: DataFrame, initial_weights: DataFrame) -> DataFrame:
    """Add a self-loop per node, flagged by ``stays``, to carry its visits into the next step."""
    nodes = (
        initial_weights.select("node").union(transitions.select("target")).distinct()
    )
    edges = transitions.select(
        "source", "target", "probability", F.lit(0.0).alias("stays")
    )
    return edges.union(nodes.select("node", "node", F.lit(0.0), F.lit(1.0)))
