"""Batch solver for linear fixed-point problems, such as a PageRank for every team.

Each ``system`` is a set of equations ``value[node] = constant + sum(weight * value[source])``
with non-negative terms. System sizes are counted first. Small systems are solved in a single task;
large ones are solved with iterative joins, so they never have to fit in one task's memory.

Iteration continues until the error bound is within tolerance. If doubling the iteration count
increases no value by more than a fraction s, each further batch of that many iterations adds at
most s times what the previous batch added. This geometric series bounds the remaining error.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.operators.hot_keys import HotKeys
from pitchtrace.workspace import stage

# Maximum number of nodes plus links for a system to be solved in a single task.
TASK_ROWS = 1_000_000
# Maximum number of nodes for the dense solver, which is exact regardless of the convergence rate.
DENSE_NODES = 2000
TOLERANCE = 1e-10


def solve_least_fixed_point(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the least non-negative solution as ``system``, ``node`` and ``value``.

    A solution must exist. ``nodes`` has ``system``, ``node`` and ``constant``. ``links`` has at
    most one ``weight`` per ``system``, ``node`` and ``source``; a source missing from ``nodes`` is
    treated as 0. Both inputs are read more than once, so they should be cheap to compute.
    """
    system_ids = nodes.select("system").union(links.select("system"))
    hot_keys = HotKeys.find(system_ids, ["system"], TASK_ROWS)
    (small_nodes, large_nodes), (small_links, large_links) = hot_keys.split(
        nodes
    ), hot_keys.split(links)
    small_solutions = _solve_per_system(small_nodes, small_links)
    if large_nodes is None:
        return small_solutions
    return small_solutions.unionByName(_solve_distributed(large_nodes, large_links))


def _solve_per_system(nodes: DataFrame, links: DataFrame) -> DataFrame:
    schema = nodes.select(
        "system", "node", F.lit(None).cast("double").alias("value")
    ).schema
    # Aliasing assigns new column ids, avoiding ambiguity if both sides come from the same table.
    links = links.select(
        *(F.col(c).alias(c) for c in ("system", "node", "source", "weight"))
    )
    grouped_nodes = nodes.select("system", "node", "constant").groupBy("system")
    return grouped_nodes.cogroup(links.groupBy("system")).applyInPandas(_solve, schema)


def _solve(nodes: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    index = pd.Index(nodes["node"])
    rows = index.get_indexer(links["node"])
    sources = index.get_indexer(links["source"])
    is_valid = (rows >= 0) & (sources >= 0)
    solver = (
        _solve_by_elimination if len(nodes) <= DENSE_NODES else _solve_by_substitution
    )
    constants = nodes["constant"].to_numpy(float)
    weights = links["weight"].to_numpy(float)
    values = solver(constants, rows[is_valid], sources[is_valid], weights[is_valid])
    return nodes[["system", "node"]].assign(value=values)


def _solve_by_elimination(
    constants: np.ndarray, rows: np.ndarray, sources: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(constants), len(constants)))
    matrix[rows, sources] = weights

    # Nodes unreachable from any positive constant are 0. Excluding them makes the solution unique.
    reached = frontier = constants > 0
    while frontier.any():
        frontier = matrix[:, frontier].any(axis=1) & ~reached
        reached = reached | frontier

    values = np.zeros(len(constants))
    values[reached] = np.linalg.solve(
        np.eye(reached.sum()) - matrix[np.ix_(reached, reached)], constants[reached]
    )
    return values


def _solve_by_substitution(
    constants: np.ndarray, rows: np.ndarray, sources: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    values, num_iterations = constants, 1
    while True:
        previous = values
        for _ in range(num_iterations):
            values = constants + np.bincount(
                rows, weights * values[sources], len(constants)
            )
        relative_change = np.max(
            1 - previous[values > 0] / values[values > 0], initial=0
        )
        if _has_converged(relative_change, values.max()):
            return values
        num_iterations *= 2


def _has_converged(relative_change: float, max_value: float) -> bool:
    """Return whether the bound on the remaining error is within ``TOLERANCE``.

    ``relative_change`` is the largest fraction of any value added by the last batch of iterations.
    """
    if not math.isfinite(max_value):
        raise ArithmeticError("the equations have no finite solution")
    if relative_change >= 0.5:
        return False
    ratio = relative_change / (1 - relative_change)
    return max_value * ratio**2 / (1 - ratio) <= TOLERANCE


def _solve_distributed(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Solve by fixed-point iteration using joins, converging from below."""
    links = stage(links, "links")
    value = F.col("value")
    values = stage(nodes.withColumn("value", F.col("constant")), "values")
    num_iterations = 1
    while True:
        values = values.withColumn("earlier", value)
        for _ in range(num_iterations):
            values = stage(_run_iteration(values, links), "values")
        relative_change = 1 - F.try_divide("earlier", value)
        max_change, max_value = values.agg(F.max(relative_change), F.max(value)).first()
        if _has_converged(max_change or 0, max_value or 0):
            return values.select("system", "node", "value")
        num_iterations *= 2


def _run_iteration(values: DataFrame, links: DataFrame) -> DataFrame:
    sources = values.select("system", F.col("node").alias("source"), "value")
    inflows = (
        links.join(sources, ["system", "source"])
        .groupBy("system", "node")
        .agg(F.sum(F.col("weight") * F.col("value")).alias("inflow"))
    )
    updated_value = F.col("constant") + F.coalesce("inflow", F.lit(0.0))
    joined = values.join(inflows, ["system", "node"], "left")
    return joined.withColumn("value", updated_value).drop("inflow")
