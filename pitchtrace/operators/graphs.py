"""Tree roots and connected components for graphs of any size, in a logarithmic number of joins.

``keys`` identify independent graphs. Each iteration is staged to truncate the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtrace.operators import joins
from pitchtrace.workspace import stage


def roots(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent`` in a forest.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the
    distance covered.
    """
    state = edges.select(
        *keys,
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("settled"),
    )
    state = stage(state, "roots")
    while not (unresolved := state.filter(~F.col("settled"))).isEmpty():
        ancestors = state.select(
            *keys,
            F.col("node").alias("root"),
            F.struct("root", "depth", "settled").alias("above"),
        )
        updated = unresolved.join(ancestors, [*keys, "root"], "left").select(
            *keys,
            "node",
            F.coalesce("above.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
            F.coalesce("above.settled", F.lit(True)).alias("settled"),
        )
        state = stage(updated.unionByName(state.filter("settled")), "roots")
    return state.drop("settled")


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``.

    A component is identified by its minimum node id. Edges are directed from high to low id, and a
    node's parent is its lowest out-neighbour. Each iteration points a node at its grandparent and
    moves the endpoints of all other edges to their parents, until every component is a star
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).
    """

    def orient_edge(u: Column, v: Column) -> list[Column]:
        return [F.greatest(u, v).alias("high"), F.least(u, v).alias("low")]

    high, low = F.col("high"), F.col("low")
    input_edges = stage(
        edges.select(*keys, *orient_edge(F.col("a"), F.col("b"))).distinct(), "edges"
    )
    num_edges = input_edges.count()
    parent = F.col("parent")
    low_parent = F.coalesce("parent_of_low", low)
    moved = ((low != parent) | (low != low_parent)).alias("moved")

    edges = input_edges.filter(high != low).withColumn("moved", F.lit(True))
    while edges.filter("moved").count():
        # The edge count never grows. Staging the parents lets AQE split a large star's skewed join.
        parents = edges.groupBy(*keys, high).agg(F.min(low).alias("parent"))
        can_broadcast = num_edges <= joins.BROADCAST_ROWS
        parents = (
            F.broadcast(parents.coalesce(1))
            if can_broadcast
            else stage(parents, "parents", num_edges)
        )
        edges = (
            edges.join(parents, [*keys, "high"])
            .join(parents.toDF(*keys, "low", "parent_of_low"), [*keys, "low"], "left")
            .select(
                *keys,
                *orient_edge(F.when(low == parent, high).otherwise(parent), low_parent),
                moved,
            )
            .filter(high != low)
            .groupBy(*keys, high, low)
            .agg(F.max("moved").alias("moved"))
        )
        edges = stage(edges, "edges", num_edges)
    nodes = input_edges.select(*keys, F.explode(F.array(high, low)).alias("high"))
    return (
        edges.unionByName(nodes, allowMissingColumns=True)
        .groupBy(*keys, high.alias("node"))
        .agg(F.min(F.coalesce(low, high)).alias("component"))
    )
