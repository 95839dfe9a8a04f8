"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import balanced_join
from riskloom.settings import SHARD_ROWS
from riskloom.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest id in its component.

    In each iteration, a node's parent is the minimum of its lower-id neighbours. The edge to the parent is redirected
    to the grandparent, and all other edges to the parents of their endpoints (Liu and Tarjan, 2019). The edge count
    never grows, path lengths halve, and each iteration is checkpointed.
    """
    src, dst = (F.col(name) for name in ("first", "second"))
    next_edges = edge_list.toDF("first", "second")
    while True:
        oriented = next_edges.filter(src != dst).select(
            F.greatest(src, dst), F.least(src, dst)
        )
        edges = materialize(oriented.toDF("node", "root").distinct())
        edge_count, has_converged = _check_convergence(edges)
        if has_converged:
            return edges
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = skew_aware_left_join(edges, edge_count, parents, ["node"])
        joined = skew_aware_left_join(
            joined, edge_count, parents.toDF("root", "root_parent"), ["root"]
        )
        next_edges = joined.select(
            F.when(F.col("root") == F.col("parent"), F.col("node"))
            .otherwise(F.col("parent"))
            .alias("first"),
            F.coalesce("root_parent", "root").alias("second"),
        )


def skew_aware_left_join(
    df: DataFrame, max_rows_per_key: int, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join `df` to `lookup`, splitting hot keys. If `max_rows_per_key` fits in a shard, leave any skew to Spark.

    Spark only handles skew when it shuffles both sides for the join, so `materialize` an aggregated lookup first.
    """
    if max_rows_per_key <= SHARD_ROWS.get(df.sparkSession):
        return df.join(lookup, list(on), "left")
    return balanced_join(df, lookup, on, "left")


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether all components are stars: every node with a lower-id neighbour has degree 1."""
    endpoints = edges.select(F.expr("stack(2, node, 1, root, 0) AS (id, downward)"))
    degrees = endpoints.groupBy("id").agg(
        F.sum("downward").alias("downward"), F.count("*").alias("degree")
    )
    edge_count, active_count = degrees.agg(
        F.sum("downward"), F.expr("count_if(downward > 0 AND degree > 1)")
    ).first()
    return edge_count or 0, active_count == 0
