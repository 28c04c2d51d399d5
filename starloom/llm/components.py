"""Distributed connected components over an edge list, without collecting it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_lookups
from starloom.workspace import SizedTable, stage


def connected_components(edge_list: DataFrame) -> SizedTable:
    """Return each ``node`` with its ``component_id``, the smallest reachable node, given a two-column edge list.

    The smallest node of each component is omitted from the result. In each iteration, every node hooks onto its
    smallest neighbour, shortcuts to that neighbour's hook, and redirects its other edges to the hooks (Liu and Tarjan,
    "Simple Concurrent Labeling Algorithms for Connected Components", 2019), so long paths shrink geometrically. The
    root of a very large component is a skewed key, so its edges only go through partial aggregations and salted joins.
    """
    non_loop_edges = edge_list.toDF("one", "other").where("one != other")
    edges = stage(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        )
    ).frame
    while True:
        hooks = stage(edges.groupBy("node").agg(F.min("parent").alias("hook")))
        parent_hooks = hooks.select(
            F.col("node").alias("parent"), F.col("hook").alias("parents_hook")
        )
        edges_with_hooks = join_lookups(
            edges, {"node": hooks, "parent": parent_hooks}, "left"
        )
        updated_edges = stage(
            edges_with_hooks.withColumn(
                "above", F.coalesce("parents_hook", "parent")
            ).selectExpr(
                "if(parent = hook, node, greatest(hook, above)) AS node",
                "least(hook, above) AS parent",
                "parent != hook OR parent != above AS moved",
            ),
            n_moved=F.count_if("moved"),
        )
        if not updated_edges.totals["n_moved"]:
            return hooks.select("node", F.col("hook").alias("component_id"))
        edges = updated_edges.frame.where("node != parent").drop("moved")


def with_component_id(df: DataFrame, key: str, components: SizedTable) -> DataFrame:
    """Add the ``component_id`` of the node in the ``key`` column. An isolated node is its own component."""
    joined = join_lookups(
        df, {key: components.select(F.col("node").alias(key), "component_id")}, "left"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", key))
