"""Distributed connected components, for graphs that need not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hazardloom.functions.sql import aliased_exprs
from hazardloom.llm.staging import store
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import MaterializedTable


def _store_edges(edges_df: DataFrame) -> MaterializedTable:
    """Drop self-loops, direct each edge from its larger to its smaller node, deduplicate and materialise."""
    grouped = edges_df.where("one != other").groupBy(
        *aliased_exprs(node="greatest(one, other)", root="least(one, other)")
    )
    return store(grouped.agg(F.max("moved").alias("moved")), n_moved="count_if(moved)")


def connected_components(edges_df: DataFrame) -> MaterializedTable:
    """Return ``node, root`` for every non-root node, where the root is the smallest node in the component.

    ``edges_df`` must have two columns. In each iteration, a node's smallest neighbour becomes its parent. The edge
    to the parent is redirected to the grandparent, and every other edge to the parents of its endpoints (Liu and
    Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The edge count never grows, and
    long paths halve in length.
    """
    edge_table = _store_edges(
        edges_df.toDF("one", "other").withColumn("moved", lit(True))
    )
    while edge_table.measures["n_moved"]:
        parents = store(
            edge_table.frame.groupBy("node").agg(F.min("root").alias("parent"))
        )
        with_parent_df = join_lookup(edge_table.frame, parents, ["node"])
        redirected_df = join_lookup(
            with_parent_df,
            parents.narrowed(parents.frame.toDF("root", "next")),
            ["root"],
            "left",
        ).selectExpr(
            "if(root = parent, node, parent) AS one",
            "coalesce(next, root) AS other",
            "root != parent OR next IS NOT NULL AS moved",
        )
        edge_table = _store_edges(redirected_df)
    return edge_table.narrowed(edge_table.frame.select("node", "root"))
