"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019).

In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent is redirected to the
grandparent, and every other edge to the parents of its endpoints, until only star graphs remain. Long chains halve in
each iteration. Neighbourhoods are aggregated rather than collected, and both sides of every join are materialized, so
Spark can split the skewed partitions caused by high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.intermediates import materialize_narrow


def find_connected_components(links_df: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given undirected edges (node, root).

    Every iteration is materialized to shared storage, so losing an executor recomputes at most part of one iteration.
    """
    edges_df = _materialize_edges(links_df, F.col("node"), F.col("root"))
    while True:
        parents_df = materialize_narrow(
            edges_df.select(F.explode(F.array("node", "root")).alias("node"), "root")
            .groupBy("node")
            .agg(F.min("root").alias("parent"), F.count("*").alias("links"))
            .filter("parent < node")
        )
        if parents_df.filter("links > 1").isEmpty():
            return edges_df
        root_parents_df = parents_df.select(
            F.col("node").alias("root"), F.col("parent").alias("onward")
        )
        hooked_df = edges_df.join(parents_df, "node").join(
            root_parents_df, "root", "left"
        )
        edges_df = _materialize_edges(
            hooked_df,
            F.expr("if(root = parent, node, parent)"),
            F.coalesce("onward", "root"),
        )


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Materialize deduplicated edges without self-loops, with the smaller endpoint as ``root``."""
    edges_df = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return materialize_narrow(edges_df.filter("node != root").distinct())
