"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from starstream.llm import corpus
from starstream.operators.rows import join_aggregate


def build_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to its component's smallest node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = nodes != nodes[roots]
    return nodes[has_parent], nodes[roots[has_parent]]


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    new_parent = coalesce("lowest", "parent").alias("parent")
    return join_aggregate(edges, grandparents, "parent").select("node", new_parent)


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = join_aggregate(edges, _min_parents(edges), "node", how="inner")
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    is_internal = F.max("has_parent") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_internal.alias("inner"))
        .filter("inner")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge per non-root node, with the smallest node in its component as the parent.

    Input edges are (node, parent) with parent < node. Large-star/small-star (Kiveris et al., 2014)
    converges in a polylogarithmic number of rounds, each staged to shared storage. Both steps use
    aggregations and joins that Spark can split, so no task has to hold all of a hub's neighbours.
    """
    edges = corpus.stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = corpus.stage(_large_star(_small_star(edges)).distinct())
    return edges
