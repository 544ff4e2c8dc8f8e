"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.operators.joins import skew_safe_join
from loadwatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` of an undirected edge list (`node`, `other`) to its component's `root`.

    The root is the smallest id in the component and has no row of its own. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until the graph is a star forest, which takes about
    log(nodes) iterations.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("root")
    edges = materialize(links.filter("node != other").select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_safe_join(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_safe_join(edges, _find_min_neighbours(edges), "node")
    return joined.select(child.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, hangs)")
    is_non_leaf_child = (F.bool_or("hangs") & (F.count("*") > 1)).alias("crowded")
    return endpoints.groupBy("id").agg(is_non_leaf_child).filter("crowded").count() == 0
