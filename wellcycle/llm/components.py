"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcycle.llm.frames import stage
from wellcycle.scratch import scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves get no row.

    ``edges`` has two columns of node IDs. Large-star and small-star steps (Kiveris et al., 2014) alternate until the
    graph is a star forest. Neither step increases the edge count, and both access neighbours through aggregations and
    joins, so the neighbours of a high-degree node are never collected into a single task.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    directed_edges = stage(directed_edges.where("node > root").distinct(), "links")
    while not _is_star_forest(directed_edges):
        with scratch_scope(edges.sparkSession):
            directed_edges = stage(
                _small_star(stage(_large_star(directed_edges), "links")),
                "links",
                outlive_scope=True,
            )
    return directed_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    return (
        endpoints.groupBy("member")
        .agg((F.max("points") & (F.count("*") > 1)).alias("inner"))
        .where("inner")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return stage(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest-neighbours"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        edges.join(min_neighbours, "root", "left")
        .select("node", F.coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = edges.join(_min_neighbours(edges), "node")
    return edges_with_min.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
