"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.skew import SALT_COLUMN, salt_rows, find_hot_keys, salted_join
from tillsight.sources.storage import materialize, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component as ``root``.

    Edges must satisfy ``high`` > ``low``. Alternating star contraction (Kiveris et al. 2014) needs
    few iterations even for long chains, never increases the edge count, and runs until every
    component is a star. Edges of high-degree nodes are salted across tasks, and each iteration
    releases the tables materialized by the previous one.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while True:
        node_stats = materialize(neighbour_stats(edges))
        if node_stats.filter("smallest < node AND degree > 1").isEmpty():
            release_materialized(edges)
            return node_stats.select("node", F.least("node", "smallest").alias("root"))
        contracted = materialize(_contract_stars(edges, node_stats))
        release_materialized(edges, node_stats)
        edges = contracted


def neighbour_stats(edges: DataFrame) -> DataFrame:
    """Return the ``smallest`` neighbour and ``degree`` of each ``node``. Edges must be distinct."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    return symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("smallest"), F.count("*").alias("degree")
    )


def _contract_stars(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step."""
    hot_nodes = find_hot_keys(node_stats, ["node"], "degree")
    min_neighbours = node_stats.select(F.col("node").alias("low"), "smallest")
    large_star_edges = salted_join(
        edges, min_neighbours, ["low"], hot_nodes, by=["high"]
    ).select("high", F.least("low", "smallest").alias("low"))
    # A hot node keeps an edge to the minimum of each salt bucket; the next iteration merges them.
    bucket_min = F.min("low").over(Window.partitionBy("high", SALT_COLUMN))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        salt_rows(large_star_edges, ["high"], hot_nodes, by=["low"])
        .distinct()
        .withColumn("smallest", bucket_min)
        .select(new_high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )
