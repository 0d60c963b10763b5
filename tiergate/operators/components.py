"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and the number of iterations is logarithmic in practice, even for long chains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.operators.skew import MIN_HOT_ROWS, find_hot_keys, salted_join
from tiergate.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node of its `component`, given a two-column edge list.

    A component's smallest node has no row of its own. Every iteration is written to the shared
    checkpoint directory, so losing an executor recomputes at most part of one iteration.
    """
    oriented_edges = materialize(_orient_edges(edges, *edges.columns), "components")
    while True:
        unconverged_count, max_degree = _measure_convergence(oriented_edges)
        if not unconverged_count:
            return oriented_edges.withColumnRenamed("neighbour", "component")
        hot_nodes = (
            find_hot_keys(_symmetrize_edges(oriented_edges), "node")["node"]
            if max_degree >= MIN_HOT_ROWS
            else []
        )
        oriented_edges = materialize(
            _small_star(_large_star(oriented_edges, hot_nodes), hot_nodes), "components"
        )


def _orient_edges(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Return distinct edges from the larger `node` to the smaller `neighbour`, without self-loops."""
    oriented_edges = edges.select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("neighbour")
    )
    return oriented_edges.where(F.col("node") != F.col("neighbour")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)))


def _measure_convergence(edges: DataFrame) -> tuple[int, int | None]:
    """Return the number of nodes that are neither a star's centre nor a leaf, and the maximum degree."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    is_unconverged = (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    return tuple(node_stats.agg(F.count_if(is_unconverged), F.max("degree")).first())


def _large_star(edges: DataFrame, hot_nodes: Sequence) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("neighbour")).toDF("neighbour", "smallest")
    )
    joined = salted_join(edges, min_neighbours, "neighbour", hot_nodes)
    return joined.select("node", F.coalesce("smallest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame, hot_nodes: Sequence) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    joined = salted_join(edges, min_neighbours, "node", hot_nodes)
    source_node = F.when(
        F.col("neighbour") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("neighbour")
    ).distinct()
