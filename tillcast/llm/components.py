"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.scratch import ScratchSpace
from tillcast.llm.skew import look_up


def connected_components(edge_list: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign a `component_id` to every `node` that is connected to another in the two-column `edge_list`.

    The ID is the smallest node in the component. Each step redirects edges to smaller nodes, without increasing
    the edge count, until every component is a star. Even a path graph converges in about log n steps, and
    salting handles the skew from high-degree nodes.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    for step in cycle((_large_star, _small_star)):
        edges = scratch.store(edges.filter("high > low").distinct())
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        nodes = scratch.store(
            endpoints.groupBy("node").agg(
                F.count("*").alias("n_rows"), F.min("low").alias("lowest")
            )
        )
        if nodes.filter("lowest < node AND n_rows > 1").isEmpty():
            return nodes.selectExpr("node", "lowest AS component_id")
        edges = step(edges, nodes)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return look_up(
        edges, nodes.withColumnRenamed("node", "low"), "low", "high"
    ).selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = look_up(
        edges, nodes.withColumnRenamed("node", "high"), "high", "low"
    )
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )
