"""Connected components of a large graph, using only joins and aggregations.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each step needs only the minimum neighbour of each node,
which is aggregated before the shuffle, so no task has to hold all edges of a node or component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from tastemill.operators.joins import fits_broadcast, splittable
from tastemill.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with ``root``, the minimum node in its connected component.

    ``edges`` has columns ``a`` and ``b``. Nodes that appear only in self-loops are omitted.
    """
    endpoints = [greatest("a", "b").alias("high"), least("a", "b").alias("low")]
    edges = materialize(edges.where(col("a") != col("b")).select(endpoints))
    while True:
        nodes = materialize(_aggregate_neighbours(edges))
        is_leaf = (col("degree") == 1) & (col("root") < col("node"))
        is_unconverged = ~is_leaf & (col("root") != col("node"))
        num_nodes, num_unconverged = nodes.agg(
            count("*"), count_if(is_unconverged)
        ).first()
        if not num_unconverged:
            return nodes.select("node", "root")
        join_strategy = broadcast if fits_broadcast(num_nodes, 2) else splittable
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        roots = join_strategy(nodes.select(col("node").alias("low"), "root"))
        edges = edges.join(roots, "low").select("high", col("root").alias("low"))
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours = join_strategy(
            edges.groupBy("high").agg(F.min("low").alias("least"))
        )
        new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
        new_edges = edges.join(min_neighbours, "high").select(
            new_high.alias("high"), col("least").alias("low")
        )
        edges = materialize(new_edges.distinct())


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("root"), count("*").alias("degree")
    )
