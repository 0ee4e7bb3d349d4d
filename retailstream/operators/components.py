"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter, and the edge count never increases. Neighbours are only
aggregated and joined, never collected into a list, so high-degree nodes do not cause task skew.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstream.operators.joins import join_dimension
from retailstream.storage import materialize, work_folder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of node ids. Edge direction, self-loops and duplicates are ignored.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    checkpoint_dir = work_folder(input_edges.sparkSession, "components")
    for iteration in itertools.count():
        edges = materialize(
            edges.where(F.col("node") != F.col("root")).distinct(),
            checkpoint_dir / str(iteration),
        )
        if iteration:
            (checkpoint_dir / str(iteration - 1)).remove()
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return join_dimension(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_dimension(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), "node"
    )
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.where((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()
