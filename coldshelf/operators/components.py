"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations is
logarithmic in the path length, and the number of edges never grows.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldshelf.operators.windows import with_group_aggregate
from coldshelf.sources.scratch import materialize, temporary


def connected_components(
    pairs: DataFrame, persist: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` has two columns of the same orderable type. A node that is missing from the result is its own root.
    The result is stored by ``persist`` if given, otherwise materialized. Intermediate tables are deleted as it runs.
    """
    left, right = pairs.columns
    edges = pairs.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    )
    with ExitStack() as stack:
        edges = stack.enter_context(
            temporary(edges.filter(F.col("node") != F.col("root")).distinct(), "links")
        )
        while not _is_star_forest(edges):
            with stack.pop_all(), temporary(
                _large_star(edges), "links"
            ) as large_star_edges:
                edges = stack.enter_context(
                    temporary(_small_star(large_star_edges), "links")
                )
        return persist(edges) if persist else materialize(edges, "components")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "node", "root", "root", "node").alias(
        "centre", "neighbour"
    )
    return edges.select(both_directions)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregate(
        _symmetrize_edges(edges),
        "least",
        F.col("neighbour"),
        F.min,
        ["centre"],
        "neighbour",
    )
    larger_neighbours = neighbours.filter(F.col("neighbour") > F.col("centre"))
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.least("least", "centre").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and all its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregate(
        edges, "least", F.col("root"), F.min, ["node"], "root"
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbours.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    has_smaller = F.bool_or(F.col("neighbour") < F.col("centre"))
    node_status = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg((has_smaller & (F.count("*") > 1)).alias("unsettled"))
    )
    return node_status.filter("unsettled").isEmpty()
