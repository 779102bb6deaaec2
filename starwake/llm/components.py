"""Connected components by graph contraction, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starwake.operators.joins import lookup_join
from starwake.session import Store


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    valid_edges = edges.filter(col(src_col) != col(dst_col))
    return valid_edges.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    ).distinct()


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a leader: the lowest-ranked node among itself and its neighbours.

    Each ranking is used for two iterations, enough to contract any star graph. The first ranking is by node id. Later
    ones are pseudorandom, so that a chain shrinks by a constant factor regardless of how its nodes are numbered.
    """

    def rank(node_col: str) -> Column:
        return (
            xxhash64(node_col, lit(iteration // 2)) if iteration >= 2 else col(node_col)
        )

    min_endpoint = when(rank("a") <= rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", rank("leader")).alias("leader")
    )


def connected_components(edges: DataFrame, materialize: Store) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another in the two-column edge list ``edges``.

    A component is identified by one of its nodes. Self-loops, duplicate edges and edges with a null endpoint are
    ignored. Each iteration merges every node into its leader and materializes the contracted graph to truncate
    lineage. The expected number of iterations is logarithmic. To limit skew, high-degree nodes are pre-aggregated
    and joins are broadcast or salted.
    """
    edges = materialize(_normalize_edges(edges, *edges.columns))
    levels = []
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, len(levels)))
        levels.append(leaders)
        contracted = lookup_join(edges, leaders.toDF("a", "leader_a"), ["a"], ["b"])
        contracted = lookup_join(
            contracted, leaders.toDF("b", "leader_b"), ["b"], ["a"]
        )
        edges = materialize(_normalize_edges(contracted, "leader_a", "leader_b"))
    labels = levels.pop() if levels else edges
    for leaders in reversed(levels):
        propagated = lookup_join(
            leaders, labels.toDF("leader", "component"), ["leader"], ["node"]
        )
        labels = materialize(
            propagated.select(
                "node", coalesce("component", "leader").alias("component")
            )
        )
    return labels.toDF("node", "component")
