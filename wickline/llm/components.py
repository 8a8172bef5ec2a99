"""Connected components of a large graph, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from wickline.llm.rows import join_group_aggregates
from wickline.workspace import materialize_to_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node in the undirected `edges_df` (a, b) with the smallest node in its component.

    Returns (node, root) for every node except the roots themselves. In each iteration, a node picks
    its smallest neighbour as its parent and is relinked to its grandparent, while its other edges
    are moved to the parents of their endpoints (Liu and Tarjan, 2019). A chain of n nodes therefore
    converges in about log n iterations.

    Neighbours are only counted or joined, never collected into a list, so high-degree nodes are
    safe. Each iteration is materialized to Parquet, so it survives executor loss.
    """
    edges = materialize_to_parquet(_orient_edges(edges_df, "a", "b"))
    while True:
        pointers = _parent_pointers(edges)
        if pointers.filter("degree > 1").count() == 0:
            return edges
        parents = pointers.select("node", "parent")
        joined = join_group_aggregates(edges, parents, "node")
        joined = join_group_aggregates(
            joined, parents.toDF("root", "far_parent"), "root", "left"
        )
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        edges = materialize_to_parquet(
            _orient_edges(joined, src, coalesce("far_parent", "root"))
        )


def with_component_root(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Add the component `root` of each node in `node_col`. An isolated node is its own root."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("root", coalesce("root", node_col))


def _orient_edges(edges_df, src, dst) -> DataFrame:
    edges = edges_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return edges.filter("node != root").distinct()


def _parent_pointers(edges: DataFrame) -> DataFrame:
    """Return (node, parent, degree) for each node that has a smaller neighbour.

    Every returned degree is 1 once each component has collapsed into a star.
    """
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (node, smaller)")
    nodes = endpoints.groupBy("node").agg(
        F.min("smaller").alias("parent"), count("*").alias("degree")
    )
    return nodes.filter("parent IS NOT NULL")
