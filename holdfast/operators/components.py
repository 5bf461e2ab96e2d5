"""Connected components of edge-list graphs, using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.partitioning import salted_join
from holdfast.sources.scratch import checkpoint_small_table

# Once the graphs have contracted to this many edges (24 MB), each is solved locally in a single task.
SMALL_GRAPH_EDGES = 1_000_000


def with_components(
    nodes_df: DataFrame,
    node_col: str,
    edges_df: DataFrame,
    max_local_edges: int = SMALL_GRAPH_EDGES,
) -> DataFrame:
    """Add a `component` column identifying each node's connected component.

    `nodes_df` needs an int `graph` column and a bigint `node_col`. `edges_df` needs the columns `graph`, `a` and `b`.

    A component's label is the minimum hash of its nodes, so large components tend to have low labels. The hash is a
    bijection on 64-bit integers, and its random ordering lets long chains contract by a constant factor per step.
    """
    labels_df = _label_components(
        edges_df.selectExpr("graph", "xxhash64(a) AS a", "xxhash64(b) AS b"),
        max_local_edges,
    )
    joined_df = nodes_df.withColumn("a", F.xxhash64(node_col)).join(
        labels_df, ["graph", "a"], "left"
    )
    return joined_df.selectExpr(*nodes_df.columns, "coalesce(name, a) AS component")


def _label_components(edges_df: DataFrame, max_local_edges: int) -> DataFrame:
    """Label each non-isolated node `a` with the minimum node ID in its component, as `name`."""
    edges_df = edges_df.filter("a != b").selectExpr(
        "graph", "greatest(a, b) AS a", "least(a, b) AS b"
    )
    edges_df = checkpoint_small_table(edges_df.distinct())
    if edges_df.count() <= max_local_edges:
        return edges_df.groupBy("graph").applyInArrow(
            _label_components_locally, "graph int, a bigint, name bigint"
        )

    # Contract each node into the minimum of itself and its neighbours.
    endpoints_df = edges_df.selectExpr("graph", "explode(array(a, b)) AS a", "b")
    parents_df = checkpoint_small_table(
        endpoints_df.groupBy("graph", "a").agg(F.min("b").alias("name"))
    )

    def relabel_and_swap(df: DataFrame) -> DataFrame:
        return salted_join(df, parents_df, ["graph", "a"], "b", "inner").selectExpr(
            "graph", "b AS a", "name AS b"
        )

    contracted_df = relabel_and_swap(
        checkpoint_small_table(relabel_and_swap(edges_df).distinct())
    )
    roots_df = _label_components(contracted_df, max_local_edges).selectExpr(
        "graph", "a AS name", "name AS final"
    )
    resolved_df = salted_join(parents_df, roots_df, ["graph", "name"], "a", "left")
    return resolved_df.selectExpr("graph", "a", "coalesce(final, name) AS name")


def find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's component, for a small in-memory graph.

    Nodes are numbered from 0, and `endpoints` has shape (2, number of edges).
    """
    roots = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots


def _label_components_locally(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = find_component_roots(endpoints.reshape(2, -1), len(nodes))
    return pa.table(
        {
            "graph": pa.repeat(edges["graph"][0], len(nodes)),
            "a": nodes,
            "name": nodes[roots],
        }
    )
