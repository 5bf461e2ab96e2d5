"""Shared near-duplicate helpers: exact-duplicate grouping, tiled pairwise comparison and connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.components import find_component_roots, with_components
from holdfast.operators.joins import lookup_join
from holdfast.sources.scratch import checkpoint_small_table

# Summary of the links found in a tile. `root` is connected to `id`, which is enough to compute connected components.
LINK_SUMMARY_SCHEMA = "id bigint, root bigint, links bigint"
# The blocks to compare a block with: all required blocks, or only its two neighbours in a ring.
ALL_BLOCKS = "sequence(0L, blocks - 1)"
ADJACENT_BLOCKS = (
    "array_distinct(array(pmod(block - 1, blocks), pmod(block + 1, blocks)))"
)


def with_representatives(df: DataFrame) -> DataFrame:
    """Add the minimum `id` (`leader`) and row count (`copies`) per `fingerprint` to a materialised DataFrame.

    Rows with a null fingerprint are treated as unique. The fingerprint is dropped and the result is checkpointed.
    """
    groups = df.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    duplicates = groups.agg(
        F.min("id").alias("leader"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = lookup_join(df, duplicates, ["fingerprint"], "id", "left").drop(
        "fingerprint"
    )
    return checkpoint_small_table(
        joined.withColumn("leader", F.coalesce("leader", "id")).fillna({"copies": 1})
    )


def with_blocks(
    members: DataFrame, cost: Column, block_cost: int, settled: str = "false"
) -> DataFrame:
    """Hash-partition the materialised rows of each `group` by `id` into blocks costing about `block_cost`.

    Adds each row's `block`, and `blocks`, the number of leading blocks to compare it with. Rows matching the `settled`
    predicate need no comparison with each other, so they go in the last blocks and are paired only with unsettled ones.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(cost * F.expr(f"int(NOT {settled})")) / block_cost).alias("open"),
        F.ceil(F.sum(cost * F.expr(f"int({settled})")) / block_cost).alias("closed"),
    )
    joined = lookup_join(
        members, block_counts.filter("open > 1 OR closed > 0"), ["group"], "id", "left"
    )
    return (
        joined.fillna({"open": 1, "closed": 0})
        .filter("open > 0")
        .selectExpr(
            *members.columns,
            f"IF({settled}, open + pmod(xxhash64(id), closed), pmod(xxhash64(id), open)) AS block",
            f"IF({settled}, open, open + closed) AS blocks",
        )
    )


def in_tiles(members: DataFrame, other_blocks_sql: str = ALL_BLOCKS) -> DataFrame:
    """Replicate each `with_blocks` row for every `tile` it belongs to. A tile is one or two blocks of a group."""
    exploded = members.selectExpr("*", f"explode({other_blocks_sql}) AS other")
    tile_key = F.struct(
        "group",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
    return exploded.withColumn("tile", tile_key).drop("group", "blocks", "other")


def tile_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. They are identical when a block is paired with itself."""
    blocks = tile["block"].to_numpy()
    tile_key = tile["tile"][0].as_py()
    return np.flatnonzero(blocks == tile_key["low"]), np.flatnonzero(
        blocks == tile_key["high"]
    )


def summarise_links(tile: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Reduce a tile's adjacency matrix, treated as undirected, to one `LINK_SUMMARY_SCHEMA` row per linked row."""
    adjacency = adjacency | adjacency.T
    np.fill_diagonal(adjacency, False)
    ids = tile["id"].to_numpy()
    edges = np.array(np.nonzero(adjacency))
    link_counts = np.bincount(
        edges[0], tile["copies"].to_numpy()[edges[1]], len(ids)
    ).astype(np.int64)
    roots = ids[find_component_roots(edges, len(ids))]
    has_links = link_counts > 0
    return pa.table(
        {
            "id": ids[has_links],
            "root": roots[has_links],
            "links": link_counts[has_links],
        }
    )


def component_ids(edges: DataFrame) -> DataFrame:
    """Label each node of materialised (`id`, `root`) edges with its component's minimum id, as `component_id`."""
    nodes = edges.selectExpr("0 AS graph", "explode(array(id, root)) AS id").distinct()
    labelled = checkpoint_small_table(
        with_components(
            nodes, "id", edges.selectExpr("0 AS graph", "id AS a", "root AS b")
        )
    )
    min_ids = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    return lookup_join(labelled, min_ids, ["component"], "id", "inner").select(
        "id", "component_id"
    )


def propagate_components(
    members: DataFrame, components: DataFrame, links: DataFrame
) -> DataFrame:
    """Give each member its representative's `component_id` and link count (`n_links`, including exact duplicates)."""
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    representatives = components.join(link_counts, "id", "left").withColumnRenamed(
        "id", "leader"
    )
    joined = lookup_join(members, representatives, ["leader"], "id", "left")
    return joined.withColumns(
        {
            "component_id": F.coalesce("component_id", "leader"),
            "n_links": F.expr("copies - 1 + coalesce(links, 0)"),
        }
    )
