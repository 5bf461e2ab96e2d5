"""Exact DBSCAN for multiple radii at once, without enumerating all neighbour pairs.

For a fixed radius, the number of neighbour pairs is quadratic in the number of points, so the algorithm starts from
each point's k nearest neighbours instead. These identify the core points and include every neighbour of a non-core
point. Core points in the same small grid cell are all within the radius of each other, so each cell is reduced to one
representative (`head`), and the representatives are linked into large partial clusters (`fragment`). Only core points
with another fragment in range then run a full radius search, to merge adjacent fragments.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql_text import array, number
from holdfast.operators.components import with_components
from holdfast.operators.joins import lookup_join
from holdfast.operators.matrices import to_matrix
from holdfast.operators.partitioning import salted_join
from holdfast.operators.ranking import with_positions
from holdfast.operators.spatial.blocks import any_within_radius
from holdfast.operators.spatial.neighbours import nearest_neighbours
from holdfast.operators.spatial.tiles import RoutingPredicate, TiledPoints, Tiling
from holdfast.sources.scratch import checkpoint_table, checkpoint_small_table

NOISE = -1
IS_CORE = "(core_from <= reach) IS TRUE"
# A cell's diagonal is just under the radius. Coordinates too large to bin without rounding errors are left unchanged.
CELL_SIDE = "(0.999D * reach / sqrt(size(point)))"
CELL = f"transform(point, x -> IF(abs(x) < 1e12 * {CELL_SIDE}, floor(x / {CELL_SIDE}) * {CELL_SIDE}, x)) AS cell"
EDGE_SCHEMA = pa.schema({"graph": pa.int32(), "a": pa.int64(), "b": pa.int64()})


def density_clusters(
    tiled: TiledPoints, radii: Sequence[float], min_points: int
) -> DataFrame:
    """Run DBSCAN and return one row per point and radius: `radius_index`, `id`, `point`, `point_kind`, `cluster_id`.

    A core point has at least `min_points` points within the radius, including itself. Clusters are numbered from 0 in
    order of their lowest core point id. Border points join the lowest-numbered cluster in range, and noise gets -1.
    """
    if min_points < 2:
        raise ValueError("min_points must be at least 2")
    radii_expr = f"posexplode({array(map(number, radii))}) AS (graph, reach)"
    edges = checkpoint_table(nearest_neighbours(tiled, min_points - 1, max(radii)))
    # The distance to the farthest of these neighbours is the smallest radius at which a point is a core point.
    core_dists = edges.filter(f"neighbour_rank = {min_points - 1}").selectExpr(
        "id", "distance AS core_from"
    )
    neighbour_core_dists = core_dists.toDF("neighbour_id", "neighbour_core_from")
    # Points with identical coordinates share the same few neighbours, which skews the join key.
    edges = checkpoint_table(
        salted_join(edges, neighbour_core_dists, ["neighbour_id"], "id", "inner").join(
            core_dists, "id", "left"
        )
    )
    edges = edges.selectExpr("*", radii_expr).filter(
        "distance <= reach AND neighbour_core_from <= reach"
    )
    points = tiled.table.join(core_dists, "id", "left").selectExpr("*", radii_expr)

    cores = checkpoint_table(_with_cell_representatives(points.filter(IS_CORE)))
    clusters = _cluster_representatives(tiled, cores, edges.filter(IS_CORE), len(radii))
    cores = lookup_join(cores, clusters, ["graph", "head"], "id", "inner")

    core_clusters = cores.selectExpr("graph", "id AS neighbour_id", "cluster_id")
    border_edges = edges.filter(f"NOT {IS_CORE}").join(
        core_clusters, ["graph", "neighbour_id"]
    )
    borders = border_edges.groupBy("graph", "id").agg(
        F.min("cluster_id").alias("cluster_id")
    )
    non_cores = points.filter(f"NOT {IS_CORE}").join(borders, ["graph", "id"], "left")
    return non_cores.unionByName(cores.drop("head")).selectExpr(
        "graph AS radius_index",
        "id",
        "point",
        f"CASE WHEN {IS_CORE} THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS point_kind",
        f"coalesce(cluster_id, {NOISE}) AS cluster_id",
    )


def _with_cell_representatives(cores: DataFrame) -> DataFrame:
    """Add a `head` column holding the lowest id in each core point's grid cell."""
    binned = checkpoint_table(cores.selectExpr("*", CELL))
    cell_reps = binned.groupBy("graph", "cell").agg(F.min("id").alias("head"))
    return lookup_join(binned, cell_reps, ["graph", "cell"], "id", "inner").drop("cell")


def _cluster_representatives(
    tiled: TiledPoints, cores: DataFrame, core_edges: DataFrame, num_graphs: int
) -> DataFrame:
    """Merge cells via their representatives' kNN edges, then representatives in range, then any cores in range."""
    cell_reps = checkpoint_small_table(cores.filter("id = head"))
    out_edges = core_edges.join(
        cell_reps.select("graph", "id"), ["graph", "id"], "left_semi"
    )
    out_edges = out_edges.join(
        cores.selectExpr("graph", "id AS neighbour_id", "head"),
        ["graph", "neighbour_id"],
    )
    cell_reps = with_components(
        cell_reps, "id", out_edges.selectExpr("graph", "id AS a", "head AS b")
    )
    cell_reps = checkpoint_small_table(
        cell_reps.withColumnRenamed("component", "fragment")
    )
    cell_reps = _merge_fragments(
        cell_reps, _find_fragment_edges(tiled, cell_reps, num_graphs)
    )
    cores = lookup_join(
        cores,
        cell_reps.select("graph", "head", "fragment"),
        ["graph", "head"],
        "id",
        "inner",
    )
    cell_reps = _merge_fragments(
        cell_reps, _find_fragment_edges(tiled, cores, num_graphs)
    )

    clusters = cell_reps.groupBy("graph", "fragment").agg(F.min("id").alias("first_id"))
    numbered = with_positions(clusters, "graph", "first_id", "cluster_id")
    return lookup_join(
        cell_reps, numbered, ["graph", "fragment"], "id", "inner"
    ).select("graph", "head", "cluster_id")


def _merge_fragments(cell_reps: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel connected fragments with their lowest id, so the largest fragment rarely needs a radius search."""
    fragments = checkpoint_small_table(
        with_components(
            cell_reps.select("graph", "fragment").distinct(), "fragment", edges
        )
    )
    min_ids = fragments.groupBy("graph", "component").agg(
        F.min("fragment").alias("merged")
    )
    id_mapping = salted_join(
        fragments, min_ids, ["graph", "component"], "fragment", "inner"
    ).drop("component")
    relabelled = salted_join(
        cell_reps, id_mapping, ["graph", "fragment"], "id", "inner"
    )
    return checkpoint_small_table(
        relabelled.drop("fragment").withColumnRenamed("merged", "fragment")
    )


def _find_fragment_edges(
    tiled: TiledPoints, cores: DataFrame, num_graphs: int
) -> DataFrame:
    """Find edges between fragments with core points in range of each other, searching from the higher fragment id."""
    distinct_cores = checkpoint_table(
        cores.groupBy("graph", "reach", "tile", "fragment", "point").agg(
            F.min("id").alias("id")
        )
    )
    min_ids = (
        _min_fragment_per_node(tiled.tiling, distinct_cores, num_graphs)
        if tiled.tiling
        else None
    )

    def build_predicate(batch: pa.RecordBatch) -> RoutingPredicate:
        graph = batch["graph"].to_numpy()
        fragment = batch["fragment"].to_numpy()
        return lambda rows, nodes: min_ids[graph[rows], nodes] < fragment[rows]

    return tiled.meet(
        tiled.visits(distinct_cores, build_predicate),
        distinct_cores,
        _find_spanning_edges,
        "graph int, a bigint, b bigint",
    )


def _min_fragment_per_node(
    tiling: Tiling, cores: DataFrame, num_graphs: int
) -> np.ndarray:
    """Return the lowest fragment id in the subtree of each tiling node, per graph."""
    min_ids = np.full((num_graphs, 2 * tiling.tiles), np.iinfo(np.int64).max)
    graph, tile, fragment = (
        c.to_numpy()
        for c in cores.groupBy("graph", "tile").min("fragment").toArrow().columns
    )
    min_ids[graph, tiling.tiles + tile] = fragment
    for start in (2**level for level in reversed(range(tiling.depth))):
        min_ids[:, start : 2 * start] = (
            min_ids[:, 2 * start : 4 * start].reshape(num_graphs, start, 2).min(axis=2)
        )
    return min_ids


def _find_spanning_edges(queries: pa.Table, targets: pa.Table) -> pa.Table:
    """Return a spanning forest of the adjacent fragments in a block, so there are fewer edges than fragments."""
    if not queries.num_rows or not targets.num_rows:
        return EDGE_SCHEMA.empty_table()
    graphs, fragments, radii = (
        np.concatenate([queries[name], targets[name]])
        for name in ("graph", "fragment", "reach")
    )
    points = np.vstack([to_matrix(queries["point"]), to_matrix(targets["point"])])
    edges = []
    for graph in queries["graph"].unique().to_pylist():
        rows = np.flatnonzero(graphs == graph)
        edges += [
            {"graph": graph, "a": a, "b": b}
            for a, b in _flood_fill(points[rows], fragments[rows], radii[rows[0]])
        ]
    return pa.Table.from_pylist(edges, EDGE_SCHEMA)


def _flood_fill(
    points: np.ndarray, fragments: np.ndarray, radius: float
) -> Iterator[tuple[int, int]]:
    """Yield (root, fragment) for each fragment reached breadth-first from a root, skipping visited fragments."""
    unvisited = np.arange(len(points))
    while len(unvisited):
        root = int(fragments[unvisited[0]])
        reached = [root]
        while reached:
            is_reached = np.isin(fragments[unvisited], reached)
            frontier = unvisited[is_reached]
            unvisited = unvisited[~is_reached]
            reached = np.unique(
                fragments[
                    unvisited[
                        any_within_radius(points[unvisited], points[frontier], radius)
                    ]
                ]
            ).tolist()
            yield from ((root, fragment) for fragment in reached)
