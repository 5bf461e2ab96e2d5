"""Nearest neighbours and neighbour counts by Euclidean distance. Ties are always broken by lowest id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.dedupe import top_n_per_key
from holdfast.operators.matrices import to_list_array, to_matrix
from holdfast.operators.partitioning import salted_join
from holdfast.operators.spatial.blocks import (
    partition_into_boxes,
    closest,
    find_pairs_within_radius,
    sum_weights_within_radius,
)
from holdfast.operators.spatial.tiles import TiledPoints
from holdfast.sources.scratch import checkpoint_table

EDGE_ARROW_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbour_id": pa.int64(), "distance": pa.float64()}
)
EDGE_SCHEMA = "id bigint, neighbour_id bigint, distance double"
BOUND_SCHEMA = "id bigint, point array<double>, bound double"


def nearest_neighbours(
    tiled_points: TiledPoints, k: int, radius: float = np.inf, probes: int | None = None
) -> DataFrame:
    """Return each point's `k` nearest other points within `radius` as `id`, `neighbour_rank`, `neighbour_id`, `distance`.

    Each point first finds `k` neighbours in its own tile. The farthest gives an upper bound on the distance to its true
    neighbours, so searching only the tiles within that bound is exact. Setting `probes` caps the tiles searched, and so
    the candidates per point: distances remain exact, but some neighbours may be missed.
    """
    if tiled_points.tiling is None:
        queries = tiled_points.table.withColumn("bound", F.lit(radius))
    else:
        with_bounds = tiled_points.in_blocks(
            lambda block: _with_distance_bounds(block, k), BOUND_SCHEMA
        )
        queries = checkpoint_table(with_bounds).withColumn(
            "bound", F.least("bound", F.lit(radius))
        )
    routed_queries = tiled_points.visits(
        queries.withColumn("reach", F.col("bound")), probes=probes
    )

    def find_block_edges(query_block: pa.Table, reference_block: pa.Table) -> pa.Table:
        return _find_nearest_edges(
            query_block, reference_block, query_block["bound"].to_numpy(), k
        )

    edges = tiled_points.meet(
        routed_queries,
        _limit_duplicate_points(tiled_points, k + 1),
        find_block_edges,
        EDGE_SCHEMA,
    )
    ranked = top_n_per_key(
        edges, ["id"], ["distance", "neighbour_id"], k, "neighbour_rank"
    )
    return ranked.select("id", "neighbour_rank", "neighbour_id", "distance")


def count_neighbours(tiled_points: TiledPoints, radius: float) -> DataFrame:
    """For each `id`, return the exact count of points within `radius` (itself included) and the nearest other one.

    Pairs are never materialised as rows, and a box entirely within the radius contributes its total weight without
    computing pairwise distances. Points with identical coordinates are deduplicated and weighted before counting.
    """
    unique_points = tiled_points.table.groupBy("tile", "point").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")
    )
    unique_points = checkpoint_table(
        unique_points.withColumn("reach", F.lit(float(radius)))
    )
    partial_counts = tiled_points.meet(
        tiled_points.visits(unique_points.drop("weight")),
        unique_points,
        _count_neighbours_in_block,
        "id bigint, neighbours bigint",
    )
    counts = (
        partial_counts.groupBy("id")
        .agg(F.sum("neighbours").alias("neighbours"))
        .join(unique_points, "id")
    )
    with_counts = salted_join(
        tiled_points.table,
        counts.select("point", "neighbours"),
        ["point"],
        "id",
        "inner",
    )
    return with_counts.join(
        nearest_neighbours(tiled_points, 1, radius), "id", "left"
    ).selectExpr(
        "id", "neighbours", "neighbour_id AS nearest_id", "distance AS nearest_distance"
    )


def _limit_duplicate_points(tiled_points: TiledPoints, max_copies: int) -> DataFrame:
    """Keep the `max_copies` lowest ids among identical points, since only those can win a distance tie."""
    # Sorting by hash first resolves nearly every comparison, each of which would otherwise copy two whole point arrays.
    return checkpoint_table(
        top_n_per_key(
            tiled_points.table, [F.xxhash64("point"), "point"], ["id"], max_copies
        ).drop("rank")
    )


def _with_distance_bounds(block: pa.Table, k: int) -> pa.Table:
    """Add an upper bound on the distance to each point's k-th neighbour in the block, computed once per unique point."""
    points = to_matrix(block["point"])
    unique_points, inverse_idx, counts = np.unique(
        points, axis=0, return_inverse=True, return_counts=True
    )
    bounds = np.full(len(unique_points), np.inf)
    for box_idx in partition_into_boxes(unique_points, np.arange(len(unique_points))):
        candidates = unique_points[box_idx].repeat(
            np.minimum(counts[box_idx], k + 1), axis=0
        )
        if len(candidates) > k:
            for rows, cols, distances in find_pairs_within_radius(
                unique_points[box_idx], candidates, bounds[box_idx], nearest=k + 1
            ):
                kth_idx = closest(rows, cols, distances, k + 1)[k :: k + 1]
                bounds[box_idx[rows[kth_idx]]] = distances[kth_idx]
    return pa.table(
        {
            "id": block["id"],
            "point": to_list_array(points),
            "bound": bounds[inverse_idx],
        }
    )


def _find_nearest_edges(
    queries: pa.Table, references: pa.Table, bounds: np.ndarray, k: int
) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    reference_ids = references["id"].to_numpy()
    edges = []
    for rows, cols, distances in find_pairs_within_radius(
        to_matrix(queries["point"]), to_matrix(references["point"]), bounds, k + 1
    ):
        non_self = np.flatnonzero(query_ids[rows] != reference_ids[cols])
        top_k = non_self[
            closest(
                rows[non_self], reference_ids[cols[non_self]], distances[non_self], k
            )
        ]
        edges.append(
            pa.record_batch(
                [query_ids[rows[top_k]], reference_ids[cols[top_k]], distances[top_k]],
                schema=EDGE_ARROW_SCHEMA,
            )
        )
    return pa.Table.from_batches(edges, EDGE_ARROW_SCHEMA)


def _count_neighbours_in_block(queries: pa.Table, references: pa.Table) -> pa.Table:
    radii = queries["reach"].to_numpy()
    weights = references["weight"].to_numpy()
    counts = sum_weights_within_radius(
        to_matrix(queries["point"]), to_matrix(references["point"]), radii, weights
    )
    return pa.table({"id": queries["id"], "neighbours": counts}).filter(counts > 0)
