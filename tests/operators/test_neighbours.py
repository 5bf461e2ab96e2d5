"""Neighbour search tests. Small tile sizes exercise routing and salting of skewed tiles with a few hundred points."""

import numpy as np
import pyarrow as pa
import pytest

from holdfast.operators.clustering import density
from holdfast.operators.clustering.density import density_clusters
from holdfast.operators.components import with_components
from holdfast.operators.spatial import blocks, tiles
from holdfast.operators.spatial.neighbours import count_neighbours, nearest_neighbours
from holdfast.operators.spatial.tiles import TiledPoints
from holdfast.plans.modelling.balancing import APPROXIMATE_PROBES
from holdfast.sources.tables import create_local_table
from tests.support import brute_force
from tests.support.brute_force import make_edge_case_points, make_points_table
from tests.support.results import to_sorted_pandas

POINTS = make_edge_case_points(900, 3)


@pytest.fixture(scope="module", params=[16, 2048], ids=["many tiles", "one tile"])
def space(request, spark):
    return TiledPoints.of(make_points_table(spark, POINTS), request.param)


def test_nearest_neighbours_match_brute_force(space):
    result = to_sorted_pandas(nearest_neighbours(space, 5), "id", "neighbour_rank")
    assert (
        result["neighbour_id"].tolist()
        == brute_force.find_nearest_neighbours(POINTS, 5).ravel().tolist()
    )
    assert (
        result["distance"].tolist()
        == brute_force.pairwise_distances(POINTS)[
            result["id"], result["neighbour_id"]
        ].tolist()
    )


def test_neighbour_counts_match_brute_force(space):
    distances = brute_force.pairwise_distances(POINTS)
    result = to_sorted_pandas(count_neighbours(space, 0.5))
    nearest_ids = brute_force.find_nearest_neighbours(POINTS, 1).ravel()
    assert result["neighbours"].tolist() == (distances <= 0.5).sum(axis=1).tolist()
    assert (
        result["nearest_id"].fillna(-1).tolist()
        == np.where(result["neighbours"] > 1, nearest_ids, -1).tolist()
    )


def test_density_clusters_match_brute_force(space):
    radii = [0.25, 0.5, 1.0, 3.0]
    result = to_sorted_pandas(density_clusters(space, radii, 4), "radius_index", "id")
    for radius, (_, rows) in zip(radii, result.groupby("radius_index"), strict=True):
        labels, kinds = brute_force.compute_validity_indices(POINTS, radius, 4)
        assert rows["point_kind"].tolist() == kinds.tolist()
        assert rows["cluster_id"].tolist() == labels.tolist()


def test_density_clusters_merge_groups_without_nearest_neighbour_edges(spark):
    points = (
        np.repeat(np.r_[0:30, 32:60], 6)[:, None] * [1, 0]
        + np.random.default_rng(3).random((348, 2)) / 100
    )
    result = to_sorted_pandas(
        density_clusters(
            TiledPoints.of(make_points_table(spark, points), 16), [1.1], 4
        ),
        "id",
    )
    assert (
        result["cluster_id"].tolist()
        == brute_force.compute_validity_indices(points, 1.1, 4)[0].tolist()
        == [0] * 180 + [1] * 168
    )


def test_connects_adjacent_fragments_without_computing_all_pairwise_distances(
    monkeypatch,
):
    points = np.random.default_rng(7).random((4000, 2))
    pair_counts = []
    original_estimates = blocks._estimates
    monkeypatch.setattr(
        blocks,
        "_estimates",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original_estimates(a, b),
    )
    rows = [
        {"graph": 0, "reach": 0.5, "fragment": i // 20, "point": point}
        for i, point in enumerate(points.tolist())
    ]
    edges = density._find_spanning_edges(
        pa.Table.from_pylist(rows), pa.Table.from_pylist(rows)
    )
    assert edges.num_rows == 199 and {
        *edges["a"].to_pylist(),
        *edges["b"].to_pylist(),
    } == set(range(200))
    assert sum(pair_counts) < 100 * len(points)


def test_density_clusters_merge_adjacent_cells_with_distant_first_points(spark):
    points = np.repeat([0.01, 1.99, 0.9, 1.8, 3.0], 5)[:, None]
    result = to_sorted_pandas(
        density_clusters(TiledPoints.of(make_points_table(spark, points)), [1.0], 4),
        "id",
    )
    assert (
        result["cluster_id"].tolist()
        == brute_force.compute_validity_indices(points, 1.0, 4)[0].tolist()
        == [0] * 20 + [1] * 5
    )


def test_search_handles_unscaled_high_dimensional_points_far_from_origin(spark):
    rng = np.random.default_rng(4)
    points = 1e9 + rng.lognormal(size=(600, 40)) * np.logspace(-2, 4, 40)
    tiled_points = TiledPoints.of(make_points_table(spark, points), 32)
    expected = brute_force.find_nearest_neighbours(points, 5)
    exact = to_sorted_pandas(
        nearest_neighbours(tiled_points, 5), "id", "neighbour_rank"
    )
    assert exact["neighbour_id"].tolist() == expected.ravel().tolist()
    approximate = to_sorted_pandas(
        nearest_neighbours(tiled_points, 5, probes=APPROXIMATE_PROBES),
        "id",
        "neighbour_rank",
    )
    assert len(approximate) == len(exact)
    assert (
        expected[approximate["id"]] == approximate[["neighbour_id"]].to_numpy()
    ).any(axis=1).mean() >= 0.9


def test_high_dimensional_tiles_are_split_within_tasks_to_bound_size(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "LEVELS_PER_PASS", 2)
    points = np.random.default_rng(5).lognormal(size=(4000, 159)) * 0.5 ** np.arange(
        159
    )
    tiled_points = TiledPoints.of(make_points_table(spark, points), 125)
    tile_sizes = to_sorted_pandas(tiled_points.table.groupBy("tile").count())["count"]
    assert len(tile_sizes) == 32 and tile_sizes.max() < 250
    neighbour_ids = to_sorted_pandas(nearest_neighbours(tiled_points, 1))[
        "neighbour_id"
    ]
    assert all(
        neighbour_ids[i] == np.square(points - points[i]).sum(axis=1).argsort()[1]
        for i in range(0, 4000, 10)
    )
    assert (
        tiled_points.visits(
            tiled_points.table.selectExpr("*", "1e9 AS reach"), probes=3
        ).count()
        == 3 * 4000
    )


def test_bounding_boxes_within_radius_are_counted_without_pairwise_distances(
    monkeypatch,
):
    points = np.random.default_rng(6).random((20_000, 2))
    pair_counts = []
    original_estimates = blocks._estimates
    monkeypatch.setattr(
        blocks,
        "_estimates",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original_estimates(a, b),
    )
    weights = np.arange(20_000) % 3
    counts = blocks.sum_weights_within_radius(
        points[:200], points, np.full(200, 0.7), weights
    )
    assert counts.tolist() == [
        weights[np.linalg.norm(points - point, axis=1) <= 0.7].sum()
        for point in points[:200]
    ]
    assert sum(pair_counts) < counts.sum() / 4


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_points_than_neighbours(spark, count):
    tiled_points = TiledPoints.of(make_points_table(spark, POINTS[:count]))
    assert nearest_neighbours(tiled_points, 5).count() == count * max(count - 1, 0)


@pytest.mark.parametrize("small_graph_edges", [10, 10_000])
def test_connected_components_of_chain_and_star_graphs(spark, small_graph_edges):
    chains = [(0, n, n + 1) for n in range(300) if n != 100]
    star_and_loop = [(1, 0, n) for n in range(1, 200)] + [(1, 500, 500)]
    edges_df = create_local_table(
        spark, chains + star_and_loop, "graph int, a bigint, b bigint"
    )
    nodes_df = edges_df.selectExpr("graph", "explode(array(a, b)) AS node").distinct()
    result = to_sorted_pandas(
        with_components(nodes_df, "node", edges_df, small_graph_edges), "graph", "node"
    )
    components = sorted(
        (graph, rows["node"].tolist())
        for (graph, _), rows in result.groupby(["graph", "component"])
    )
    assert components == [
        (0, list(range(101))),
        (0, list(range(101, 301))),
        (1, list(range(200))),
        (1, [500]),
    ]
