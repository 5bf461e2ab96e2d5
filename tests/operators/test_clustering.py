import numpy as np
import pyarrow as pa
import pytest

from holdfast.errors import NotEnoughDataError
from holdfast.operators.clustering import quality
from holdfast.operators.clustering.kmeans import assign, fit_kmeans, settle
from holdfast.operators.clustering.mixture import Mixture
from holdfast.operators.clustering.quality import Segments
from holdfast.sources.tables import create_local_table
from tests.support import brute_force
from tests.support.brute_force import make_edge_case_points, make_points_table
from tests.support.results import to_sorted_pandas


def make_segments(
    spark, points: np.ndarray, schemes: list[np.ndarray], **options
) -> Segments:
    rows = [
        (s, int(labels[i]), i, p)
        for s, labels in enumerate(schemes)
        for i, p in enumerate(points.tolist())
    ]
    members_df = create_local_table(
        spark, rows, "scheme int, segment int, id bigint, point array<double>"
    )
    return Segments(members_df, points.shape[1], **options)


def test_kmeans_converges_on_full_dataset_from_few_micro_clusters(spark):
    points = make_edge_case_points(2000, 3)[:-1]
    for k, result in fit_kmeans(
        make_points_table(spark, points), [2, 3, 5], micro_clusters=40
    ).items():
        squared_distances = np.square(points[:, None] - result.centres).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        assert (
            result.sizes.tolist() == np.bincount(labels).tolist() and result.sizes.all()
        )
        assert result.inertia == pytest.approx(squared_distances.min(axis=1).sum())
        assert all(
            np.linalg.norm(points[labels == c].mean(axis=0) - result.centres[c]) <= 0.01
            for c in range(k)
        )


def test_kmeans_limits_k_to_distinct_point_count(spark):
    points_df = make_points_table(spark, np.repeat([[0.0], [1.0], [5.0]], 20, axis=0))
    assert list(fit_kmeans(points_df, range(2, 11))) == [2, 3]
    with pytest.raises(NotEnoughDataError):
        fit_kmeans(points_df, [4])


def test_kmeans_reseeds_empty_cluster(spark):
    points_df = make_points_table(spark, np.repeat([[0.0], [1.0], [5.0]], 20, axis=0))
    (converged,) = settle(
        points_df, assign(points_df, [np.array([[0.4], [5.0], [99.0]])])
    )
    assert converged.sizes.tolist() == [20, 20, 20]


def test_mixture_recovers_two_components(spark):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(5, 0.5, (300, 2)), rng.normal(0, 1, (900, 2))])
    mixture = Mixture.fit(make_points_table(spark, points), 2)
    assert mixture.weights == pytest.approx([0.75, 0.25], abs=0.01)
    assert mixture.means == pytest.approx(np.array([[0, 0], [5, 5]]), abs=0.1)


def test_mixture_handles_many_duplicate_points(spark):
    points_df = make_points_table(spark, make_edge_case_points(600, 3)[:-1])
    result = to_sorted_pandas(Mixture.fit(points_df, 2).transform(points_df))
    assert np.isfinite(result["log_density"]).all() and set(result["cluster_id"]) == {
        0,
        1,
    }


@pytest.mark.parametrize("page_numbers", [300, 1 << 22], ids=["paged", "whole"])
def test_quality_metrics_are_exact_for_small_segments(spark, page_numbers):
    points = make_edge_case_points(150, 2)
    schemes = [
        np.arange(150) % 40,
        np.digitize(points[:, 0], [2, 6, 100]),
        np.zeros(150),
    ]
    segments = make_segments(spark, points, schemes, page_numbers=page_numbers)
    silhouettes = segments.mean_silhouettes()
    indices = to_sorted_pandas(segments.indices())
    for scheme, labels in enumerate(schemes[:2]):
        assert silhouettes[scheme] == pytest.approx(
            brute_force.silhouettes(points, labels).mean(), abs=1e-6
        )
        actual = indices.loc[scheme, ["inertia", "davies_bouldin", "calinski_harabasz"]]
        assert actual.tolist() == pytest.approx(brute_force.validity(points, labels))
    assert (
        silhouettes[2] is None
        and indices.loc[2, ["davies_bouldin", "calinski_harabasz"]].isna().all()
    )


def test_large_segment_silhouettes_are_within_tolerance_despite_outlier(spark):
    points = make_edge_case_points(6000, 5)
    labels = (points[:, 0] > 3).astype(int)
    actual = to_sorted_pandas(
        make_segments(spark, points, [labels]).silhouettes(), "segment"
    )
    expected = brute_force.silhouettes(points, labels)
    assert actual["silhouette"].tolist() == pytest.approx(
        [expected[labels == label].mean() for label in (0, 1)], abs=0.01
    )


def test_silhouette_prunes_segments_that_cannot_be_nearest(monkeypatch):
    clusters = np.arange(50)[:, None] * 10.0 + [-1, 1]
    batch_sizes = []
    original_distances = quality.squared_distances
    monkeypatch.setattr(
        quality,
        "squared_distances",
        lambda a, b: batch_sizes.append(len(a)) or original_distances(a, b),
    )
    rows, page = [], []
    for segment, cluster in enumerate(clusters.tolist()):
        segment_key, landmarks = {"scheme": 0, "segment": segment}, [
            {"point": [x], "weight": 1.0} for x in cluster
        ]
        rows += [
            segment_key | {"point": [x], "own": 0.0, "other": np.inf} for x in cluster
        ]
        page.append(
            segment_key
            | {
                "accounts": 2,
                "centre": [10.0 * segment],
                "variance": 1.0,
                "landmarks": landmarks,
            }
        )
    result = quality._update_silhouette_distances(
        pa.RecordBatch.from_pylist(rows), pa.Table.from_pylist(page)
    )
    assert result["own"].to_pylist() == [2] * 100 and result["other"].to_pylist() == [
        11,
        *[9] * 98,
        11,
    ]
    assert sum(batch_sizes) <= 3 * len(rows)
