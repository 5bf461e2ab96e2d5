"""Brute-force reference implementations of the geometric operators, using the full distance matrix."""

import numpy as np

from holdfast.sources.tables import create_local_table


def make_points_table(spark, points: np.ndarray):
    """Create a multi-partition DataFrame of points, using the row index as the id."""
    df = create_local_table(
        spark, list(enumerate(points.tolist())), "id bigint, point array<double>"
    )
    # Match imputed feature arrays, whose elements are non-nullable. Arrow treats that as a distinct type.
    return df.selectExpr(
        "id", "transform(point, x -> coalesce(x, 0)) AS point"
    ).repartition(3)


def make_edge_case_points(num_points: int, num_dims: int, seed: int = 0) -> np.ndarray:
    """Generate three Gaussian blobs of unequal variance, rounded to a grid to produce tied distances.

    About a third of the points are duplicates of a single point, and the last point is an outlier.
    """
    rng = np.random.default_rng(seed)
    blob_ids = rng.integers(3, size=(num_points, 1))
    points = (
        np.round(
            (
                rng.normal(size=(num_points, num_dims)) * (0.5 + blob_ids / 2)
                + 4 * blob_ids
            )
            * 8
        )
        / 8
    )
    points[rng.random(num_points) < 1 / 3] = 0.25
    points[-1] = 500
    return points


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.array(
        [np.sqrt(np.square(points - point).sum(axis=1)) for point in points]
    )


def find_nearest_neighbours(points: np.ndarray, k: int) -> np.ndarray:
    distances = pairwise_distances(points)
    np.fill_diagonal(distances, np.inf)
    return distances.argsort(axis=1, kind="stable")[:, : min(k, len(points) - 1)]


def compute_validity_indices(
    points: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run DBSCAN and return each point's cluster label and type (core, border or noise)."""
    adjacency = pairwise_distances(points) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        frontier = np.flatnonzero((np.arange(len(points)) == start) & (labels < 0))
        cluster_id = labels.max() + 1
        while len(frontier):
            labels[frontier] = cluster_id
            frontier = np.flatnonzero(
                adjacency[frontier[is_core[frontier]]].any(axis=0) & (labels < 0)
            )
    return labels, np.where(is_core, "core", np.where(labels < 0, "noise", "border"))


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    sizes = membership.sum(axis=0)
    distance_sums = pairwise_distances(points) @ membership
    intra = (distance_sums / np.maximum(sizes - 1, 1))[membership]
    inter = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        membership @ sizes > 1,
        (inter - intra) / np.maximum(np.maximum(intra, inter), 1e-300),
        0,
    )


def validity(points: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Return the inertia, Davies-Bouldin index and Calinski-Harabasz index."""
    clusters = [points[labels == label] for label in np.unique(labels)]
    dists = [
        np.linalg.norm(cluster - cluster.mean(axis=0), axis=1) for cluster in clusters
    ]
    scatter = np.array([d.mean() for d in dists])
    separation = pairwise_distances(np.array([c.mean(axis=0) for c in clusters]))
    inertia = sum(np.square(d).sum() for d in dists)
    between_ss = np.square(points - points.mean(axis=0)).sum() - inertia
    davies_bouldin = (
        (np.add.outer(scatter, scatter) / np.where(separation > 0, separation, np.inf))
        .max(axis=1)
        .mean()
    )
    return (
        inertia,
        davies_bouldin,
        between_ss / (len(clusters) - 1) / (inertia / (len(points) - len(clusters))),
    )
