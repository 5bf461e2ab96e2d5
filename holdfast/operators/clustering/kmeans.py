"""K-means for multiple values of k and multiple initialisations, sharing the same passes over the data.

Fitting each separately would scan the data thousands of times. As in k-means|| (Bahmani et al., 2012), a few full
passes summarise the points as weighted micro-clusters, which are used to initialise the centres. One more pass ranks
the initialisations by their true inertia, and the best one for each k is iterated to convergence on the full dataset.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import NotEnoughDataError
from holdfast.functions.sql_text import array, number
from holdfast.operators.matrices import (
    squared_distances,
    squared_norms,
    sum_over_points,
    to_matrix,
)
from holdfast.operators.sampling import SEED, uniform_from_key
from holdfast.sources.scratch import checkpoint_table

STARTS = 20
MICRO_CLUSTERS = 1024
SEEDING_PASSES = 4
# Convergence threshold: stop once every centre is within this distance of its cluster mean.
TOLERANCE = 0.01
MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and the statistics from assigning each point to its nearest centre."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @classmethod
    def from_sums(cls, centres: np.ndarray, sums: np.ndarray) -> "Clustering":
        sizes = sums[:, 0]
        means = np.divide(
            sums[:, 2:], sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        return cls(centres, sizes.astype(np.int64), means, float(sums[:, 1].sum()))

    @property
    def drift(self) -> float:
        """The maximum distance between a centre and its cluster mean."""
        return float(np.sqrt(squared_norms(self.means - self.centres).max()))


def fit_kmeans(
    points: DataFrame,
    ks: Sequence[int],
    n_init: int = STARTS,
    seed: int = SEED,
    micro_clusters: int = MICRO_CLUSTERS,
) -> dict[int, Clustering]:
    """Return the best clustering of materialised `point` rows for each k, skipping any with too few distinct points."""
    micro = build_micro_clusters(points, max(micro_clusters, *ks), seed)
    rngs = {k: np.random.default_rng([seed, k]) for k in ks if k <= len(micro.centres)}
    if not rngs:
        raise NotEnoughDataError(f"Too few different points for {min(ks)} clusters")
    initial_centres = [
        warm_start(micro, k, rng) for k, rng in rngs.items() for _ in range(n_init)
    ]

    best_by_k: dict[int, Clustering] = {}
    # Initialisations that find the same clusters differ only by rounding error; deterministically keep the first.
    for candidate in sorted(
        assign(points, initial_centres),
        key=lambda clustering: np.float32(clustering.inertia),
    ):
        best_by_k.setdefault(len(candidate.centres), candidate)
    return dict(
        zip(
            sorted(best_by_k),
            settle(points, [best_by_k[k] for k in sorted(best_by_k)], seed),
            strict=True,
        )
    )


def build_micro_clusters(
    points: DataFrame, num_clusters: int, seed: int = SEED
) -> Clustering:
    """Group points into `num_clusters` non-empty micro-clusters, or one per distinct point if there are fewer."""
    distinct_points = checkpoint_table(points.select("point").distinct())
    centres = None
    for _ in range(SEEDING_PASSES):
        sampled = sample_distant_points(
            distinct_points, centres, ceil(num_clusters / SEEDING_PASSES), seed
        )
        if not len(sampled):
            break
        centres = sampled if centres is None else np.vstack([centres, sampled])
    if centres is None:
        raise NotEnoughDataError("There are no points to cluster")
    (micro,) = assign(points, [centres])
    non_empty = micro.sizes > 0
    return Clustering(
        micro.centres[non_empty],
        micro.sizes[non_empty],
        micro.means[non_empty],
        micro.inertia,
    )


def sample_distant_points(
    distinct_points: DataFrame, centres: np.ndarray | None, count: int, seed: int
) -> np.ndarray:
    """Sample up to `count` of the distinct `point` rows, weighted by squared distance to the nearest centre."""

    @F.arrow_udf("double")
    def min_sq_distance(column: pa.Array) -> pa.Array:
        batch = to_matrix(column)
        return pa.array(squared_norms(batch - centres[nearest_centres(batch, centres)]))

    # Weighted sampling without replacement: draw an exponential key per point (rate = weight) and keep the smallest.
    key = -F.log1p(
        -uniform_from_key(
            "point", seed, f"centre {0 if centres is None else len(centres)}"
        )
    )
    keyed = distinct_points.withColumn(
        "wait", key if centres is None else F.try_divide(key, min_sq_distance("point"))
    )
    return to_matrix(
        keyed.orderBy(F.asc_nulls_last("wait"), "point")
        .limit(count)
        .toArrow()
        .drop_null()["point"]
    )


def settle(
    points: DataFrame,
    clusterings: Sequence[Clustering],
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm on all points in shared passes, reinitialising empty clusters at distant points."""

    def compute_next_centres(clustering: Clustering) -> np.ndarray:
        means = clustering.means[clustering.sizes > 0]
        num_empty = int((clustering.sizes == 0).sum())
        if not num_empty:
            return means
        return np.vstack(
            [
                means,
                sample_distant_points(
                    points.select("point").distinct(), means, num_empty, seed
                ),
            ]
        )

    current = dict(enumerate(clusterings))
    for _ in range(max_iterations):
        unconverged = {
            i: compute_next_centres(c)
            for i, c in current.items()
            if c.drift > TOLERANCE or not c.sizes.all()
        }
        if not unconverged:
            break
        current.update(
            zip(unconverged, assign(points, list(unconverged.values())), strict=True)
        )
    return list(current.values())


def assign(points: DataFrame, centre_sets: Sequence[np.ndarray]) -> list[Clustering]:
    """Evaluate every set of centres against all points in a single pass."""
    sums = sum_over_points(
        points,
        lambda batch: np.vstack(
            [_cluster_sums(batch, centres) for centres in centre_sets]
        ),
    )
    ends = np.cumsum([len(centres) for centres in centre_sets])
    return list(
        map(
            Clustering.from_sums,
            centre_sets,
            np.split(sums.reshape(ends[-1], -1), ends[:-1]),
        )
    )


def warm_start(micro: Clustering, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit centres to weighted micro-clusters with k-means++ initialisation, and sort them by first coordinate."""
    selected = []
    min_sq_distances = np.full(len(micro.means), np.inf)
    for _ in range(k):
        weights = micro.sizes * min_sq_distances if selected else micro.sizes
        selected.append(rng.choice(len(weights), p=weights / weights.sum()))
        min_sq_distances = np.minimum(
            min_sq_distances, squared_norms(micro.means - micro.means[selected[-1]])
        )
    centres = micro.means[selected]
    for _ in range(MAX_ITERATIONS):
        clustering = Clustering.from_sums(
            centres, _cluster_sums(micro.means, centres, micro.sizes)
        )
        centres = clustering.means
        if clustering.drift <= TOLERANCE:
            break
    return centres[centres[:, 0].argsort()]


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    labels = np.empty(len(points), int)
    for row_slice, sq_distances in squared_distances(points, centres):
        labels[row_slice] = sq_distances.argmin(axis=1)
    return labels


def nearest_centre_expression(column: str, centres: Sequence[Sequence[float]]) -> str:
    """Build a SQL struct of the `distance` from an array column to its nearest centre and that centre's `cluster`."""

    def distance_sql(centre: Sequence[float]) -> str:
        return f"sqrt({' + '.join(f'pow({column}[{i}] - {number(value)}, 2)' for i, value in enumerate(centre))})"

    return f"array_min({array(f'struct({distance_sql(c)} AS distance, {i} AS cluster)' for i, c in enumerate(centres))})"


def _cluster_sums(
    points: np.ndarray, centres: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return each cluster's weighted point count, sum of squared distances to its centre, and coordinate sums."""
    labels = nearest_centres(points, centres)
    terms = [np.ones(len(points)), squared_norms(points - centres[labels]), *points.T]
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centres)) for term in terms]
    )
