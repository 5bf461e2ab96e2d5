"""Radius search between two bounded-size blocks of points within a single task.

One block is recursively split into bounding boxes, and each point of the other is only compared with the boxes that
intersect its search radius (`reach`). Within a box, matrix multiplication gives fast, approximate distances that decide
the clear cases. Exact distances are computed for pairs that are returned or lie close to the radius.
"""

from collections.abc import Iterator

import numpy as np

from holdfast.operators.matrices import squared_distances, squared_norms

# Relative tolerance for rounding error wherever points are filtered on an estimated rather than an exact distance.
DISTANCE_TOLERANCE = 1e-11
MAX_BOX_ROWS = 256
# Boxes are split and pruned on this many of the highest-variance axes. Ignoring the rest can only shorten a distance.
MAX_BOX_AXES = 24


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, reach: np.ndarray, nearest: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (left indices, right indices, distances) for the pairs within each left row's radius.

    If `nearest` is set to k, pairs that cannot be among a left row's k nearest neighbours may be omitted.
    """
    for left_idx, box_idx, _ in _find_candidate_boxes(left, right, reach):
        left_points = left[left_idx]
        box_points = right[box_idx]
        radii = reach[left_idx]
        for batch, approx_sq_dist, error in _estimates(left_points, box_points):
            is_candidate = approx_sq_dist <= radii[batch, None] ** 2 + error
            if nearest and np.count_nonzero(is_candidate) > 4 * nearest * len(
                approx_sq_dist
            ):
                is_candidate &= (
                    approx_sq_dist
                    <= np.partition(approx_sq_dist, nearest - 1, axis=1)[
                        :, [nearest - 1]
                    ]
                    + error
                )
            rows, cols, distances = _compute_pair_distances(
                left_points, box_points, radii, batch, is_candidate
            )
            yield left_idx[rows], box_idx[cols], distances


def sum_weights_within_radius(
    left: np.ndarray, right: np.ndarray, reach: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each left row, sum the integer weights of the right rows within its radius."""
    totals = np.zeros(len(left), dtype=np.int64)
    for left_idx, box_idx, is_covered in _find_candidate_boxes(left, right, reach):
        if is_covered:
            totals[left_idx] += weights[box_idx].sum()
            continue
        left_points = left[left_idx]
        box_points = right[box_idx]
        radii = reach[left_idx]
        weighted = np.flatnonzero(weights[box_idx] != 1)
        for batch, approx_sq_dist, error in _estimates(left_points, box_points):
            certain = approx_sq_dist < radii[batch, None] ** 2 - error
            possible = approx_sq_dist <= radii[batch, None] ** 2 + error
            totals[left_idx[batch]] += np.count_nonzero(certain, axis=1) + certain[
                :, weighted
            ] @ (weights[box_idx[weighted]] - 1)
            rows, cols, _ = _compute_pair_distances(
                left_points, box_points, radii, batch, certain ^ possible
            )
            np.add.at(totals, left_idx[rows], weights[box_idx[cols]])
    return totals


def any_within_radius(left: np.ndarray, right: np.ndarray, reach: float) -> np.ndarray:
    """Return whether each left row has a right row within the radius, stopping at its first box with a match."""
    found = np.zeros(len(left), dtype=bool)
    radii = np.full(len(left), reach)
    for left_idx, box_idx, is_covered in _find_candidate_boxes(
        left, right, radii, found
    ):
        found[left_idx] = (
            is_covered
            or sum_weights_within_radius(
                left[left_idx],
                right[box_idx],
                radii[left_idx],
                np.ones(len(box_idx), dtype=int),
            )
            > 0
        )
    return found


def partition_into_boxes(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield spatially compact groups of at most `MAX_BOX_ROWS` row indices, each at least half full given enough rows."""
    if len(rows) <= MAX_BOX_ROWS:
        yield rows
    else:
        for half in _split_at_median(points[rows]):
            yield from partition_into_boxes(points, rows[half])


def closest(
    rows: np.ndarray, neighbour_ids: np.ndarray, distances: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each row's `count` closest pairs, sorted by row and distance, with ties broken by lowest id."""
    order = np.lexsort((neighbour_ids, distances, rows))
    return order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < count
    ]


def _split_at_median(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        points[:, points.var(axis=0).argmax()].argsort(kind="stable"), 2
    )


def _find_candidate_boxes(
    left: np.ndarray,
    right: np.ndarray,
    reach: np.ndarray,
    settled: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield (left indices, right indices, whether all their pairs are within the radius) for each candidate box.

    Every matching pair appears exactly once. A left row is skipped once the caller flags it in the `settled` mask.
    """
    if not len(left) or not len(right):
        return
    axes = np.sort(right.var(axis=0).argsort()[-MAX_BOX_AXES:])
    left_projected = left.take(axes, axis=1)
    right_projected = right.take(axes, axis=1)
    stack = [(np.arange(len(left)), np.arange(len(right)))]
    while stack:
        left_idx, box_idx = stack.pop()
        left_idx = left_idx if settled is None else left_idx[~settled[left_idx]]
        box_points = right_projected[box_idx]
        intersects, covers = _check_box_coverage(
            left_projected[left_idx], box_points, reach[left_idx]
        )
        if len(axes) < right.shape[1] and covers.any():
            covering_idx = np.flatnonzero(covers)
            covers[covering_idx] = _check_box_coverage(
                left[left_idx[covering_idx]],
                right[box_idx],
                reach[left_idx[covering_idx]],
            )[1]
        if covers.any():
            yield left_idx[covers], box_idx, True
        if len(left_idx := left_idx[intersects & ~covers]):
            if len(box_idx) <= MAX_BOX_ROWS:
                yield left_idx, box_idx, False
            else:
                stack += [
                    (left_idx, box_idx[half]) for half in _split_at_median(box_points)
                ]


def _check_box_coverage(
    points: np.ndarray, box_points: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each point's radius intersects the bounding box of `box_points`, and whether it fully covers it."""
    below = box_points.min(axis=0) - points
    above = points - box_points.max(axis=0)
    intersects = squared_norms(np.maximum(below, above).clip(0)) <= reach**2 * (
        1 + DISTANCE_TOLERANCE
    )
    return intersects, squared_norms(np.minimum(below, above)) < reach**2 * (
        1 - DISTANCE_TOLERANCE
    )


def _estimates(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (slice, approximate squared distances, per-row error bound) for each batch of left rows."""
    left = left - right.mean(axis=0)
    right = right - right.mean(axis=0)
    error = DISTANCE_TOLERANCE * (squared_norms(left) + squared_norms(right).max())
    for batch, approx_sq_dist in squared_distances(left, right):
        yield batch, approx_sq_dist, error[batch, None]


def _compute_pair_distances(
    left: np.ndarray,
    right: np.ndarray,
    reach: np.ndarray,
    batch: slice,
    is_candidate: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, cols = np.divmod(np.flatnonzero(is_candidate), len(right))
    rows += batch.start
    distances = np.sqrt(np.square(left[rows] - right[cols]).sum(axis=1))
    in_radius = distances <= reach[rows]
    return rows[in_radius], cols[in_radius], distances[in_radius]
