"""Clustering quality metrics: silhouette, Davies-Bouldin and Calinski-Harabasz, all using Euclidean distance.

The input has one row per scheme and point, with the columns `scheme` (an int identifying a segmentation), `segment`
(the point's label in that scheme), a unique `id` and `point`. Multiple schemes are evaluated in the same passes, and
each may have any number of segments.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql_text import array, aliased_columns
from holdfast.operators.dedupe import top_n_per_key
from holdfast.operators.joins import lookup_join
from holdfast.operators.matrices import (
    MAX_VALUES_PER_PAGE,
    fold_over_summaries,
    replace_columns,
    squared_distances,
    squared_norms,
    to_matrix,
)
from holdfast.operators.sampling import SEED, draw
from holdfast.sources.scratch import checkpoint_table

SEGMENT_KEY = ["scheme", "segment"]
LANDMARKS_PER_RING = 384
# Squared distances below this are treated as rounding error.
EPSILON = 1e-20
# Relative tolerance for rounding error when comparing bounds on a mean distance.
BOUND_TOLERANCE = 1e-6
MEAN_SILHOUETTE = "sum(accounts * silhouette) / sum(accounts)"


class Segments:
    """Segment assignments, along with each segment's size, centre and mean squared distance from the centre."""

    def __init__(
        self, members_df: DataFrame, width: int, page_numbers: int = MAX_VALUES_PER_PAGE
    ):
        self.members = members_df.select(*SEGMENT_KEY, "id", "point")
        self.width = width
        self.page_numbers = page_numbers
        moment_exprs = {
            "accounts": "count(*)",
            "centre": array(f"avg(point[{i}])" for i in range(width)),
            "variance": self._over_coordinates("var_pop(point[{i}])"),
        }
        self.moments = checkpoint_table(
            self.members.groupBy(*SEGMENT_KEY).agg(*aliased_columns(moment_exprs))
        )

    def silhouettes(
        self, seed: int = SEED, landmarks_per_ring: int = LANDMARKS_PER_RING
    ) -> DataFrame:
        """Return `accounts` and mean `silhouette` per scheme and segment. Single-segment schemes get a null score.

        Every point is scored, but mean distances are estimated because exact ones require all pairwise distances.
        Each segment is stratified into rings around its centre so that outliers are not missed, and up to
        `landmarks_per_ring` members are sampled from each ring. The estimate is then corrected using the exact mean
        squared distance. Results are exact for small segments and within a few thousandths for large ones.
        """
        initial_df = self.members.selectExpr(
            *SEGMENT_KEY, "point", "0D AS own", "double('inf') AS other"
        )
        num_values = F.expr(f"size(landmarks) * {self.width + 1}")
        landmarks_df = self._landmarks(seed, landmarks_per_ring)
        distances_df = fold_over_summaries(
            initial_df,
            landmarks_df,
            num_values,
            _update_silhouette_distances,
            self.page_numbers,
        )
        silhouette_expr = "IF(other = double('inf'), NULL, coalesce(try_divide(other - own, greatest(own, other)), 0))"
        agg_exprs = {
            "accounts": "count(*)",
            "silhouette": f"avg({silhouette_expr}) * int(count(*) > 1)",
        }
        return distances_df.groupBy(*SEGMENT_KEY).agg(*aliased_columns(agg_exprs))

    def mean_silhouettes(self, **kwargs: int) -> dict[int, float | None]:
        """Return the mean silhouette over all points of each scheme. Keyword arguments are passed to `silhouettes`."""
        return dict(
            self.silhouettes(**kwargs)
            .groupBy("scheme")
            .agg(F.expr(MEAN_SILHOUETTE))
            .collect()
        )

    def indices(self) -> DataFrame:
        """Compute exact `accounts`, `segments`, `inertia`, `davies_bouldin` and `calinski_harabasz` per scheme."""
        scatter_df = self._offsets.groupBy(*SEGMENT_KEY).agg(
            F.expr("avg(sqrt(squared_offset)) AS scatter")
        )
        segments_df = checkpoint_table(
            scatter_df.join(self.moments, SEGMENT_KEY).withColumn("overlap", F.lit(0.0))
        )
        ratios_df = fold_over_summaries(
            segments_df,
            segments_df,
            F.lit(self.width + 6),
            _update_davies_bouldin_ratios,
            self.page_numbers,
        )

        def null_if_undefined(index_expr: str) -> str:
            return f"IF(segments > 1 AND inertia > {EPSILON} * accounts, {index_expr}, NULL)"

        separation_term = "sum(accounts * pow(centre[{i}], 2)) - pow(sum(accounts * centre[{i}]), 2) / sum(accounts)"
        agg_exprs = {
            "segments": "count(*)",
            "inertia": "sum(accounts * variance)",
            "separation": self._over_coordinates(separation_term),
            "overlap": "avg(overlap)",
            "accounts": "sum(accounts)",
        }
        index_exprs = {
            "davies_bouldin": null_if_undefined("overlap"),
            "calinski_harabasz": null_if_undefined(
                "separation / (segments - 1) / (inertia / (accounts - segments))"
            ),
        }
        totals_df = ratios_df.groupBy("scheme").agg(*aliased_columns(agg_exprs))
        return totals_df.select(
            "scheme", "accounts", "segments", "inertia", *aliased_columns(index_exprs)
        )

    def _over_coordinates(self, template: str) -> str:
        return " + ".join(template.format(i=i) for i in range(self.width))

    @cached_property
    def _offsets(self) -> DataFrame:
        squared_offset = self._over_coordinates("pow(point[{i}] - centre[{i}], 2)")
        joined_df = lookup_join(self.members, self.moments, SEGMENT_KEY, "id", "inner")
        return joined_df.selectExpr("*", f"{squared_offset} AS squared_offset")

    def _landmarks(self, seed: int, landmarks_per_ring: int) -> DataFrame:
        """Sample weighted landmarks per segment, stratified by ring. Squared offsets double from ring to ring and
        never exceed the segment's size times its variance, so there are at most 64 rings.
        """
        ring_key = [*SEGMENT_KEY, "ring"]
        ring_expr = (
            f"ceil(log2(greatest(squared_offset / greatest(variance, {EPSILON}), 1)))"
        )
        members_df = self._offsets.selectExpr(
            *SEGMENT_KEY, "id", "point", f"{ring_expr} AS ring"
        )
        sampled_df = top_n_per_key(
            members_df, ring_key, [draw("id", seed, "landmark")], landmarks_per_ring
        )
        landmark = F.expr(
            f"struct(point, count / least(count, {landmarks_per_ring}) AS weight)"
        )
        by_segment = sampled_df.join(
            members_df.groupBy(*ring_key).count(), ring_key
        ).groupBy(*SEGMENT_KEY)
        return by_segment.agg(F.collect_list(landmark).alias("landmarks")).join(
            self.moments, SEGMENT_KEY
        )


def _equality_mask(column: pa.Array, value: pa.Scalar) -> np.ndarray:
    return pc.equal(column, value).to_numpy(zero_copy_only=False)


def _update_silhouette_distances(
    batch: pa.RecordBatch, page: pa.Table
) -> pa.RecordBatch:
    """Update each point's mean distance to its `own` segment and to the nearest `other` segment.

    The root mean squared distance is an upper bound on the mean distance. A segment farther away than the smallest
    upper bound cannot be the nearest, so it is pruned without computing distances to its landmarks.
    """
    points = to_matrix(batch["point"])
    own_dist = np.array(batch["own"])
    other_dist = np.array(batch["other"])
    for scheme in batch["scheme"].unique():
        batch_rows, page_rows = (
            np.flatnonzero(_equality_mask(data["scheme"], scheme))
            for data in (batch, page)
        )
        scheme_points = points[batch_rows]
        labels = batch["segment"].take(batch_rows)
        upper_bound = other_dist[batch_rows]
        segments = [
            {name: page[name][row] for name in page.column_names} for row in page_rows
        ]
        for segment in segments:
            rms_dist = np.sqrt(
                squared_norms(scheme_points - segment["centre"].as_py())
                + segment["variance"].as_py()
            )
            np.minimum(
                upper_bound,
                rms_dist,
                out=upper_bound,
                where=~_equality_mask(labels, segment["segment"]),
            )
        for segment in segments:
            is_member = _equality_mask(labels, segment["segment"])
            size = segment["accounts"].as_py()
            distances = _mean_distances(
                scheme_points, segment, np.where(is_member, np.inf, upper_bound)
            )
            own_dist[batch_rows[is_member]] = (
                distances[is_member] * size / max(size - 1, 1)
            )
            other_dist[batch_rows] = np.minimum(
                other_dist[batch_rows], np.where(is_member, np.inf, distances)
            )
    return replace_columns(batch, own=own_dist, other=other_dist)


def _mean_distances(
    points: np.ndarray, segment: dict[str, pa.Scalar], upper_bound: np.ndarray
) -> np.ndarray:
    """Estimate each point's mean distance to the segment's members.

    Returns infinity where the distance to the landmarks' mean, a lower bound, exceeds the point's `upper_bound`.
    """
    centre = np.array(segment["centre"].as_py())
    members = segment["landmarks"].values
    points = points - centre
    landmarks = to_matrix(members.field("point")) - centre
    weights = members.field("weight").to_numpy() / segment["accounts"].as_py()
    squared_offsets = squared_norms(points)
    landmark_mean = weights @ landmarks
    exact_mean_square = squared_offsets + segment["variance"].as_py()
    estimated_mean_square = (
        squared_offsets
        - 2 * (points @ landmark_mean)
        + weights @ squared_norms(landmarks)
    )
    correction = np.sqrt(exact_mean_square / np.maximum(estimated_mean_square, EPSILON))
    candidates = np.flatnonzero(
        np.sqrt(squared_norms(points - landmark_mean)) * correction
        <= upper_bound * (1 + BOUND_TOLERANCE)
    )
    distances = np.full(len(points), np.inf)
    for chunk, sq_dist in squared_distances(points[candidates], landmarks):
        distances[candidates[chunk]] = (
            np.sqrt(np.abs(sq_dist, out=sq_dist), out=sq_dist) @ weights
        ) * correction[candidates[chunk]]
    return np.where(exact_mean_square > EPSILON, distances, 0)


def _update_davies_bouldin_ratios(
    batch: pa.RecordBatch, page: pa.Table
) -> pa.RecordBatch:
    """Update each segment's maximum ratio of summed scatter to distance between centres."""
    centres = to_matrix(batch["centre"])
    scatter = batch["scatter"].to_numpy()
    overlap = np.array(batch["overlap"])
    schemes = batch["scheme"].to_numpy()
    other_segments = zip(
        page["scheme"].to_numpy(),
        to_matrix(page["centre"]),
        page["scatter"].to_numpy(),
        strict=True,
    )
    for scheme, centre, other_scatter in other_segments:
        sq_dist = squared_norms(centres - centre)
        mask = (schemes == scheme) & (sq_dist > EPSILON)
        overlap[mask] = np.maximum(
            overlap[mask], (scatter[mask] + other_scatter) / np.sqrt(sq_dist[mask])
        )
    return replace_columns(batch, overlap=overlap)
