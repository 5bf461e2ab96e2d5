"""Alternative clustering algorithms, used to check whether a low silhouette score is due to k-means or the data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql_text import aliased_columns
from holdfast.operators.clustering.density import NOISE, density_clusters
from holdfast.operators.clustering.hierarchy import with_nested_clusters
from holdfast.operators.clustering.mixture import Mixture
from holdfast.operators.clustering.quality import Segments
from holdfast.operators.partitioning import repartition_if_small
from holdfast.operators.spatial.neighbours import count_neighbours
from holdfast.operators.spatial.tiles import TiledPoints
from holdfast.plans.preparation.accounts import KEY
from holdfast.plans.segmentation.behaviour import Points, build_behaviour_points
from holdfast.plans.segmentation.model import (
    CLUSTER_COUNTS,
    get_selected_result,
    sweep_cluster_counts,
)
from holdfast.session import run_concurrently
from holdfast.sources.scratch import resolve_output_workspace, checkpoint_table
from holdfast.sources.tables import create_local_table

# Minimum number of accounts within the radius, including the account itself, for it to be a core point.
DBSCAN_MIN_POINTS = 10
NEIGHBOUR_RADIUS = 0.5
DBSCAN_RADIUS = 1.0
CANDIDATE_RADII = (0.5, 0.75, 1.0, 1.25, 1.5, 2.0)
# The silhouette score is not meaningful once this fraction of accounts is excluded as noise.
MAX_NOISE_RATE = 0.5
NUM_SOFT_SEGMENTS = 2


class RadiusSweepResult(NamedTuple):
    """DBSCAN metrics for a single radius."""

    radius_no: int
    eps: float
    clusters_found: int
    noise_accounts: int
    noise_rate: float
    silhouette: float | None
    best: bool


def sweep_radii(
    points: Points, radii: Sequence[float] = CANDIDATE_RADII
) -> list[RadiusSweepResult]:
    """Run DBSCAN at each radius and flag the result with the highest silhouette score, excluding noise points."""
    clustered_df = checkpoint_table(
        density_clusters(TiledPoints.of(points.table), radii, DBSCAN_MIN_POINTS)
    )
    is_noise = f"cluster_id = {NOISE}"
    agg_exprs = {
        "clusters": "max(cluster_id) + 1",
        "noise": f"count_if({is_noise})",
        "rate": f"avg(int({is_noise}))",
    }
    radius_stats = sorted(
        clustered_df.groupBy("radius_index").agg(*aliased_columns(agg_exprs)).collect()
    )
    eligible_indices = [
        row.radius_index
        for row in radius_stats
        if row.clusters >= 2 and row.rate < MAX_NOISE_RATE
    ]

    silhouettes = {}
    if eligible_indices:
        members_df = (
            repartition_if_small(clustered_df, "id")
            .filter(clustered_df.radius_index.isin(eligible_indices))
            .filter(f"NOT {is_noise}")
        )
        members_df = members_df.withColumnsRenamed(
            {"radius_index": "scheme", "cluster_id": "segment"}
        )
        silhouettes = Segments(members_df, points.width).mean_silhouettes()
    best_index = max(eligible_indices, key=silhouettes.get, default=None)
    return [
        RadiusSweepResult(i + 1, radii[i], *stats, silhouettes.get(i), i == best_index)
        for i, *stats in radius_stats
    ]


def build_hierarchy(points: Points) -> DataFrame:
    """Return the points with `cluster_ids`, their hierarchical cluster assignments for k = 2 to 10."""
    return checkpoint_table(with_nested_clusters(points.table, CLUSTER_COUNTS))


def evaluate_hierarchy_cut(
    hierarchy_df: DataFrame, num_dimensions: int, k: int
) -> dict:
    """Compute the silhouette score and Davies-Bouldin index of the hierarchy cut at k clusters."""
    members_df = hierarchy_df.selectExpr(
        "*", "0 AS scheme", f"cluster_ids[{CLUSTER_COUNTS.index(k)}] AS segment"
    )
    segments = Segments(members_df, num_dimensions)
    silhouettes, scores = run_concurrently(
        hierarchy_df.sparkSession,
        segments.mean_silhouettes,
        lambda: segments.indices().first(),
    )
    return {
        "k": k,
        "silhouette": silhouettes[0],
        "davies_bouldin": scores.davies_bouldin,
    }


def cross_check_segments(points: Points, k: int) -> dict:
    """Return hierarchical clustering and DBSCAN metrics for the training report."""
    hierarchical_metrics, radius_results = run_concurrently(
        points.table.sparkSession,
        lambda: evaluate_hierarchy_cut(build_hierarchy(points), points.width, k),
        lambda: sweep_radii(points),
    )
    return {
        "hierarchical": hierarchical_metrics,
        "density": [result._asdict() for result in radius_results],
    }


def radius_neighbour_counts(
    spark: SparkSession, source_dir: str, radius: float = NEIGHBOUR_RADIUS
) -> DataFrame:
    """Count each account's neighbours within `radius` in the behaviour space and find its nearest neighbour."""
    counts_df = count_neighbours(
        TiledPoints.of(build_behaviour_points(spark, source_dir).table), radius
    )
    is_core = f"neighbours >= {DBSCAN_MIN_POINTS} AS is_core"
    return counts_df.selectExpr(
        f"id AS {KEY}", "neighbours", is_core, "nearest_id", "nearest_distance"
    )


def dbscan_segments(
    spark: SparkSession, source_dir: str, radius: float = DBSCAN_RADIUS
) -> DataFrame:
    """Assign DBSCAN clusters, numbered in source file order. Accounts in sparse regions are labelled as noise."""
    accounts_df = build_behaviour_points(spark, source_dir, "source_row").table
    accounts_df = accounts_df.selectExpr(f"id AS {KEY}", "source_row AS id", "point")
    clustered_df = density_clusters(
        TiledPoints.of(accounts_df), [radius], DBSCAN_MIN_POINTS
    )
    return clustered_df.join(accounts_df.drop("point"), "id").select(
        KEY, "point_kind", "cluster_id"
    )


def dbscan_radius_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the DBSCAN cluster count, noise and silhouette score for each candidate radius, flagging the best."""
    schema = """radius_no int, eps double, clusters_found bigint, noise_accounts bigint, noise_rate double,
                 silhouette double, best boolean"""
    return create_local_table(
        spark, sweep_radii(build_behaviour_points(spark, source_dir)), schema
    )


def hierarchical_segments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's hierarchical clusters for k = 2 to 10 and write a report for the k selected by k-means."""
    points = build_behaviour_points(spark, source_dir)
    hierarchy_df, sweep_results = run_concurrently(
        spark, lambda: build_hierarchy(points), lambda: sweep_cluster_counts(points)
    )
    with resolve_output_workspace(spark, output_dir).publish("hierarchy") as folder:
        folder.write_document(
            "report",
            evaluate_hierarchy_cut(
                hierarchy_df, points.width, get_selected_result(sweep_results).k
            ),
        )
    return hierarchy_df.selectExpr(f"id AS {KEY}", "cluster_ids")


def soft_segments(
    spark: SparkSession, source_dir: str, num_segments: int = NUM_SOFT_SEGMENTS
) -> DataFrame:
    """Fit a mixture model and return each account's segment membership probabilities, useful for borderline cases."""
    points_df = build_behaviour_points(spark, source_dir).table
    return (
        Mixture.fit(points_df, num_segments)
        .transform(points_df)
        .drop("point")
        .withColumnRenamed("id", KEY)
    )
