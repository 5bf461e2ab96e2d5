"""K-means segmentation model on the behaviour feature space, with k selected by silhouette score."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql_text import aliased_columns
from holdfast.operators.clustering.kmeans import (
    fit_kmeans,
    nearest_centre_expression,
    nearest_centres,
)
from holdfast.operators.clustering.quality import Segments
from holdfast.operators.matrices import to_list_array, to_matrix
from holdfast.plans.preparation.accounts import CHURN, KEY
from holdfast.plans.preparation.features import build_feature_table
from holdfast.plans.segmentation.behaviour import (
    BEHAVIOUR_FEATURES,
    BehaviourSpace,
    Points,
    build_behaviour_points,
)
from holdfast.session import run_concurrently
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import resolve_output_workspace, checkpoint_table
from holdfast.sources.tables import Source, create_local_table

log = logging.getLogger(__name__)

SEGMENT_MODEL = "segment_model"
CLUSTER_COUNTS = range(2, 11)
SILHOUETTE_TARGET = 0.60

CLUSTER_PROFILE = {
    "accounts": "count(*)",
    **{name: f"avg({name})" for name in BEHAVIOUR_FEATURES},
    "churn_rate": f"avg({CHURN})",
}
SWEEP_SCHEMA = """k int, centres array<array<double>>, cluster_sizes array<bigint>, inertia double,
                   silhouette double, davies_bouldin double, calinski_harabasz double, selected boolean"""


class KMeansSweepResult(NamedTuple):
    """The best k-means fit for a single k, with its quality metrics."""

    k: int
    centres: list[list[float]]
    cluster_sizes: list[int]
    inertia: float
    silhouette: float
    davies_bouldin: float | None
    calinski_harabasz: float | None
    selected: bool


@dataclass(frozen=True)
class SegmentModel:
    """A fitted behaviour feature space and the selected cluster centres."""

    space: BehaviourSpace
    centres: list[list[float]]

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add `cluster_id` and `centre_distance` to a DataFrame containing the behaviour features."""
        nearest_expr = f"inline(array({nearest_centre_expression('point', self.centres)})) AS (centre_distance, cluster_id)"
        return (
            self.space.with_point(features_df)
            .selectExpr("*", nearest_expr)
            .drop("point")
        )

    def profile(self, features_df: DataFrame) -> DataFrame:
        """Compute each cluster's size, feature means and churn rate for the given accounts."""
        return (
            self.assign(features_df)
            .groupBy("cluster_id")
            .agg(*aliased_columns(CLUSTER_PROFILE))
        )

    def save(self, folder: Folder) -> None:
        self.space.save(folder)
        folder.write_document("centres", self.centres)

    @classmethod
    def load(cls, folder: Folder) -> "SegmentModel":
        return cls(BehaviourSpace.load(folder), folder.read_document("centres"))


def sweep_cluster_counts(points: Points) -> list[KMeansSweepResult]:
    """Fit and evaluate k-means for each k. Select the highest silhouette score, breaking ties by the smallest k."""
    clusterings = list(fit_kmeans(points.table, CLUSTER_COUNTS).values())
    centre_sets = [clustering.centres for clustering in clusterings]

    @F.arrow_udf("array<bigint>")
    def predict_labels(batch: pa.Array) -> pa.Array:
        return to_list_array(
            np.column_stack(
                [nearest_centres(to_matrix(batch), centres) for centres in centre_sets]
            )
        )

    labelled_df = checkpoint_table(
        points.table.select("id", "point", predict_labels("point").alias("labels"))
    )
    segments = Segments(
        labelled_df.selectExpr(
            "id", "point", "posexplode(labels) AS (scheme, segment)"
        ),
        points.width,
    )
    silhouettes, quality_scores = run_concurrently(
        labelled_df.sparkSession,
        segments.mean_silhouettes,
        lambda: segments.indices().collect(),
    )
    best_scheme = max(sorted(silhouettes), key=silhouettes.get)
    return [
        KMeansSweepResult(
            k=len(clustering.centres),
            centres=clustering.centres.tolist(),
            cluster_sizes=clustering.sizes.tolist(),
            inertia=clustering.inertia,
            silhouette=silhouettes[scores.scheme],
            davies_bouldin=scores.davies_bouldin,
            calinski_harabasz=scores.calinski_harabasz,
            selected=scores.scheme == best_scheme,
        )
        for clustering, scores in zip(clusterings, sorted(quality_scores), strict=True)
    ]


def get_selected_result(sweep_results: list[KMeansSweepResult]) -> KMeansSweepResult:
    return next(result for result in sweep_results if result.selected)


def train_segment_model(features_df: DataFrame, folder: Folder) -> tuple[dict, Points]:
    """Train and save the model with its sweep results, cluster profiles and metrics. Return the metrics and points.

    Churn is only used to profile the fitted clusters; it is not a clustering feature.
    """
    features_df = features_df.select(KEY, CHURN, *BEHAVIOUR_FEATURES)
    space = BehaviourSpace.fit(features_df)
    points = space.place(features_df.drop(CHURN))
    sweep_results = sweep_cluster_counts(points)
    best = get_selected_result(sweep_results)
    model = SegmentModel(space, best.centres)
    model.save(folder)

    run_concurrently(
        folder.spark,
        lambda: folder.write_table(
            "sweep", create_local_table(folder.spark, sweep_results, SWEEP_SCHEMA)
        ),
        lambda: folder.write_table("cluster_profiles", model.profile(features_df)),
    )
    metrics = {
        "selected_k": best.k,
        "silhouette": best.silhouette,
        "silhouette_target": SILHOUETTE_TARGET,
        "silhouette_target_met": best.silhouette >= SILHOUETTE_TARGET,
        "davies_bouldin": best.davies_bouldin,
        "calinski_harabasz": best.calinski_harabasz,
        "cluster_sizes": best.cluster_sizes,
        "pca_components": points.width,
    }
    folder.write_document("metrics", metrics)
    log.info(
        "Chose %d segments with silhouette %.3f; the target is %.2f",
        best.k,
        best.silhouette,
        SILHOUETTE_TARGET,
    )
    return metrics, points


def kmeans_sweep(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the best k-means result for each k from 2 to 10, with four quality metrics."""
    sweep_results = sweep_cluster_counts(build_behaviour_points(spark, source_dir))
    with resolve_output_workspace(spark, output_dir).publish("kmeans_sweep") as folder:
        return folder.write_table(
            "sweep", create_local_table(spark, sweep_results, SWEEP_SCHEMA)
        )


def train_segmentation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the segmentation model. Return each account's cluster and distance to the cluster centre."""
    features_df = build_feature_table(
        Source(spark, source_dir), BEHAVIOUR_FEATURES, [CHURN]
    )
    with resolve_output_workspace(spark, output_dir).publish(SEGMENT_MODEL) as folder:
        metrics, _ = train_segment_model(features_df, folder)
    metric_columns = [
        F.lit(metrics[name]).alias(name) for name in ("selected_k", "silhouette")
    ]
    return (
        SegmentModel.load(folder)
        .assign(features_df)
        .select(KEY, "cluster_id", "centre_distance", *metric_columns)
    )
