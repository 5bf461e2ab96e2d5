"""Build the behaviour feature space from ten features: log-transform the skewed ones, standardise and apply PCA."""

from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.partitioning import repartition_if_small
from holdfast.operators.projection import Components, Standardiser, log1p_transform
from holdfast.plans.preparation.accounts import KEY
from holdfast.plans.preparation.features import build_feature_table
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import resolve_output_workspace, checkpoint_table
from holdfast.sources.tables import Source, create_local_table

# Usage, engagement, value and tenure features used for segmentation.
BEHAVIOUR_FEATURES = (
    "usage_mean_mau",
    "usage_mean_feature_adoption_pct",
    "usage_intensity_score",
    "usage_mean_license_utilization_pct",
    "engagement_quality_score",
    "events_per_tenure_month",
    "support_dependency_score",
    "avg_monthly_revenue_usd",
    "tenure_months",
    "health_score",
)
# Right-skewed features, log-transformed so that a few large accounts do not dominate the distances.
LOG_SCALE_FEATURES = (
    "usage_mean_mau",
    "usage_intensity_score",
    "events_per_tenure_month",
    "support_dependency_score",
    "avg_monthly_revenue_usd",
)
EXPLAINED_VARIANCE_TARGET = 0.9


@dataclass(frozen=True)
class Points:
    """Checkpointed account vectors (`id`, `point` and any passthrough columns) and their dimensionality."""

    table: DataFrame
    width: int


@dataclass(frozen=True)
class BehaviourSpace:
    """The fitted scaler and principal components used to project behaviour features."""

    scaling: Standardiser
    components: Components

    @classmethod
    def fit(cls, df: DataFrame) -> "BehaviourSpace":
        """Fit the scaler and PCA in two passes over the behaviour features."""
        log_scaled_df = log1p_transform(
            df.select(*BEHAVIOUR_FEATURES), LOG_SCALE_FEATURES
        )
        scaler = Standardiser.fit(log_scaled_df, BEHAVIOUR_FEATURES)
        return cls(
            scaler,
            Components.fit(
                scaler.transform(log_scaled_df),
                BEHAVIOUR_FEATURES,
                EXPLAINED_VARIANCE_TARGET,
            ),
        )

    def with_point(self, df: DataFrame, num_components: int | None = None) -> DataFrame:
        """Add each row's PCA projection as `point`, using the retained components or the first `num_components`."""
        input_df = df.selectExpr("struct(*) AS original", *BEHAVIOUR_FEATURES)
        scaled_df = self.scaling.transform(
            log1p_transform(input_df, LOG_SCALE_FEATURES)
        )
        return scaled_df.selectExpr(
            "original.*", f"{self.components.coordinates(num_components)} AS point"
        )

    def place(self, df: DataFrame) -> Points:
        """Project the accounts and checkpoint the result for iterative clustering."""
        projected_df = self.with_point(repartition_if_small(df, KEY)).drop(
            *BEHAVIOUR_FEATURES
        )
        return Points(
            checkpoint_table(projected_df.withColumnRenamed(KEY, "id")),
            self.components.kept,
        )

    def save(self, folder: Folder) -> None:
        folder.write_document("scaling", asdict(self.scaling))
        folder.write_document("components", asdict(self.components))

    @classmethod
    def load(cls, folder: Folder) -> "BehaviourSpace":
        return cls(
            Standardiser(**folder.read_document("scaling")),
            Components(**folder.read_document("components")),
        )


def build_behaviour_points(
    spark: SparkSession, source_dir: str, *passthrough_columns: str
) -> Points:
    """Fit the behaviour space on all accounts and project them, keeping the given account record columns."""
    features_df = build_feature_table(
        Source(spark, source_dir), BEHAVIOUR_FEATURES, passthrough_columns
    )
    return BehaviourSpace.fit(features_df).place(features_df)


def behaviour_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's ten behaviour features, imputed but not log-transformed or scaled."""
    return build_feature_table(Source(spark, source_dir), BEHAVIOUR_FEATURES)


def standardise_behaviour(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's behaviour features as z-scores, and save the means and standard deviations."""
    log_scaled_df = log1p_transform(
        behaviour_features(spark, source_dir), LOG_SCALE_FEATURES
    )
    scaler = Standardiser.fit(log_scaled_df, BEHAVIOUR_FEATURES)
    with resolve_output_workspace(spark, output_dir).publish(
        "behaviour_scaling"
    ) as folder:
        folder.write_document("scaling", asdict(scaler))
    return scaler.transform(log_scaled_df)


def behaviour_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten principal components, flagging those retained to explain 90% of the variance."""
    pca = BehaviourSpace.fit(behaviour_features(spark, source_dir)).components
    components = zip(
        pca.variance_ratios, accumulate(pca.variance_ratios), pca.loadings, strict=True
    )
    rows = [
        (i, ratio, cumulative_ratio, i <= pca.kept, loadings)
        for i, (ratio, cumulative_ratio, loadings) in enumerate(components, 1)
    ]
    schema = """component_no int, explained_variance_ratio double, cumulative_ratio double, kept boolean,
                 loadings array<double>"""
    return create_local_table(spark, rows, schema)


def behaviour_projection(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's coordinates in the behaviour space, and save the scaler and principal components."""
    features_df = behaviour_features(spark, source_dir)
    space = BehaviourSpace.fit(features_df)
    with resolve_output_workspace(spark, output_dir).publish(
        "behaviour_space"
    ) as folder:
        space.save(folder)
    return space.with_point(features_df).selectExpr(KEY, "point AS coordinates")
