"""The feature contract, which defines each model's input columns and their order."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.reshape import require_columns
from holdfast.plans.preparation.accounts import CHURN, KEY, REVENUE
from holdfast.plans.preparation.modelling_table import (
    get_prepared_workspace,
    read_modelling_table,
)
from holdfast.plans.segmentation.behaviour import BEHAVIOUR_FEATURES, LOG_SCALE_FEATURES
from holdfast.sources.folders import Folder
from holdfast.sources.tables import create_local_table

# The CRM's manually assigned segment leaks the churn label. Match by prefix, as encoding expands it into many columns.
LEAKAGE_PREFIX = "cluster_label"
# Target leakage: churned customers stop generating rows, so low counts are a result of churn rather than a predictor.
ROW_COUNT_FEATURES = (
    "txn_count",
    "txn_renewal_count",
    "active_quarters",
    "usage_months_observed",
)


@dataclass(frozen=True)
class FeatureContract:
    """Four ordered feature lists, saved with the models so that scoring uses the same inputs as training."""

    churn_features: list[str]
    revenue_features: list[str]
    segmentation_features: list[str]
    log_scale_features: list[str]

    @classmethod
    def of(cls, columns: Sequence[str]) -> "FeatureContract":
        """Build the contract from a modelling table's columns, regardless of their order."""
        features = sorted(
            c
            for c in columns
            if c not in (KEY, CHURN, REVENUE) and not c.startswith(LEAKAGE_PREFIX)
        )
        leak_free_features = [
            column for column in features if column not in ROW_COUNT_FEATURES
        ]
        return cls(
            leak_free_features,
            features,
            list(BEHAVIOUR_FEATURES),
            list(LOG_SCALE_FEATURES),
        )

    def check(self, df: DataFrame) -> None:
        """Raise an error if `df` is missing any feature in the contract."""
        require_columns(df, sorted(set().union(*asdict(self).values())), "scoring")

    def save(self, folder: Folder) -> None:
        folder.write_document("feature_contract", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> "FeatureContract":
        return cls(**folder.read_document("feature_contract"))


def feature_contract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four ordered feature lists and return one row per list and feature."""
    workspace = get_prepared_workspace(spark, source_dir, output_dir)
    contract = FeatureContract.of(read_modelling_table(workspace).columns)
    with workspace.publish("feature_contract") as folder:
        contract.save(folder)
    feature_lists = asdict(contract)
    rows = [
        (name, feature, position)
        for name in feature_lists
        for position, feature in enumerate(feature_lists[name], 1)
    ]
    return create_local_table(
        spark, rows, "list_name string, feature string, feature_no int"
    )
