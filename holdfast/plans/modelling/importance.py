"""Model explainability: top churn drivers per account and global feature importance rankings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.learning.boosting import Ensemble
from holdfast.operators.learning.shapley import Explainer
from holdfast.operators.partitioning import repartition_if_small
from holdfast.plans.modelling.splits import IS_TEST
from holdfast.plans.preparation.accounts import KEY
from holdfast.sources.folders import Folder
from holdfast.sources.tables import create_local_table

DRIVERS_PER_ACCOUNT = 5
TOP_FEATURE_COUNT = 15

TOP_CHURN_DRIVERS = """transform(strongest, entry -> struct(
    entry.feature,
    round(entry.value, 4) AS value,
    round(entry.shap_value, 4) AS shap_value,
    IF(entry.shap_value > 0, 'increases_churn_risk', 'reduces_churn_risk') AS direction
)) AS top_churn_drivers"""


def with_churn_drivers(
    modelling_df: DataFrame, explainer: Explainer, all_values: bool = False
) -> DataFrame:
    """Add `top_churn_drivers` to the modelling table, plus the full `shap_values` if `all_values` is set."""
    explained = explainer.explain(modelling_df, DRIVERS_PER_ACCOUNT, all_values)
    return explained.selectExpr("*", TOP_CHURN_DRIVERS).drop("strongest")


def holdout_rows(modelling_df: DataFrame, model_folder: Folder) -> DataFrame:
    """Filter the modelling table to a saved model's hold-out set."""
    return modelling_df.join(
        model_folder.read_table("scores").filter(IS_TEST), KEY, "left_semi"
    )


def rank_churn_drivers(modelling_df: DataFrame, model_folder: Folder) -> DataFrame:
    """Rank the churn model's features by mean absolute SHAP value over the full hold-out set."""
    shap_values = Explainer.load(model_folder).cells(
        holdout_rows(repartition_if_small(modelling_df, KEY), model_folder)
    )
    mean_abs_shap = shap_values.groupBy("feature").agg(F.avg(F.abs("shap_value")))
    return _build_importance_ranking(
        modelling_df.sparkSession, dict(mean_abs_shap.collect()), "mean_abs_shap"
    )


def rank_revenue_features(model_folder: Folder) -> DataFrame:
    """Rank the revenue model's features by their share of the total split gain."""
    ranking = _build_importance_ranking(
        model_folder.spark, Ensemble.load(model_folder).importances(), "importance"
    )
    return ranking.selectExpr(
        "*", f"importance_rank <= {TOP_FEATURE_COUNT} AS in_top_{TOP_FEATURE_COUNT}"
    )


def _build_importance_ranking(
    spark: SparkSession, importances: Mapping[str, float], metric_name: str
) -> DataFrame:
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    rows = [
        (feature, importances[feature], rank)
        for rank, feature in enumerate(ranked_features, 1)
    ]
    return create_local_table(
        spark, rows, f"feature string, {metric_name} double, importance_rank int"
    )
