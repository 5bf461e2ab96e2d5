"""Baseline metrics for the CRM's own predictions, which trained models must outperform.

The baseline churn score is one minus the CRM's renewal probability. The revenue forecast is three times the last invoice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.learning.metrics import (
    evaluate_classifier,
    normal_qq_points,
    regression_metrics,
    threshold_curve,
)
from holdfast.plans.preparation.accounts import CHURN, KEY, REVENUE, read_accounts
from holdfast.sources.scratch import checkpoint_table
from holdfast.sources.tables import create_local_table

CRM_CHURN_ESTIMATE = "1 - renewal_probability"
RUN_RATE_FORECAST = "3 * last_invoice_amount_usd"


def churn_score_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute ROC-AUC, confusion matrix counts, precision, recall, F1 and accuracy for the CRM's churn estimate."""
    roc_auc, confusion = evaluate_classifier(
        checkpoint_table(
            _read_labels_and_scores(spark, source_dir, CHURN, CRM_CHURN_ESTIMATE).drop(
                KEY
            )
        )
    )
    row = (
        sum(confusion),
        roc_auc,
        *confusion,
        confusion.precision,
        confusion.recall,
        confusion.f1,
        confusion.accuracy,
    )
    schema = """accounts bigint, roc_auc double,
                 true_positives bigint, false_positives bigint, false_negatives bigint, true_negatives bigint,
                 precision_score double, recall_score double, f1_score double, accuracy double"""
    return create_local_table(spark, [row], schema)


def roc_threshold_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the CRM's churn estimate at every threshold and flag the threshold with the best F1."""
    curve = threshold_curve(
        _read_labels_and_scores(spark, source_dir, CHURN, CRM_CHURN_ESTIMATE)
    )
    best_point_no = curve.agg(
        F.max_by("point_no", F.struct("f1_score", "threshold"))
    ).first()[0]
    return curve.withColumn("best_f1", F.col("point_no") == F.lit(best_point_no))


def forecast_error_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute RMSE, MAE, bias and R-squared for the run-rate forecast."""
    return regression_metrics(
        _read_labels_and_scores(spark, source_dir, REVENUE, RUN_RATE_FORECAST),
        features=1,
    )


def residual_qq_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return normal Q-Q plot points and the fitted line for the run-rate forecast's residuals."""
    return normal_qq_points(
        _read_labels_and_scores(spark, source_dir, REVENUE, RUN_RATE_FORECAST), KEY
    )


def _read_labels_and_scores(
    spark: SparkSession, source_dir: str, label_column: str, score_expr: str
) -> DataFrame:
    return (
        read_accounts(spark, source_dir)
        .selectExpr(KEY, f"{label_column} AS label", f"{score_expr} AS score")
        .dropna()
    )
