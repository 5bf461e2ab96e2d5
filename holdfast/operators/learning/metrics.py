"""Exact evaluation metrics. Scored inputs need a ground-truth `label` and a model `score`, both non-null."""

from collections.abc import Sequence
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.normal import normal_quantile
from holdfast.functions.sql_text import aliased_columns, number
from holdfast.operators.ranking import (
    with_average_ranks,
    with_row_numbers,
    with_running_totals,
)
from holdfast.sources.scratch import checkpoint_table

# Scores strictly above this threshold predict class 1.
DECISION_THRESHOLD = 0.5


class Confusion(NamedTuple):
    """Binary confusion matrix. Rates with a zero denominator are 0."""

    tp: int
    fp: int
    fn: int
    tn: int

    @classmethod
    def of(cls, scored_df: DataFrame) -> "Confusion":
        exprs = [
            f"count_if(score {op} {DECISION_THRESHOLD} AND label = {y})"
            for op in (">", "<=")
            for y in (1, 0)
        ]
        return cls(*scored_df.selectExpr(*exprs).first())

    @property
    def positives(self) -> int:
        return self.tp + self.fn

    @property
    def negatives(self) -> int:
        return self.fp + self.tn

    @property
    def precision(self) -> float:
        return self.tp / max(self.tp + self.fp, 1)

    @property
    def recall(self) -> float:
        return self.tp / max(self.positives, 1)

    @property
    def f1(self) -> float:
        return 2 * self.tp / max(2 * self.tp + self.fp + self.fn, 1)

    @property
    def accuracy(self) -> float:
        return (self.tp + self.tn) / max(sum(self), 1)


def evaluate_classifier(scored_df: DataFrame) -> tuple[float | None, Confusion]:
    """Return the exact (unbinned) ROC-AUC and the confusion matrix. The AUC is None if either class is absent."""
    confusion = Confusion.of(scored_df)
    if not confusion.positives or not confusion.negatives:
        return None, confusion
    return (
        BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
            scored_df
        ),
        confusion,
    )


def threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall points using each distinct score as an inclusive threshold, highest first."""
    by_threshold = scored_df.groupBy(F.col("score").alias("threshold"))
    by_threshold = checkpoint_table(
        by_threshold.agg(
            *aliased_columns(
                {"hits": "count_if(label = 1)", "misses": "count_if(label = 0)"}
            )
        )
    )
    positives, negatives = by_threshold.selectExpr(
        "coalesce(sum(hits), 0)", "coalesce(sum(misses), 0)"
    ).first()
    total_exprs = {
        "point_no": F.lit(1),
        "true_positives": F.col("hits"),
        "false_positives": F.col("misses"),
    }
    return with_running_totals(
        by_threshold, [F.desc("threshold")], total_exprs
    ).selectExpr(
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        f"try_divide(true_positives, {positives}) AS true_positive_rate",
        f"try_divide(false_positives, {negatives}) AS false_positive_rate",
        "true_positives / (true_positives + false_positives) AS precision_score",
        f"2 * true_positives / (true_positives + false_positives + {positives}) AS f1_score",
    )


def regression_metrics(scored_df: DataFrame, features: int) -> DataFrame:
    """Return a single row of regression metrics, including R-squared adjusted for the number of `features`."""
    metric_exprs = {
        "accounts": "count(*)",
        "rmse": "sqrt(avg(pow(label - score, 2)))",
        "mae": "avg(abs(label - score))",
        "mean_residual": "avg(label - score)",
        "r2": "IF(min(label) < max(label), 1 - try_divide(avg(pow(label - score, 2)), var_pop(label)), NULL)",
    }
    residual_dof = f"accounts - {features} - 1"
    adjusted_r2 = f"IF({residual_dof} > 0, 1 - (1 - r2) * (accounts - 1) / ({residual_dof}), NULL) AS adjusted_r2"
    return scored_df.agg(*aliased_columns(metric_exprs)).selectExpr("*", adjusted_r2)


def normal_qq_points(scored_df: DataFrame, key_col: str) -> DataFrame:
    """Return Q-Q plot data: residual ranks, normal quantiles (Filliben's order-statistic medians) and a fitted line."""
    residuals_df = checkpoint_table(
        scored_df.selectExpr(
            key_col,
            "label - score AS residual_usd",
            "round(label - score, 6) AS rounded",
        )
    )
    n = max(residuals_df.count(), 1)
    max_level = number(0.5 ** (1 / n))
    level_expr = f"""CASE residual_rank WHEN {n} THEN {max_level} WHEN 1 THEN 1 - {max_level}
                ELSE (residual_rank - 0.3175D) / ({n} + 0.365D) END"""
    ranked_df = with_row_numbers(
        residuals_df, ["rounded", key_col], "residual_rank"
    ).withColumn("level", F.expr(level_expr))
    points_df = ranked_df.select(
        key_col,
        "residual_usd",
        "residual_rank",
        normal_quantile("level").alias("normal_quantile"),
    )
    fit_df = points_df.selectExpr(
        *(
            f"regr_{coef}(residual_usd, normal_quantile)"
            for coef in ("intercept", "slope")
        )
    )
    intercept, slope = fit_df.first()
    return points_df.selectExpr(
        "*", f"{number(intercept)} + {number(slope)} * normal_quantile AS line_usd"
    )


def spearman(
    df: DataFrame, key_col: str, x_col: str, y_col: str
) -> tuple[float | None, int]:
    """Return the Spearman rank correlation over rows with both values present, and the number of those rows.

    The correlation is None if either column is constant.
    """
    non_null_df = checkpoint_table(df.select(key_col, x_col, y_col).dropna())
    ranked_df, num_rows = with_average_ranks(
        non_null_df, key_col, {"x": x_col, "y": y_col}
    )
    correlation_expr = "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))"
    correlation, has_variance = ranked_df.selectExpr(
        correlation_expr, "min(x) < max(x) AND min(y) < max(y)"
    ).first()
    return (correlation if has_variance else None), num_rows


def mean_and_stddev(
    scores: Sequence[float | None],
) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation of the scores, ignoring None values."""
    valid_scores = [score for score in scores if score is not None]
    return (fmean(valid_scores), pstdev(valid_scores)) if valid_scores else (None, None)
