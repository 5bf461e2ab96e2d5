"""Churn classifier training, cross-validation, and ablation of the row-count features.

Data is always split before oversampling. A synthetic row derived from a validation row would leak that row into
training and inflate every metric.
"""

from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.learning.boosting import BoostSettings, Ensemble, TrainingRows
from holdfast.operators.learning.metrics import (
    DECISION_THRESHOLD,
    mean_and_stddev,
    evaluate_classifier,
)
from holdfast.operators.learning.oversampling import ClassSizes, oversample_minority
from holdfast.plans.modelling.contract import ROW_COUNT_FEATURES, FeatureContract
from holdfast.plans.modelling.splits import (
    IS_TEST,
    VALIDATION_FOLDS,
    Examples,
    score_examples,
)
from holdfast.plans.preparation.accounts import CHURN, KEY
from holdfast.plans.preparation.modelling_table import (
    PREPARED,
    get_prepared_workspace,
    read_modelling_table,
)
from holdfast.session import map_concurrently, run_concurrently
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import checkpoint_table
from holdfast.sources.tables import create_local_table
from holdfast.sources.workspace import Workspace

CHURN_MODEL = "churn_model"

# Default hyperparameters, and an untuned baseline for comparison. A minimum of 20 rows per leaf prevents a leaf from
# overfitting to a single churned account and the synthetic samples generated from it.
CHURN_SETTINGS = BoostSettings(
    max_trees=400,
    max_depth=5,
    learning_rate=0.05,
    row_share=0.9,
    feature_share=0.8,
    min_leaf_weight=20,
)
BASELINE_SETTINGS = BoostSettings(max_trees=100, max_depth=3, learning_rate=0.1)


class FoldResult(NamedTuple):
    """Results for one fold: validation class counts, oversampled training row count, ROC-AUC and tree count."""

    fold: int
    validation_retained: int
    validation_churned: int
    balanced_rows: int
    roc_auc: float | None
    trees: int


def build_churn_examples(
    modelling_df: DataFrame, with_row_counts: bool = False
) -> Examples:
    """Split the modelling table for churn training. Only the leakage ablation sets `with_row_counts`."""
    features = FeatureContract.of(modelling_df.columns).churn_features
    return Examples.of(
        modelling_df,
        CHURN,
        [*features, *ROW_COUNT_FEATURES] if with_row_counts else features,
    )


def balanced_rows(
    train_df: DataFrame, features: Sequence[str], validation_df: DataFrame | None = None
) -> TrainingRows:
    """Build a class-balanced training set, generating synthetic samples from `train_df` only."""
    class_sizes = ClassSizes.of(train_df)
    return TrainingRows.of(
        oversample_minority(train_df, class_sizes),
        class_sizes.balanced_rows,
        features,
        validation_df,
    )


def materialise_scores(model: Ensemble, df: DataFrame) -> DataFrame:
    """Score the examples and checkpoint `label` and `score`, so that inference runs once for all metrics."""
    return checkpoint_table(score_examples(model, df).select("label", "score"))


def evaluate_holdout(model: Ensemble, examples: Examples) -> dict:
    """Score the hold-out set and return the classification metrics and model size."""
    return evaluate_holdout_scores(model, materialise_scores(model, examples.holdout))


def evaluate_holdout_scores(model: Ensemble, holdout_scores: DataFrame) -> dict:
    """Return the same metrics as `evaluate_holdout` from precomputed `label` and `score` columns."""
    roc_auc, confusion = evaluate_classifier(holdout_scores)
    return {
        "roc_auc": roc_auc,
        "f1_score": confusion.f1,
        "precision": confusion.precision,
        "recall": confusion.recall,
        "accuracy": confusion.accuracy,
        "holdout_rows": sum(confusion),
        "n_features": len(model.features),
        "trees": model.trees.getNumTrees,
    }


def train_churn_model(
    examples: Examples,
    folder: Folder,
    settings: BoostSettings = CHURN_SETTINGS,
    trial_trees: int | None = None,
) -> dict:
    """Train and save the model, reload it to write every account's score, then write and return hold-out metrics."""
    training_rows = balanced_rows(examples.training, examples.features)

    def train_main_model() -> dict:
        training_rows.fit(GBTClassifier, settings).save(folder)
        model = Ensemble.load(folder)
        scores = score_examples(model, examples.table).selectExpr(
            f"id AS {KEY}",
            f"label AS {CHURN}",
            "split",
            "score AS churn_probability",
            f"int(score > {DECISION_THRESHOLD}) AS predicted_churn",
        )
        folder.write_table("scores", scores)
        return evaluate_holdout_scores(model, read_churn_holdout(folder))

    def train_baseline() -> dict:
        return evaluate_holdout(
            training_rows.fit(GBTClassifier, BASELINE_SETTINGS.limited(trial_trees)),
            examples,
        )

    metrics, baseline_metrics = run_concurrently(
        folder.spark, train_main_model, train_baseline
    )
    metrics |= {
        "baseline_roc_auc": baseline_metrics["roc_auc"],
        "balanced_rows": training_rows.count,
        "settings": asdict(settings),
    }
    folder.write_document("metrics", metrics)
    return metrics


def publish_churn_model(
    workspace: Workspace, settings: BoostSettings = CHURN_SETTINGS
) -> Folder:
    """Train the churn model outside the training stage and publish it as a standalone output."""
    prepared = workspace.latest(PREPARED)
    with workspace.publish(CHURN_MODEL, [prepared.name]) as folder:
        train_churn_model(
            build_churn_examples(prepared.read_table("modelling_table")),
            folder,
            settings,
        )
    return folder


def read_churn_holdout(model_folder: Folder) -> DataFrame:
    """Read a saved model's hold-out accounts with their `label` and `score`."""
    scores = model_folder.read_table("scores").filter(IS_TEST)
    return scores.selectExpr(KEY, f"{CHURN} AS label", "churn_probability AS score")


def validate_churn(
    examples: Examples,
    candidates: Sequence[BoostSettings],
    folds: int,
    stop_early: bool = False,
) -> list[list[FoldResult]]:
    """Return per-fold results for each candidate. Each fold's training data is oversampled once and reused.

    With `stop_early`, training stops when the model no longer improves on the validation fold (real accounts only),
    which is also the fold it is evaluated on.
    """
    spark = examples.table.sparkSession

    def evaluate_fold(fold: int) -> list[FoldResult]:
        train_df, validation_df = examples.fold(fold, folds)
        training_rows = balanced_rows(
            train_df, examples.features, validation_df if stop_early else None
        )

        def evaluate_model(model: Ensemble) -> FoldResult:
            roc_auc, confusion = evaluate_classifier(
                materialise_scores(model, validation_df)
            )
            return FoldResult(
                fold,
                confusion.negatives,
                confusion.positives,
                training_rows.count,
                roc_auc,
                model.trees.getNumTrees,
            )

        return training_rows.rate_each(GBTClassifier, candidates, evaluate_model)

    return [
        list(results)
        for results in zip(
            *map_concurrently(spark, evaluate_fold, range(folds)), strict=True
        )
    ]


def cross_validated_auc(examples: Examples, settings: BoostSettings) -> dict:
    """Return the mean and standard deviation of the ROC-AUC over five folds of the training split."""
    (results,) = validate_churn(examples, [settings], VALIDATION_FOLDS)
    mean, stddev = mean_and_stddev([result.roc_auc for result in results])
    return {"cv_roc_auc_mean": mean, "cv_roc_auc_std": stddev}


def evaluate_variant(examples: Examples, settings: BoostSettings) -> dict:
    """Return hold-out and cross-validation metrics for a model variant without saving it."""

    def fit_and_evaluate() -> dict:
        model = balanced_rows(examples.training, examples.features).fit(
            GBTClassifier, settings
        )
        return evaluate_holdout(model, examples)

    spark = examples.table.sparkSession
    holdout_metrics, cv_metrics = run_concurrently(
        spark, fit_and_evaluate, lambda: cross_validated_auc(examples, settings)
    )
    return holdout_metrics | cv_metrics


def train_churn_classifier(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: BoostSettings = CHURN_SETTINGS,
) -> DataFrame:
    """Train, evaluate and save the churn model. Return every account's split and score."""
    workspace = get_prepared_workspace(spark, source_dir, output_dir)
    return publish_churn_model(workspace, settings).read_table("scores")


def churn_cross_validation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: BoostSettings = CHURN_SETTINGS,
) -> DataFrame:
    """Return the ROC-AUC on each of five folds of the training split, with the mean and standard deviation."""
    examples = build_churn_examples(
        read_modelling_table(get_prepared_workspace(spark, source_dir, output_dir))
    )
    (results,) = validate_churn(examples, [settings], VALIDATION_FOLDS)
    auc_stats = mean_and_stddev([result.roc_auc for result in results])
    schema = """fold int, validation_retained bigint, validation_churned bigint, balanced_rows bigint,
                 roc_auc double, roc_auc_mean double, roc_auc_std double"""
    return create_local_table(
        spark, [(*result[:-1], *auc_stats) for result in results], schema
    )


def leakage_ablation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: BoostSettings = CHURN_SETTINGS,
) -> DataFrame:
    """Compare churn metrics without and with the four row-count features, using the same split and settings."""
    modelling_df = read_modelling_table(
        get_prepared_workspace(spark, source_dir, output_dir)
    )
    leak_free_metrics, leaky_metrics = run_concurrently(
        spark,
        lambda: evaluate_variant(build_churn_examples(modelling_df), settings),
        lambda: evaluate_variant(
            build_churn_examples(modelling_df, with_row_counts=True), settings
        ),
    )

    def build_row(variant: str, metrics: dict) -> tuple:
        metric_names = (
            "n_features",
            "holdout_rows",
            "roc_auc",
            "f1_score",
            "recall",
            "cv_roc_auc_mean",
        )
        auc_gain = (
            None
            if leak_free_metrics["roc_auc"] is None
            else metrics["roc_auc"] - leak_free_metrics["roc_auc"]
        )
        return variant, *(metrics[name] for name in metric_names), auc_gain

    schema = """variant string, n_features int, holdout_rows bigint, roc_auc double, f1_score double,
                 recall_score double, cv_roc_auc_mean double, roc_auc_gain double"""
    return create_local_table(
        spark,
        [
            build_row("leak_free", leak_free_metrics),
            build_row("with_row_counts", leaky_metrics),
        ],
        schema,
    )
