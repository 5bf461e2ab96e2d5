"""Next-quarter revenue model: train three candidates and select the one with the lowest hold-out RMSE."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.learning.boosting import BoostSettings, Ensemble, TrainingRows
from holdfast.operators.learning.metrics import mean_and_stddev, regression_metrics
from holdfast.plans.modelling.contract import FeatureContract
from holdfast.plans.modelling.splits import (
    IS_TEST,
    VALIDATION_FOLDS,
    Examples,
    score_examples,
)
from holdfast.plans.preparation.accounts import KEY, REVENUE
from holdfast.plans.preparation.modelling_table import PREPARED, get_prepared_workspace
from holdfast.session import map_concurrently, run_concurrently
from holdfast.sources.folders import Folder
from holdfast.sources.workspace import Workspace

REVENUE_MODEL = "revenue_model"
UNVALIDATED_REVENUE_MODEL = "unvalidated_revenue_model"

# Revenue is long-tailed. Fine-grained bins separate the large accounts, and a minimum of five rows per leaf prevents
# a single account from determining a leaf's prediction.
BASELINE_SETTINGS = BoostSettings(
    max_trees=100, max_depth=3, learning_rate=0.1, min_leaf_weight=5, bins=128
)
TUNED_SETTINGS = replace(
    BASELINE_SETTINGS, max_trees=400, max_depth=4, learning_rate=0.02
)
DEFAULT_SETTINGS = replace(
    BASELINE_SETTINGS,
    max_trees=600,
    max_depth=5,
    learning_rate=0.05,
    row_share=0.9,
    feature_share=0.8,
)


def build_revenue_examples(modelling_df: DataFrame) -> Examples:
    """Split the modelling table for training, with next-quarter revenue as the label."""
    return Examples.of(
        modelling_df, REVENUE, FeatureContract.of(modelling_df.columns).revenue_features
    )


def evaluate_regressor(model: Ensemble, df: DataFrame) -> dict:
    """Return the model's RMSE, MAE, bias and R-squared on the given examples."""
    return (
        regression_metrics(score_examples(model, df), len(model.features))
        .first()
        .asDict()
    )


def validate_revenue(
    examples: Examples,
    candidates: Sequence[BoostSettings],
    folds: int,
    stop_early: bool = False,
) -> list[list[tuple[float | None, int]]]:
    """Cross-validate each candidate on the training split and return its R-squared and tree count per fold.

    With `stop_early`, training stops when the model no longer improves on the validation fold it is evaluated on.
    """
    spark = examples.table.sparkSession

    def evaluate_fold(fold: int) -> list[tuple[float | None, int]]:
        train_df, validation_df = examples.fold(fold, folds)
        training_rows = TrainingRows.of(
            train_df,
            train_df.count(),
            examples.features,
            validation_df if stop_early else None,
        )

        def evaluate_model(model: Ensemble) -> tuple[float | None, int]:
            return (
                evaluate_regressor(model, validation_df)["r2"],
                model.trees.getNumTrees,
            )

        return training_rows.rate_each(GBTRegressor, candidates, evaluate_model)

    return [
        list(results)
        for results in zip(
            *map_concurrently(spark, evaluate_fold, range(folds)), strict=True
        )
    ]


def train_revenue_model(
    examples: Examples,
    folder: Folder,
    tuned: BoostSettings = TUNED_SETTINGS,
    cross_validate: bool = True,
    trial_trees: int | None = None,
) -> dict:
    """Save the best candidate and its forecast for every account. Write and return all three candidates' metrics."""
    spark = folder.spark
    training_rows = TrainingRows.of(
        examples.training, examples.training.count(), examples.features
    )
    candidates = {
        "tuned": tuned,
        "default": DEFAULT_SETTINGS,
        "baseline": BASELINE_SETTINGS,
    }

    def train_candidate(name: str) -> tuple[str, Ensemble, dict]:
        model = training_rows.fit(GBTRegressor, candidates[name].limited(trial_trees))
        return (
            name,
            model,
            evaluate_regressor(model, examples.holdout)
            | {"trees": model.trees.getNumTrees},
        )

    results = map_concurrently(spark, train_candidate, candidates)
    best_name, best_model, holdout_metrics = min(
        results, key=lambda result: result[2]["rmse"]
    )
    forecasts = score_examples(best_model, examples.table).selectExpr(
        f"id AS {KEY}",
        "split",
        "label AS actual_usd",
        "score AS predicted_usd",
        "label - score AS residual_usd",
        f"'{best_name}' AS selected_model",
    )
    cv_metrics, *_ = run_concurrently(
        spark,
        lambda: (
            _cross_validated_r2(examples, best_model.settings) if cross_validate else {}
        ),
        lambda: best_model.save(folder),
        lambda: folder.write_table("scores", forecasts),
    )
    metrics = {
        "selected_model": best_name,
        **holdout_metrics,
        **cv_metrics,
        "n_features": len(examples.features),
        "settings": asdict(best_model.settings),
        "all_candidates": {
            name: candidate_metrics for name, _, candidate_metrics in results
        },
    }
    folder.write_document("metrics", metrics)
    return metrics


def publish_revenue_model(
    workspace: Workspace,
    tuned: BoostSettings = TUNED_SETTINGS,
    cross_validate: bool = True,
    trial_trees: int | None = None,
) -> Folder:
    """Train and publish a standalone revenue model, as `UNVALIDATED_REVENUE_MODEL` if cross-validation is skipped."""
    prepared = workspace.latest(PREPARED)
    examples = build_revenue_examples(prepared.read_table("modelling_table"))
    with workspace.publish(
        REVENUE_MODEL if cross_validate else UNVALIDATED_REVENUE_MODEL, [prepared.name]
    ) as folder:
        train_revenue_model(examples, folder, tuned, cross_validate, trial_trees)
    return folder


def read_revenue_holdout(model_folder: Folder) -> DataFrame:
    """Read a saved model's hold-out accounts with their `label`, `score` and `residual_usd`."""
    scores = model_folder.read_table("scores").filter(IS_TEST)
    return scores.selectExpr(
        KEY, "actual_usd AS label", "predicted_usd AS score", "residual_usd"
    )


def train_revenue_regressor(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tuned: BoostSettings = TUNED_SETTINGS,
    trial_trees: int | None = None,
) -> DataFrame:
    """Train, select and save the revenue model. Return every account's split, forecast and residual."""
    workspace = get_prepared_workspace(spark, source_dir, output_dir)
    return publish_revenue_model(workspace, tuned, trial_trees=trial_trees).read_table(
        "scores"
    )


def _cross_validated_r2(examples: Examples, settings: BoostSettings) -> dict:
    (results,) = validate_revenue(examples, [settings], VALIDATION_FOLDS)
    mean, stddev = mean_and_stddev([r2 for r2, _ in results])
    return {"cv_r2_mean": mean, "cv_r2_std": stddev}
