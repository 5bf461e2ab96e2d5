"""Training stage: fit all three models on one modelling table and publish them with their feature contract and metrics."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.learning.boosting import BoostSettings
from holdfast.plans.modelling import churn, revenue
from holdfast.plans.modelling.contract import ROW_COUNT_FEATURES, FeatureContract
from holdfast.plans.modelling.importance import TOP_FEATURE_COUNT, rank_churn_drivers
from holdfast.plans.modelling.search import (
    search_churn_settings,
    search_revenue_settings,
)
from holdfast.plans.preparation.modelling_table import (
    PREPARED,
    Recipe,
    get_prepared_workspace,
)
from holdfast.plans.segmentation.cross_checks import cross_check_segments
from holdfast.plans.segmentation.model import SEGMENT_MODEL, train_segment_model
from holdfast.session import run_concurrently
from holdfast.sources.folders import Folder
from holdfast.sources.tables import create_local_table
from holdfast.sources.workspace import Workspace

TRAINED = "trained"

HEADLINE_METRICS = {
    "churn_classification": (
        "roc_auc",
        "f1_score",
        "precision",
        "recall",
        "baseline_roc_auc",
        "n_features",
    ),
    "revenue_regression": ("rmse", "mae", "r2", "adjusted_r2", "n_features"),
    "segmentation": (
        "selected_k",
        "silhouette",
        "davies_bouldin",
        "calinski_harabasz",
        "pca_components",
    ),
}
HIERARCHY_METRICS = ("silhouette", "davies_bouldin")
DENSITY_METRICS = ("eps", "clusters_found", "noise_rate", "silhouette")
METRIC_SCHEMA = "model string, metric string, value double"


@dataclass(frozen=True)
class TrainingOptions:
    """Options for a training run.

    `search` overrides the churn and revenue settings with the best from a random search. `validate` adds
    cross-validation and the leakage ablation to the report. `cross_check` adds hierarchical and density-based
    clustering. Models train their full number of trees unless `trial_trees` caps it for a quick trial run.
    """

    churn_settings: BoostSettings = churn.CHURN_SETTINGS
    revenue_settings: BoostSettings = revenue.TUNED_SETTINGS
    search: bool = False
    validate: bool = True
    cross_check: bool = True
    trial_trees: int | None = None

    def met_by(self, run_folder: Folder) -> bool:
        """Return whether a completed training run used these settings and ran at least the requested steps."""
        saved_options = run_folder.read_document("options")
        return all(
            saved_options[name] == requested or requested is False
            for name, requested in asdict(self).items()
        )


def train(workspace: Workspace, options: TrainingOptions | None = None) -> Folder:
    """Train all models on the saved modelling table. They are independent, so they are fitted concurrently."""
    options = options or TrainingOptions()
    prepared_folder = workspace.latest(PREPARED)
    modelling_table = prepared_folder.read_table("modelling_table")
    with workspace.publish(TRAINED, [prepared_folder.name]) as folder:
        FeatureContract.of(modelling_table.columns).save(folder)
        Recipe.load(prepared_folder).save(folder)
        folder.write_document("options", asdict(options))
        reports = run_concurrently(
            workspace.spark,
            lambda: _train_churn(modelling_table, folder, options),
            lambda: _train_revenue(modelling_table, folder, options),
            lambda: _train_segments(modelling_table, folder, options),
        )
        folder.write_document(
            "model_metrics", dict(zip(HEADLINE_METRICS, reports, strict=True))
        )
    return folder


def headline_metrics(run_folder: Folder) -> DataFrame:
    """Return the headline metrics from a saved report, one row per model and metric."""
    report = run_folder.read_document("model_metrics")
    rows = [
        (model, metric, report[model][metric])
        for model, metrics in HEADLINE_METRICS.items()
        for metric in metrics
    ]
    return create_local_table(run_folder.spark, rows, METRIC_SCHEMA)


def get_scoring_workspace(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> Workspace:
    """Return the source's workspace with an up-to-date modelling table compatible with its trained models, if any."""
    return get_prepared_workspace(spark, source_dir, output_dir, recipe_of=TRAINED)


def get_trained_workspace(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> Workspace:
    """Return the scoring workspace, training the three models first if none exist. Saved models are never replaced."""
    workspace = get_scoring_workspace(spark, source_dir, output_dir)
    if not workspace.find(TRAINED):
        train(workspace, TrainingOptions(validate=False, cross_check=False))
    return workspace


def get_serving_workspace(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> Workspace:
    """Return a trained workspace. If `output_dir` already has models, use it as is without reading the extract."""
    if output_dir and Workspace(spark, output_dir).find(TRAINED):
        return Workspace(spark, output_dir)
    return get_trained_workspace(spark, source_dir, output_dir)


def train_all_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: TrainingOptions | None = None,
) -> DataFrame:
    """Run the training stage and return the headline metrics from its saved report."""
    return headline_metrics(
        train(get_prepared_workspace(spark, source_dir, output_dir), options)
    )


def train_tuned_models(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the training stage with both hyperparameter searches and return its metrics, including cross-checks."""
    return tuned_metrics(
        train(
            get_prepared_workspace(spark, source_dir, output_dir),
            TrainingOptions(search=True),
        )
    )


def tuned_metrics(run_folder: Folder) -> DataFrame:
    """Return the headline, search, validation and cross-check metrics of a run with all of those steps enabled."""
    report = run_folder.read_document("model_metrics")
    rows = []
    for model, cv_metric in (
        ("churn_classification", "roc_auc"),
        ("revenue_regression", "r2"),
    ):
        metrics = {
            "search_score": report[model]["search"]["best_score"],
            "max_trees": report[model]["settings"]["max_trees"],
            "trees_grown": report[model]["trees"],
            "cv_mean": report[model][f"cv_{cv_metric}_mean"],
            "cv_std": report[model][f"cv_{cv_metric}_std"],
        }
        rows += [(model, *metric) for metric in metrics.items()]
    ablation = report["churn_classification"]["leakage_ablation"]
    cross_checks = report["segmentation"]["cross_checks"]
    best_dbscan = next(
        (entry for entry in cross_checks["density"] if entry["best"]), {}
    )
    rows.append(("churn_classification", "ablation_roc_auc", ablation["roc_auc"]))
    rows += [
        ("segmentation", f"hierarchy_{name}", cross_checks["hierarchical"][name])
        for name in HIERARCHY_METRICS
    ]
    rows += [
        ("segmentation", f"dbscan_{name}", best_dbscan.get(name))
        for name in DENSITY_METRICS
    ]
    return headline_metrics(run_folder).union(
        create_local_table(run_folder.spark, rows, METRIC_SCHEMA)
    )


def _train_churn(
    modelling_table: DataFrame, folder: Folder, options: TrainingOptions
) -> dict:
    examples, settings = churn.build_churn_examples(
        modelling_table
    ), options.churn_settings.limited(options.trial_trees)
    report: dict = {"withheld_row_counts": ROW_COUNT_FEATURES}
    if options.search:
        search = search_churn_settings(
            examples, settings, trial_trees=options.trial_trees
        )
        search.write(folder / "churn_search")
        settings, report["search"] = search.best, search.summary()

    def train_main_model() -> dict:
        metrics = churn.train_churn_model(
            examples, folder / churn.CHURN_MODEL, settings, options.trial_trees
        )
        ranking = folder.write_table(
            "driver_importance",
            rank_churn_drivers(modelling_table, folder / churn.CHURN_MODEL),
        )
        top_features = ranking.orderBy("importance_rank").take(TOP_FEATURE_COUNT)
        return metrics | {"leading_drivers": [row.asDict() for row in top_features]}

    def run_leakage_ablation() -> dict:
        return {
            "leakage_ablation": churn.evaluate_variant(
                churn.build_churn_examples(modelling_table, with_row_counts=True),
                settings,
            )
        }

    validation_tasks = (
        [lambda: churn.cross_validated_auc(examples, settings), run_leakage_ablation]
        if options.validate
        else []
    )
    for partial_report in run_concurrently(
        folder.spark, train_main_model, *validation_tasks
    ):
        report |= partial_report
    return report


def _train_revenue(
    modelling_table: DataFrame, folder: Folder, options: TrainingOptions
) -> dict:
    examples = revenue.build_revenue_examples(modelling_table)
    settings = options.revenue_settings
    report = {}
    if options.search:
        search = search_revenue_settings(
            examples, settings, trial_trees=options.trial_trees
        )
        search.write(folder / "revenue_search")
        settings, report["search"] = search.best, search.summary()
    folder = folder / revenue.REVENUE_MODEL
    return report | revenue.train_revenue_model(
        examples, folder, settings, options.validate, options.trial_trees
    )


def _train_segments(
    modelling_table: DataFrame, folder: Folder, options: TrainingOptions
) -> dict:
    report, points = train_segment_model(modelling_table, folder / SEGMENT_MODEL)
    if options.cross_check:
        report["cross_checks"] = cross_check_segments(points, report["selected_k"])
    return report
