"""Random hyperparameter search for the churn and revenue models, cross-validated on the training split only.

During the search, `max_trees` is an upper bound: each fit stops early once a tree increases the validation loss. The
final models use the best hyperparameters without early stopping and are evaluated on a holdout set no search has seen.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.learning.boosting import BoostSettings, sample_hyperparameters
from holdfast.operators.learning.metrics import mean_and_stddev
from holdfast.plans.modelling.churn import (
    CHURN_SETTINGS,
    build_churn_examples,
    validate_churn,
)
from holdfast.plans.modelling.revenue import (
    TUNED_SETTINGS,
    build_revenue_examples,
    validate_revenue,
)
from holdfast.plans.modelling.splits import SEARCH_FOLDS, Examples
from holdfast.plans.preparation.modelling_table import (
    get_prepared_workspace,
    read_modelling_table,
)
from holdfast.sources.folders import Folder
from holdfast.sources.tables import create_local_table

NUM_CANDIDATES = 20

# Search space for each hyperparameter.
CHURN_GRID = {
    "max_trees": (200, 300, 400, 600, 800),
    "max_depth": (3, 4, 5, 6, 8),
    "learning_rate": (0.02, 0.03, 0.05, 0.08, 0.12),
    "row_share": (0.7, 0.8, 0.9, 1.0),
    "feature_share": (0.6, 0.7, 0.8, 1.0),
    "min_leaf_weight": (1.0, 3.0, 5.0, 10.0),
}
REVENUE_GRID = {
    "max_trees": (300, 400, 600, 800),
    "max_depth": (3, 4, 5, 6, 8),
    "learning_rate": (0.02, 0.03, 0.05, 0.08, 0.12),
    "row_share": (0.7, 0.8, 0.9, 1.0),
    "feature_share": (0.6, 0.7, 0.8, 1.0),
}


@dataclass(frozen=True)
class Search:
    """Search results: the tuned hyperparameter names, the candidates, and their score and tree count per fold."""

    searched: list[str]
    candidates: list[BoostSettings]
    results: list[list[tuple[float | None, int]]]

    @property
    def fold_scores(self) -> list[list[float | None]]:
        return [[score for score, _ in folds] for folds in self.results]

    @property
    def mean_scores(self) -> list[float | None]:
        return [mean_and_stddev(scores)[0] for scores in self.fold_scores]

    @property
    def best_index(self) -> int:
        """Index of the candidate with the highest mean score. Ties go to the first candidate."""
        means = [float("-inf") if mean is None else mean for mean in self.mean_scores]
        return means.index(max(means))

    @property
    def best(self) -> BoostSettings:
        return self.candidates[self.best_index]

    def summary(self) -> dict:
        return {
            "best_settings": asdict(self.best),
            "best_score": self.mean_scores[self.best_index],
            "trees_grown": [
                [num_trees for _, num_trees in folds] for folds in self.results
            ],
        }

    def write(self, folder: Folder) -> DataFrame:
        """Write the best settings and the candidates table. `l2_penalty` is null because Spark ML trees have none."""
        folder.write_document("best_settings", self.summary())
        candidate_results = enumerate(
            zip(self.candidates, self.fold_scores, self.mean_scores, strict=True)
        )
        rows = [
            (
                index + 1,
                *(getattr(settings, name) for name in self.searched),
                None,
                *scores,
                index == self.best_index,
            )
            for index, (settings, *scores) in candidate_results
        ]
        schema_fields = [
            "candidate_no int",
            *(
                f"{name} {'int' if isinstance(getattr(self.best, name), int) else 'double'}"
                for name in self.searched
            ),
            "l2_penalty double, fold_scores array<double>, mean_score double, selected boolean",
        ]
        return folder.write_table(
            "candidates",
            create_local_table(folder.spark, rows, ", ".join(schema_fields)),
        )


def read_best_settings(folder: Folder) -> BoostSettings:
    """Load the best hyperparameters from a saved search as `BoostSettings` for training."""
    return BoostSettings(**folder.read_document("best_settings")["best_settings"])


def search_churn_settings(
    examples: Examples,
    base_settings: BoostSettings,
    count: int = NUM_CANDIDATES,
    trial_trees: int | None = None,
) -> Search:
    """Score `count` random variations of `base_settings` by cross-validated ROC-AUC."""
    candidates = [
        settings.limited(trial_trees)
        for settings in sample_hyperparameters(base_settings, CHURN_GRID, count)
    ]
    results = validate_churn(examples, candidates, SEARCH_FOLDS, stop_early=True)
    return Search(
        list(CHURN_GRID),
        candidates,
        [[(fold.roc_auc, fold.trees) for fold in folds] for folds in results],
    )


def search_revenue_settings(
    examples: Examples,
    base_settings: BoostSettings,
    count: int = NUM_CANDIDATES,
    trial_trees: int | None = None,
) -> Search:
    """Score `count` random variations of `base_settings` by cross-validated R-squared."""
    candidates = [
        settings.limited(trial_trees)
        for settings in sample_hyperparameters(base_settings, REVENUE_GRID, count)
    ]
    return Search(
        list(REVENUE_GRID),
        candidates,
        validate_revenue(examples, candidates, SEARCH_FOLDS, stop_early=True),
    )


def churn_parameter_search(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    count: int = NUM_CANDIDATES,
) -> DataFrame:
    """Run a random search for the churn model, scored by ROC-AUC over three independently balanced folds."""
    workspace = get_prepared_workspace(spark, source_dir, output_dir)
    examples = build_churn_examples(read_modelling_table(workspace))
    with workspace.publish("churn_search") as folder:
        return search_churn_settings(examples, CHURN_SETTINGS, count).write(folder)


def revenue_parameter_search(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    count: int = NUM_CANDIDATES,
) -> DataFrame:
    """Run a random search for the revenue model, scored by R-squared over three folds."""
    workspace = get_prepared_workspace(spark, source_dir, output_dir)
    examples = build_revenue_examples(read_modelling_table(workspace))
    with workspace.publish("revenue_search") as folder:
        return search_revenue_settings(examples, TUNED_SETTINGS, count).write(folder)
