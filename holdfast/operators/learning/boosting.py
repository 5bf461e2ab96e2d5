"""Spark ML gradient-boosted trees with named features and training that is reproducible on any cluster."""

import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from itertools import product
from math import ceil, sqrt
from threading import Condition
from typing import Any

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import NotEnoughDataError
from holdfast.functions.sql_text import array, quoted
from holdfast.operators.reshape import require_columns
from holdfast.operators.sampling import SEED
from holdfast.session import map_concurrently
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import checkpoint_table

# Rows are subsampled per partition, so partitioning must depend only on the data. Each holds 16 to 256 MB of values.
MIN_VALUES_PER_TASK = 1 << 21
MAX_VALUES_PER_TASK = 1 << 25
# Maintaining a row's running prediction costs about as much as this many feature values.
ROW_COST_IN_VALUES = 48
# Larger fits round their task count up to a multiple of this, which divides evenly across common core counts.
TASKS_PER_WAVE = 12
# Each running fit caches its own binned copy of the data. Fits run concurrently as long as the copies fit in 8 GB.
MAX_CACHED_VALUES = 1 << 31
MAX_CONCURRENT_FITS = 16
# Every training job serialises the trees built since the running predictions were last checkpointed.
MIN_TREES_PER_CHECKPOINT = 5
MAX_TREES_PER_CHECKPOINT = 30
# A checkpoint writes every row, so the interval grows by one tree for this many rows per task.
ROWS_PER_UNCHECKPOINTED_TREE = 8000


class _CacheBudget:
    """Blocks a fit until there is cache capacity for its data. A fit that exceeds the whole budget runs alone."""

    def __init__(self):
        self.free = MAX_CACHED_VALUES
        self.changed = Condition()

    @contextmanager
    def reserved(self, num_values: int) -> Iterator[None]:
        required = min(
            max(num_values, MAX_CACHED_VALUES // MAX_CONCURRENT_FITS), MAX_CACHED_VALUES
        )
        with self.changed:
            self.changed.wait_for(lambda: self.free >= required)
            self.free -= required
        try:
            yield
        finally:
            with self.changed:
                self.free += required
                self.changed.notify_all()


_cache_budget = _CacheBudget()


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for a boosted ensemble in which every row has a sample weight of 1."""

    max_trees: int
    max_depth: int
    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_weight: float = 1.0
    bins: int = 32

    def limited(self, trees: int | None) -> "BoostSettings":
        """Return a copy with `max_trees` capped at `trees`, for trial runs."""
        return replace(self, max_trees=min(self.max_trees, trees or self.max_trees))

    def parameters(self) -> dict:
        """Return the settings as Spark ML estimator parameters."""
        return {
            "maxIter": self.max_trees,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "minInstancesPerNode": ceil(self.min_leaf_weight),
            "maxBins": self.bins,
        }


def sample_hyperparameters(
    base: BoostSettings,
    param_grid: Mapping[str, Sequence],
    num_samples: int,
    seed: int = SEED,
) -> list[BoostSettings]:
    """Sample `num_samples` distinct combinations from a hyperparameter grid."""
    combinations = random.Random(seed).sample(
        list(product(*param_grid.values())), num_samples
    )
    return [
        replace(base, **dict(zip(param_grid, values, strict=True)))
        for values in combinations
    ]


def feature_array(features: Sequence[str]) -> str:
    """Build the SQL for a model's feature array. Nulls become 0; after imputation, only all-null columns have any."""
    return array(f"coalesce(double({quoted(feature)}), 0D)" for feature in features)


def num_fit_partitions(num_rows: int, num_features: int) -> int:
    """Return the number of partitions for the training data.

    Each level of each tree runs as a job, in which every task has a fixed overhead comparable to processing
    `MIN_VALUES_PER_TASK` values. The task count therefore grows with the square root of the work, until memory limits
    require more tasks.
    """
    num_values = num_rows * num_features
    total_cost = num_rows * (num_features + ROW_COST_IN_VALUES)
    target_tasks = min(
        num_values / MIN_VALUES_PER_TASK, sqrt(total_cost / MIN_VALUES_PER_TASK)
    )
    num_tasks = ceil(max(target_tasks, num_values / MAX_VALUES_PER_TASK))
    return (
        num_tasks
        if num_tasks <= TASKS_PER_WAVE
        else TASKS_PER_WAVE * ceil(num_tasks / TASKS_PER_WAVE)
    )


def trees_per_checkpoint(num_rows: int, num_features: int) -> int:
    """Return the checkpoint interval, in trees, for the running predictions. It does not affect the fitted model."""
    interval = (
        num_rows
        // num_fit_partitions(num_rows, num_features)
        // ROWS_PER_UNCHECKPOINTED_TREE
    )
    return min(max(interval, MIN_TREES_PER_CHECKPOINT), MAX_TREES_PER_CHECKPOINT)


@dataclass(frozen=True)
class TrainingRows:
    """Training data checkpointed in a deterministic, content-based order, so the same rows produce the same trees."""

    table: DataFrame
    count: int
    features: list[str]

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        num_rows: int,
        features: Sequence[str],
        validation_df: DataFrame | None = None,
    ) -> "TrainingRows":
        """Build training data from `num_rows` rows of `id`, `label` and a `features` array.

        Only a few rows may share an id. Without `validation_df`, a fit builds all its trees. With it, training stops
        early, before the first tree that increases the validation loss, but builds at least 1 / learning rate trees
        (capped at `max_trees`). Validation rows are never used to fit a tree.
        """
        if not num_rows:
            raise NotEnoughDataError("There are no rows to train on")
        columns = ("id", "double(label) AS label", "features")
        df = train_df.selectExpr(*columns, "false AS watched")
        if has_validation := validation_df is not None and not validation_df.isEmpty():
            df = df.union(validation_df.selectExpr(*columns, "true"))
        num_partitions = num_fit_partitions(num_rows, len(features))
        sorted_df = df.repartition(num_partitions, "id").sortWithinPartitions(
            "id", "label", "features"
        )
        vectors_df = sorted_df.select(
            "label",
            array_to_vector("features").alias("features"),
            *["watched"] * has_validation,
        )
        return cls(checkpoint_table(vectors_df), num_rows, list(features))

    def fit(
        self,
        estimator_cls: type[GBTClassifier | GBTRegressor],
        settings: BoostSettings,
        seed: int = SEED,
    ) -> "Ensemble":
        """Fit a classifier or regressor. This method is thread-safe."""
        interval = trees_per_checkpoint(self.count, len(self.features))
        estimator = estimator_cls(
            seed=seed, checkpointInterval=interval, **settings.parameters()
        )
        with _cache_budget.reserved(self.count * len(self.features)):
            if "watched" not in self.table.columns:
                return Ensemble(estimator.fit(self.table), self.features, settings)
            model = (
                estimator.copy()
                .setParams(validationIndicatorCol="watched", validationTol=0.0)
                .fit(self.table)
            )
            # Spark ML's early stopping has no patience, so one noisy tree can end a fit before the step sizes sum to 1.
            min_trees = min(settings.max_trees, ceil(1 / settings.learning_rate))
            if model.getNumTrees < min_trees:
                model = estimator.setMaxIter(min_trees).fit(
                    self.table.filter("NOT watched")
                )
            return Ensemble(model, self.features, settings)

    def rate_each(
        self,
        estimator_cls: type[GBTClassifier | GBTRegressor],
        candidates: Sequence[BoostSettings],
        score_fn: Callable[["Ensemble"], Any],
    ) -> list:
        """Fit the candidates concurrently and return the result of `score_fn` for each, in input order.

        Candidates that differ only in `max_trees` build the same sequence of trees, so a model that stopped within a
        lower limit is reused for that limit.
        """
        tree_limits: dict[BoostSettings, set[int]] = {}
        for settings in candidates:
            tree_limits.setdefault(settings.limited(1), set()).add(settings.max_trees)
        scores = {}

        def score_tree_limits(base_settings: BoostSettings) -> None:
            model = score = None
            for limit in sorted(tree_limits[base_settings], reverse=True):
                settings = replace(base_settings, max_trees=limit)
                if model is None or model.trees.getNumTrees > limit:
                    model = self.fit(estimator_cls, settings)
                    score = score_fn(model)
                scores[settings] = score

        map_concurrently(self.table.sparkSession, score_tree_limits, tree_limits)
        return [scores[settings] for settings in candidates]


@dataclass(frozen=True)
class Ensemble:
    """A fitted gradient-boosted tree model and its ordered feature names."""

    trees: GBTClassificationModel | GBTRegressionModel
    features: list[str]
    settings: BoostSettings

    @property
    def is_classifier(self) -> bool:
        return isinstance(self.trees, GBTClassificationModel)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the class 1 probability or the regression prediction as `output_col`, selecting features by name."""
        require_columns(df, self.features, f"predicting {output_col}")
        return self.predict_array(df, feature_array(self.features), output_col)

    def predict_array(
        self, df: DataFrame, features_expr: str, output_col: str
    ) -> DataFrame:
        """Like `predict`, but read the features from an array expression that holds them in order."""
        scored_df = self.trees.transform(
            df.withColumn("features", array_to_vector(F.expr(features_expr)))
        )
        prediction = (
            vector_to_array("probability")[1]
            if self.is_classifier
            else F.col("prediction")
        )
        return scored_df.withColumn(output_col, prediction).drop(
            "features", "rawPrediction", "probability", "prediction"
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share of the squared error reduction across all splits."""
        return dict(
            zip(
                self.features,
                self.trees.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def save(self, folder: Folder) -> None:
        """Save the model in Spark ML's native format, along with its feature names and settings."""
        self.trees.save((folder / "trees").path)
        metadata = {
            "classifier": self.is_classifier,
            "features": self.features,
            "settings": asdict(self.settings),
        }
        folder.write_document(
            "model", metadata | {"tree_weights": self.trees.treeWeights}
        )

    @classmethod
    def load(cls, folder: Folder) -> "Ensemble":
        saved = folder.read_document("model")
        model_cls = (
            GBTClassificationModel if saved["classifier"] else GBTRegressionModel
        )
        return cls(
            model_cls.load((folder / "trees").path),
            saved["features"],
            BoostSettings(**saved["settings"]),
        )
