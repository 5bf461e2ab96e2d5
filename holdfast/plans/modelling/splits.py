"""Train/test splits, folds and samples of accounts. Splits are deterministic across jobs for the same accounts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.learning.boosting import Ensemble, feature_array
from holdfast.operators.sampling import SEED, numbered_sample, with_shuffled_positions
from holdfast.plans.preparation.accounts import CHURN, KEY, read_accounts
from holdfast.sources.scratch import checkpoint_table

HOLDOUT_FRACTION = 0.2
SEARCH_FOLDS = 3
VALIDATION_FOLDS = 5
SAMPLE_SIZE = 500

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def with_split(df: DataFrame, by_class: bool, seed: int = SEED) -> DataFrame:
    """Add a train/test `split` column and the random `position` it is derived from.

    With `by_class`, the holdout is stratified: 20% of each churn class, rounded to the nearest account. Otherwise it
    is 20% of all rows, rounded up.
    """
    holdout_size = (
        f"{'round' if by_class else 'ceil'}(stratum_size * {HOLDOUT_FRACTION})"
    )
    shuffled = with_shuffled_positions(df, KEY, CHURN if by_class else None, seed)
    return shuffled.selectExpr(
        "*", f"IF(position < {holdout_size}, 'test', 'train') AS split"
    ).drop("stratum_size")


def fold_id_sql(num_folds: int) -> str:
    """Return SQL for a row's fold ID. Positions are consecutive, even within a split, so fold sizes differ by at most one."""
    return f"int(position % {num_folds})"


@dataclass(frozen=True)
class Examples:
    """Checkpointed dataset for one learning task, with columns `id`, `label`, `features`, `split` and `position`."""

    table: DataFrame
    features: list[str]

    @classmethod
    def of(
        cls, modelling_table: DataFrame, label: str, features: Sequence[str]
    ) -> "Examples":
        """Build examples from accounts with a non-null label. The split is stratified only for the churn label."""
        features_df = modelling_table.selectExpr(
            KEY, label, f"{feature_array(features)} AS features"
        )
        split_df = with_split(
            features_df.filter(f"{label} IS NOT NULL"), by_class=label == CHURN
        )
        return cls(
            checkpoint_table(split_df.withColumnsRenamed({KEY: "id", label: "label"})),
            list(features),
        )

    @property
    def training(self) -> DataFrame:
        return self.table.filter(IS_TRAIN)

    @property
    def holdout(self) -> DataFrame:
        return self.table.filter(IS_TEST)

    def fold(self, fold_id: int, num_folds: int) -> tuple[DataFrame, DataFrame]:
        """Return the (training, validation) rows for a fold. Both exclude the holdout set."""
        return self.training.filter(
            f"{fold_id_sql(num_folds)} != {fold_id}"
        ), self.training.filter(f"{fold_id_sql(num_folds)} = {fold_id}")


def score_examples(model: Ensemble, examples: DataFrame) -> DataFrame:
    """Score the examples, replacing `features` with the model's `score`."""
    return model.predict_array(examples, "features", "score")


def stratified_holdout_split(
    spark: SparkSession, source_dir: str, seed: int = SEED
) -> DataFrame:
    """Randomly split the accounts 80/20, with exact stratification by churn class."""
    accounts = read_accounts(spark, source_dir).select(KEY, CHURN)
    return with_split(accounts, by_class=True, seed=seed).select(KEY, CHURN, "split")


def stratified_folds(
    spark: SparkSession, source_dir: str, seed: int = SEED
) -> DataFrame:
    """Randomly assign accounts to folds for 3-fold and 5-fold cross-validation, stratified by churn class."""
    shuffled = with_shuffled_positions(
        read_accounts(spark, source_dir).select(KEY, CHURN), KEY, CHURN, seed
    )
    return shuffled.selectExpr(
        KEY,
        CHURN,
        *(f"{fold_id_sql(n)} AS fold_of_{n}" for n in (SEARCH_FOLDS, VALIDATION_FOLDS)),
    )


def seeded_account_sample(
    spark: SparkSession, source_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of accounts for model explanations and plots."""
    accounts = read_accounts(spark, source_dir).select(
        KEY, CHURN, "health_score", "acv_usd"
    )
    return numbered_sample(accounts, KEY, size, "sample_no", seed)
