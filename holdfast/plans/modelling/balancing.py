"""Churn class balancing: minority nearest neighbours, SMOTE oversampling, and training sets for external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import GrainError
from holdfast.functions.sql_text import double_array, quoted
from holdfast.operators.learning.boosting import feature_array
from holdfast.operators.learning.oversampling import (
    ClassSizes,
    oversample_minority,
    minority_neighbours,
    generate_smote_samples,
)
from holdfast.plans.modelling.splits import IS_TEST, IS_TRAIN, with_split
from holdfast.plans.preparation.accounts import CHURN, KEY
from holdfast.plans.preparation.features import build_feature_table
from holdfast.plans.preparation.modelling_table import (
    get_prepared_workspace,
    read_modelling_table,
)
from holdfast.session import run_concurrently
from holdfast.sources.schemas import ACCOUNT_MEASURES
from holdfast.sources.scratch import resolve_output_workspace, checkpoint_table
from holdfast.sources.tables import Source
from holdfast.sources.workspace import Workspace

TRAINING_SETS = "training_sets"
# Probing only an account's nearest few tiles (about 1,000 accounts each) finds almost all true nearest neighbours.
APPROXIMATE_PROBES = 8


def build_account_examples(source: Source) -> tuple[DataFrame, ClassSizes]:
    """Return labelled examples and class sizes. The features are the 16 account measures, imputed but not scaled."""
    features_df = build_feature_table(source, list(ACCOUNT_MEASURES), [CHURN])
    examples = features_df.selectExpr(
        f"{KEY} AS id",
        f"{CHURN} AS label",
        f"{feature_array(ACCOUNT_MEASURES)} AS features",
    )
    return examples, ClassSizes.of(examples)


def minority_nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each minority-class account's five nearest neighbours within that class."""
    return minority_neighbours(
        *build_account_examples(Source(spark, source_dir))
    ).withColumnRenamed("id", KEY)


def approx_minority_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each minority-class account's five approximate nearest neighbours within that class."""
    examples, class_sizes = build_account_examples(Source(spark, source_dir))
    return minority_neighbours(
        examples, class_sizes, APPROXIMATE_PROBES
    ).withColumnRenamed("id", KEY)


def smote_oversample(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write real and synthetic accounts as one balanced table. Return the synthetic rows with their lineage."""
    examples, class_sizes = build_account_examples(Source(spark, source_dir))
    balanced = generate_smote_samples(examples, class_sizes).unionByName(
        examples, allowMissingColumns=True
    )
    balanced = balanced.withColumnsRenamed({"id": KEY, "label": CHURN})
    with resolve_output_workspace(spark, output_dir).publish(
        "balanced_accounts"
    ) as folder:
        output_df = folder.write_table("balanced_accounts", balanced)
    return output_df.filter("synthetic_no IS NOT NULL").drop(KEY)


def write_training_sets(workspace: Workspace) -> DataFrame:
    """Split the modelling table, oversample the training split and write both sets. Return row counts by class."""
    modelling_df = read_modelling_table(workspace)
    columns = [column for column in modelling_df.columns if column not in (KEY, CHURN)]
    split_df = checkpoint_table(with_split(modelling_df, by_class=True))
    train_df, holdout_df = split_df.filter(IS_TRAIN), split_df.filter(
        IS_TEST
    ).selectExpr(*modelling_df.columns)
    if not train_df.join(holdout_df, KEY, "left_semi").isEmpty():
        raise GrainError("Some accounts are in both the training set and the hold-out")

    examples = train_df.selectExpr(
        f"{KEY} AS id", f"{CHURN} AS label", f"{double_array(columns)} AS features"
    )
    class_sizes = ClassSizes.of(examples)
    feature_exprs = [
        f"features[{index}] AS {quoted(column)}" for index, column in enumerate(columns)
    ]
    balanced = oversample_minority(examples, class_sizes).selectExpr(
        *feature_exprs, f"label AS {CHURN}"
    )
    with workspace.publish(TRAINING_SETS) as folder:
        balanced, holdout_df = run_concurrently(
            workspace.spark,
            lambda: folder.write_table("train_balanced", balanced),
            lambda: folder.write_table("test_holdout", holdout_df),
        )
    real_count_sql = (
        f"IF({CHURN} = 1, {class_sizes.positives}, {class_sizes.negatives})"
    )
    return _count_rows_by_class("train_balanced", balanced, real_count_sql).union(
        _count_rows_by_class("test_holdout", holdout_df, "row_count")
    )


def build_training_sets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the class-balanced training set and the hold-out set, which is not resampled."""
    return write_training_sets(get_prepared_workspace(spark, source_dir, output_dir))


def _count_rows_by_class(
    dataset_name: str, df: DataFrame, real_count_sql: str
) -> DataFrame:
    counts = df.groupBy(CHURN).agg(F.count("*").alias("row_count"))
    return counts.selectExpr(
        f"'{dataset_name}' AS dataset",
        "*",
        f"row_count - {real_count_sql} AS synthetic_rows",
        f"{len(df.columns)} AS column_count",
    )
