"""Build the wide table of accounts, activity aggregates and dimension attributes, with or without imputation."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.imputation import fit_fill_values, impute
from holdfast.operators.reshape import melt_cells
from holdfast.plans.preparation import activity
from holdfast.plans.preparation.accounts import (
    CHURN,
    KEY,
    get_accounts,
    materialise_account_table,
    with_dimensions,
)
from holdfast.plans.preparation.audit import count_null_cells, count_duplicate_keys
from holdfast.session import map_concurrently, run_concurrently
from holdfast.sources.schemas import EVENTS, TRANSACTIONS, USAGE
from holdfast.sources.scratch import resolve_output_workspace, checkpoint_table
from holdfast.sources.tables import Source, create_local_table

# Names, locations and raw dates identify an account, so they are not used as features.
IDENTIFIER_COLUMNS = (
    "csm_name",
    "contract_start_date",
    "contract_end_date",
    "city",
    "iso2",
)

AGGREGATORS = {
    TRANSACTIONS: activity.summarise_revenue,
    USAGE: activity.summarise_usage_and_trend,
    EVENTS: activity.summarise_engagement,
}


def get_imputable_columns(df: DataFrame) -> list[str]:
    """Return all columns except identifiers and the churn label, which is never imputed."""
    return [
        column
        for column in df.columns
        if column not in ("source_row", KEY, CHURN, *IDENTIFIER_COLUMNS)
    ]


def build_wide_table(source: Source) -> DataFrame:
    """Build and materialise the wide table, with one row per account.

    Aggregates, including counts, are null for accounts with no rows in the corresponding fact table.
    """
    joined_df = _join_aggregates(source, AGGREGATORS).drop("source_row")
    return materialise_account_table(
        with_dimensions(joined_df, source), source, "Joining summaries and dimensions"
    )


def select_account_columns(source: Source, columns: Sequence[str]) -> DataFrame:
    """Checkpoint the key and requested wide table columns, reading only the tables and measures they need.

    Supports account record columns, usage means, and the quarterly and engagement aggregates.
    """
    aggregators = {}
    if measures := [
        column for column in columns if column in activity.USAGE_AGGREGATES
    ]:
        aggregators[USAGE] = partial(activity.summarise_usage, measures=measures)
    if measures := [
        column for column in columns if column in activity.ENGAGEMENT_AGGREGATES
    ]:
        aggregators[EVENTS] = partial(activity.summarise_engagement, measures=measures)
    if any(column in activity.QUARTERLY_AGGREGATES for column in columns):
        aggregators[TRANSACTIONS] = activity.summarise_quarters
    return checkpoint_table(
        _join_aggregates(source, aggregators).selectExpr(
            *dict.fromkeys([KEY, *columns])
        )
    )


def join_customer_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the unimputed wide table and the count of dropped duplicate keys. Return one row per cell."""
    source = Source(spark, source_dir)
    wide_df, duplicate_counts = run_concurrently(
        spark, lambda: build_wide_table(source), lambda: count_duplicate_keys(source)
    )
    with resolve_output_workspace(spark, output_dir).publish(
        "customer_table"
    ) as folder:
        folder.write_document("report", {"dropped_duplicate_keys": duplicate_counts})
        return melt_cells(folder.write_table("customer_table", wide_df), KEY)


def clean_customer_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide table with identifiers dropped and missing values imputed. Return one row per cell."""
    wide_df = build_wide_table(Source(spark, source_dir)).drop(*IDENTIFIER_COLUMNS)
    with resolve_output_workspace(spark, output_dir).publish(
        "clean_customer_table"
    ) as folder:
        cleaned_df = folder.write_table(
            "clean_customer_table", impute(wide_df, get_imputable_columns(wide_df))
        )
        folder.write_document(
            "report", {"missing_cells_after_filling": count_null_cells(cleaned_df)}
        )
    return melt_cells(cleaned_df, KEY)


def imputation_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fill value and null count for each imputable column of the account record."""
    accounts_df = get_accounts(Source(spark, source_dir))
    columns = get_imputable_columns(accounts_df)
    accounts_df = checkpoint_table(accounts_df.selectExpr(*columns))
    null_counts_df = accounts_df.selectExpr(
        *(f"count_if({column} IS NULL) AS {column}" for column in columns)
    )
    fill_values, null_counts = run_concurrently(
        spark, lambda: fit_fill_values(accounts_df, columns), null_counts_df.first
    )
    rows = [
        (
            (column, null_counts[column], None, value)
            if isinstance(value, str)
            else (column, null_counts[column], value, None)
        )
        for column, value in fill_values.items()
    ]
    return create_local_table(
        spark,
        rows,
        "column_name string, missing_cells bigint, fill_number double, fill_text string",
    )


def _join_aggregates(
    source: Source, aggregators: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Aggregate each named fact table to one row per customer, then left join the results to the accounts."""

    def aggregate_table(table_name: str) -> DataFrame:
        return activity.aggregate_per_customer(
            source.table(table_name), aggregators[table_name]
        )

    accounts_df = get_accounts(source)
    for aggregates_df in map_concurrently(source.spark, aggregate_table, aggregators):
        accounts_df = accounts_df.join(aggregates_df, KEY, "left")
    return accounts_df
