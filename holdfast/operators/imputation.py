"""Missing value imputation using each column's median or mode."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from holdfast.functions.sql_text import number, quoted, text
from holdfast.operators.quantiles import medians
from holdfast.operators.reshape import melt_string_columns
from holdfast.session import run_concurrently
from holdfast.sources.schemas import columns_of_type

MISSING_CATEGORY = "Unknown"

FillValues = Mapping[str, float | str | None]


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, breaking ties by the smallest value."""
    if not columns:
        return {}
    counts_df = (
        melt_string_columns(df, [], columns)
        .filter("category IS NOT NULL")
        .groupBy("source_column", "category")
        .count()
    )
    modes_df = counts_df.groupBy("source_column").agg(
        F.expr("min(struct(-count, category)).category")
    )
    return dict.fromkeys(columns, MISSING_CATEGORY) | dict(modes_df.collect())


def fit_fill_values(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute exact medians for numeric columns and modes for string columns. `df` should be checkpointed."""
    string_cols = set(columns_of_type(df.schema, StringType))
    median_values, mode_values = run_concurrently(
        df.sparkSession,
        lambda: medians(
            df, [column for column in columns if column not in string_cols]
        ),
        lambda: compute_modes(
            df, [column for column in columns if column in string_cols]
        ),
    )
    return {
        column: mode_values[column] if column in string_cols else median_values[column]
        for column in columns
    }


def fill_nulls(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls in the columns listed in `fill_values`. Filled numeric columns are cast to double."""

    def build_fill_expr(column: str) -> str:
        quoted_col = quoted(column)
        if column not in fill_values:
            return quoted_col
        if isinstance(fill_values[column], str):
            return (
                f"coalesce({quoted_col}, {text(fill_values[column])}) AS {quoted_col}"
            )
        return f"coalesce(double({quoted_col}), {number(fill_values[column])}) AS {quoted_col}"

    return df.selectExpr(*map(build_fill_expr, df.columns))


def impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in `columns` using fill values fitted on the same DataFrame."""
    return fill_nulls(df, fit_fill_values(df, columns))
