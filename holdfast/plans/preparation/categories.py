"""Encoding of categorical account columns. These jobs do not need the activity tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from holdfast.functions.sql_text import array, text
from holdfast.operators.encoding import CategoryEncoder
from holdfast.operators.imputation import impute
from holdfast.plans.preparation.accounts import KEY, get_accounts, with_dimensions
from holdfast.plans.preparation.customer_table import IDENTIFIER_COLUMNS
from holdfast.sources.schemas import columns_of_type
from holdfast.sources.scratch import resolve_output_workspace, checkpoint_table
from holdfast.sources.tables import Source, create_local_table


def impute_categories(source: Source) -> tuple[DataFrame, CategoryEncoder]:
    """Impute nulls in the accounts' categorical columns and return the result with an encoder fitted on it."""
    accounts = with_dimensions(get_accounts(source), source).drop(*IDENTIFIER_COLUMNS)
    categorical_columns = columns_of_type(accounts.schema, StringType)
    imputed = impute(
        checkpoint_table(accounts.selectExpr(KEY, *categorical_columns)),
        categorical_columns,
    )
    return imputed, CategoryEncoder.fit(imputed, categorical_columns)


def categorical_encoding_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per encoded feature, with its name, source column and encoding."""
    _, encoder = impute_categories(Source(spark, source_dir))
    schema = "feature string, source_column string, encoding string, category string, cardinality bigint"
    return create_local_table(spark, encoder.plan(), schema)


def label_encode_columns(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode each account's binary and high-cardinality columns, and save the category lists."""
    imputed, encoder = impute_categories(Source(spark, source_dir))
    with resolve_output_workspace(spark, output_dir).publish("categories") as folder:
        encoder.save(folder)
    struct_exprs = [
        f"struct('{column}', {column}, code_{column})"
        for column in encoder.label_columns
    ]
    return _explode_encoded_cells(
        encoder.with_codes(imputed, "code_"), struct_exprs, "code: int"
    )


def one_hot_encode_columns(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the account columns with 3 to 12 categories, and write a table with one column per indicator."""
    imputed, encoder = impute_categories(Source(spark, source_dir))
    with resolve_output_workspace(spark, output_dir).publish("indicators") as folder:
        folder.write_table(
            "indicators", encoder.transform(imputed).drop(*encoder.label_columns)
        )

    def build_struct_expr(column: str) -> str:
        indicators = array(
            f"int({column} = {text(category)})"
            for category in encoder.listed[column][1:]
        )
        return f"struct('{column}', {column}, {indicators})"

    return _explode_encoded_cells(
        imputed,
        [build_struct_expr(column) for column in encoder.one_hot_columns],
        "indicators: array<int>",
    )


def _explode_encoded_cells(
    df: DataFrame, struct_exprs: list[str], encoded_field: str
) -> DataFrame:
    struct_type = f"struct<source_column: string, category: string, {encoded_field}>"
    array_expr = array(f"CAST({expr} AS {struct_type})" for expr in struct_exprs)
    return df.selectExpr(KEY, f"inline(CAST({array_expr} AS array<{struct_type}>))")
