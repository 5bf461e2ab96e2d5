"""Accounts and their descriptive attributes.

The extract contains duplicate customer and dimension keys, sometimes with conflicting values. Throughout the library,
deduplication keeps the first record in source file order, and an *account* is a customer's first record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from holdfast.functions.sql_text import aliased_columns
from holdfast.operators.dedupe import first_per_key
from holdfast.operators.joins import check_grain, enrich, fits_broadcast
from holdfast.session import map_concurrently, run_concurrently
from holdfast.sources.schemas import CUSTOMERS, DIMENSION_TABLES, TABLE_KEYS
from holdfast.sources.scratch import checkpoint_table, materialise_as_parquet
from holdfast.sources.tables import Source, read_table

KEY = "customer_id"
CHURN = "churn"
REVENUE = "next_quarter_revenue_usd"

# Descriptive attributes from the customer record, followed by the industry, geography and product dimensions.
CONTEXT_COLUMNS = (
    "account_tier",
    "company_size",
    "contract_type",
    "tenure_months",
    "health_score",
    "acv_usd",
    "lifetime_revenue_usd",
    "support_tickets",
    "csat_score",
    "nps_score",
    "renewal_probability",
    "industry",
    "business_model",
    "country",
    "continent",
    "market_tier",
    "sku",
    "plan_type",
    "module",
    "support_level",
)


def deduplicate_by_key(
    source: Source, table_name: str, extra_fields: Sequence[StructField] = ()
) -> DataFrame:
    """Return the first record per key from the customer table or a dimension table."""
    return first_per_key(
        source.table(table_name, extra_fields), [TABLE_KEYS[table_name]], ["source_row"]
    )


def get_accounts(source: Source) -> DataFrame:
    """Return the first record for each customer, with all columns."""
    return deduplicate_by_key(source, CUSTOMERS)


def read_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return get_accounts(Source(spark, source_dir))


def with_dimensions(accounts: DataFrame, source: Source) -> DataFrame:
    """Join the geography, industry and product dimensions. Attributes are null for null or unmatched join keys."""
    broadcast_flags = map_concurrently(
        source.spark, lambda name: fits_broadcast(source.table(name)), DIMENSION_TABLES
    )
    for dimension, can_broadcast in zip(DIMENSION_TABLES, broadcast_flags, strict=True):
        dimension_df = deduplicate_by_key(source, dimension).drop("source_row")
        join_key = TABLE_KEYS[dimension]
        if can_broadcast:
            accounts = enrich(accounts, F.broadcast(dimension_df), join_key)
        else:
            accounts = enrich(
                checkpoint_table(accounts), dimension_df, join_key, row_id=KEY
            )
    return accounts


def materialise_account_table(df: DataFrame, source: Source, step: str) -> DataFrame:
    """Materialise a DataFrame as Parquet and fail unless its row count matches the extract's distinct customer count."""
    customer_ids = source.table(CUSTOMERS).select(KEY).distinct()
    df, expected_count = run_concurrently(
        source.spark, lambda: materialise_as_parquet(df), customer_ids.count
    )
    check_grain(expected_count, df.count(), step)
    return df


def dedupe_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's first record, with counts of dropped duplicates and of those that conflict with it."""
    customers = read_table(spark, source_dir, CUSTOMERS)
    value_columns = [
        column for column in customers.columns if column not in (KEY, "source_row")
    ]
    distinct_records = customers.groupBy(KEY, *value_columns).agg(
        *aliased_columns({"source_row": "min(source_row)", "copies": "count(*)"})
    )
    deduplicated = distinct_records.groupBy(KEY).agg(
        F.min_by(F.struct("source_row", *value_columns, "copies"), "source_row").alias(
            "first"
        ),
        F.sum("copies").alias("records"),
    )
    return deduplicated.selectExpr(
        KEY,
        "first.*",
        "records - 1 AS dropped_rows",
        "records - first.copies AS conflicting_rows",
    ).drop("copies")


def business_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's descriptive attributes with their original source values."""
    source = Source(spark, source_dir)
    context = with_dimensions(get_accounts(source), source).select(
        KEY, *CONTEXT_COLUMNS
    )
    return materialise_account_table(context, source, "Joining the dimensions")
