"""Data quality counts for rows that preparation drops or cannot join: duplicates and null or unmatched foreign keys."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql_text import array, quoted
from holdfast.sources.schemas import (
    ACTIVITY_TABLES,
    CUSTOMERS,
    DIMENSION_TABLES,
    EXTRACT_TABLES,
    TABLES_WITH_ROW_ID,
    TABLE_KEYS,
)
from holdfast.sources.tables import Source

log = logging.getLogger(__name__)

# (child table, parent table) pairs. The foreign key column has the same name as the parent's key.
FOREIGN_KEYS = (
    *((table, CUSTOMERS) for table in ACTIVITY_TABLES),
    *((CUSTOMERS, dimension) for dimension in DIMENSION_TABLES),
)


def count_duplicate_keys(source: Source) -> dict[str, int]:
    """Count the rows that deduplication by key drops from the customer table and each dimension table."""
    table_names = (CUSTOMERS, *DIMENSION_TABLES)
    key_dfs = [
        source.table(name).selectExpr(
            f"'{name}' AS table_name", f"{TABLE_KEYS[name]} AS id"
        )
        for name in table_names
    ]
    counts_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name")
        .agg(F.expr("count(*) - count(DISTINCT id)"))
    )
    duplicate_counts = dict.fromkeys(table_names, 0) | dict(counts_df.collect())
    log.info("Later records of a key that are left out: %s", duplicate_counts)
    return duplicate_counts


def row_null_count_sql(df: DataFrame) -> str:
    """Return a SQL expression that counts the null values in a row."""
    return f"size(array_remove({array(f'{quoted(column)} IS NULL' for column in df.columns)}, false))"


def count_null_cells(df: DataFrame) -> int:
    null_count = df.selectExpr(f"coalesce(sum({row_null_count_sql(df)}), 0)").first()[0]
    log.info("Cells without a value: %d", null_count)
    return null_count


def audit_extract_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate rows, duplicate keys, and null and unmatched foreign keys, with one row per table and check."""
    source = Source(spark, source_dir)
    tables = {name: source.table(name) for name in EXTRACT_TABLES}
    checks = [_check_duplicates(name, df) for name, df in tables.items()]
    checks += [
        _check_foreign_key(child, tables[child], tables[parent], TABLE_KEYS[parent])
        for child, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, checks)


def _check_duplicates(table_name: str, df: DataFrame) -> DataFrame:
    key = TABLE_KEYS[table_name]
    dedupe_columns = (
        [key]
        if table_name in TABLES_WITH_ROW_ID
        else [column for column in df.columns if column != "source_row"]
    )
    count_exprs = {
        "identical_rows": "sum(count) - count(*)",
        "repeated_keys": f"sum(count) - count(DISTINCT {key})",
    }
    return _aggregate_checks(
        table_name, df.groupBy(*dedupe_columns).count(), count_exprs
    )


def _check_foreign_key(
    table_name: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    parent_keys = parent_df.selectExpr(key, "true AS known").distinct()
    count_exprs = {
        f"null_{key}": f"sum(count) FILTER (WHERE {key} IS NULL)",
        f"unmatched_{key}": f"sum(count) FILTER (WHERE {key} IS NOT NULL AND known IS NULL)",
    }
    return _aggregate_checks(
        table_name,
        child_df.groupBy(key).count().join(parent_keys, key, "left"),
        count_exprs,
    )


def _aggregate_checks(
    table_name: str, df: DataFrame, count_exprs: dict[str, str]
) -> DataFrame:
    map_entries = ", ".join(
        f"'{check}', coalesce({expr}, 0)" for check, expr in count_exprs.items()
    )
    totals = df.selectExpr(f"map({map_entries}) AS counts")
    return totals.selectExpr(
        f"'{table_name}' AS table_name", "explode(counts) AS (check_name, row_count)"
    )
