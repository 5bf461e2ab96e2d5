"""Helpers for reading corpus tables and handling duplicate or null ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql_text import quoted
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.tables import Source

# Spark would read a table of this size into too few partitions to use all cores, even on a small machine.
SMALL_TABLE_BYTES = 24 << 20


def read_corpus(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source Parquet table. Small tables are repartitioned because text processing is expensive per row."""
    location = Source(spark, source_dir).location(table_name)
    df = spark.read.parquet(location.path)
    if location.size_in_bytes() > SMALL_TABLE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on `key`, for operators that need unique ids to compare rows.

    Rows with a null id are dropped because results cannot reference them. Among duplicates, the greatest row is kept,
    comparing columns in order. The check for duplicates shuffles only the ids.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*map(quoted, df.columns))).alias("row"))
        .select("row.*")
    )


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and valid UTF-8 `text`, deduplicated with `deduplicate_by_id`. Null text becomes empty."""
    texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id")
    return texts.selectExpr(
        "bigint(doc_id) AS doc_id", f"{valid_text_sql('text')} AS text"
    )


def valid_text_sql(column: str) -> str:
    """Build SQL that converts null text to an empty string and replaces invalid UTF-8 bytes."""
    return f"make_valid_utf8(coalesce(string({column}), ''))"


def exclude_ids(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Anti-join `df` with `excluded_df` on `key`, preserving column order."""
    return df.join(
        broadcast_if_small(excluded_df.select(key)), key, "left_anti"
    ).select(*map(quoted, df.columns))
