"""Deduplication and top-N per key. Both limit rows before the shuffle, so hot keys cost no more than others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spark applies a rank filter on the map side only up to this rank (spark.sql.optimizer.windowGroupLimitThreshold).
MAX_ROWS_PER_KEY = 1000


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in the `rank` column.

    `order_by` must break all ties within a key. The plan has a partial WindowGroupLimit below the exchange, so each
    task shuffles at most `n` rows per key.
    """
    if n >= MAX_ROWS_PER_KEY:
        raise ValueError(
            f"Only fewer than {MAX_ROWS_PER_KEY} rows per key can be picked before the shuffle"
        )
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank) <= n)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the entire first row according to `order_by`."""
    return top_n_per_key(df, key_cols, order_by, 1, rank="_rank").drop("_rank")
