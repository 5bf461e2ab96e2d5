"""Enrichment joins that preserve a table's grain, and the size check for broadcast joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import GrainError
from holdfast.functions.sql_text import quoted
from holdfast.operators.partitioning import salted_join
from holdfast.sources.scratch import checkpoint_small_table

MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint the smaller side of a join, and broadcast it if its rows, cast to strings, fit in `max_bytes`.

    Spark would also detect a small table, but only after it has started shuffling the other side. A larger table uses
    a shuffle join, and because it is checkpointed, adaptive query execution can split skewed partitions.
    """
    df = checkpoint_small_table(df)
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the rows of a materialised DataFrame, cast to strings, fit in `max_bytes`."""
    return (
        df.selectExpr("coalesce(sum(octet_length(string(struct(*)))), 0)").first()[0]
        <= max_bytes
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    row_id: str,
    how: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner- or left-join on keys that may be skewed in `df`, salting if the lookup is too large to broadcast."""
    lookup_df = checkpoint_small_table(lookup_df)
    if fits_broadcast(lookup_df, max_bytes):
        return df.join(F.broadcast(lookup_df), on, how)
    return salted_join(df, lookup_df, on, row_id, how)


def enrich(
    df: DataFrame, lookup_df: DataFrame, join_key: str, row_id: str | None = None
) -> DataFrame:
    """Left-join a lookup that is unique on `join_key`. Columns present on both sides are taken from `df`.

    If the join key may be skewed in `df`, pass a `row_id` column to salt on.
    """
    existing_cols = list(map(quoted, df.columns))
    new_cols = [
        column
        for column in map(quoted, lookup_df.columns)
        if column not in existing_cols
    ]
    lookup_df = lookup_df.selectExpr(join_key, *new_cols)
    joined_df = (
        lookup_join(df, lookup_df, [join_key], row_id, "left")
        if row_id
        else df.join(lookup_df, join_key, "left")
    )
    return joined_df.selectExpr(*existing_cols, *new_cols)


def check_grain(expected_rows: int, actual_rows: int, step: str) -> None:
    """Raise `GrainError` if a step that should keep one row per account changed the row count."""
    if actual_rows != expected_rows:
        raise GrainError(
            f"{step} turned {expected_rows} accounts into {actual_rows} rows"
        )
