"""Partitioning strategies for multi-step aggregations, skewed keys and small inputs."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql_text import quoted
from holdfast.session import get_shuffle_partitions
from holdfast.sources.tables import create_local_table

# Up to this many rows, an extra shuffle is cheaper than detecting hot keys.
SMALL_TABLE_ROWS = 2_000_000
# The key sample is sized so that a key at the hot-key threshold appears about this many times.
SAMPLES_PER_HOT_KEY = 50
MIN_SHARES = 200
# A task holds its rows in memory once per aggregation step, so larger tables get more tasks rather than larger ones.
SUMMARY_ROWS_PER_TASK = 250_000


def summarise_by_key(
    table: DataFrame,
    key: str,
    summarise: Callable[[DataFrame], DataFrame],
    small_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Apply `summarise` to the rows with a non-null integer `key`. It must aggregate each key independently.

    An aggregation such as "deduplicate, count distinct months, then average" shuffles once per step. That is safe
    under skew, but when keys have few rows each, no step reduces the data. Rows with non-hot keys are therefore
    repartitioned by key up front, and every step reuses that partitioning. Only hot keys, which would overload a
    single task, are shuffled at each step, where map-side aggregation removes almost all of their rows.
    """
    num_rows = table.count()
    table = table.filter(f"{key} IS NOT NULL")
    if num_rows <= small_rows:
        return summarise(table)
    num_tasks = max(
        table.sparkSession.sparkContext.defaultParallelism,
        ceil(num_rows / SUMMARY_ROWS_PER_TASK),
    )
    hot_keys = find_hot_keys(table, key, num_rows, num_tasks)
    if not hot_keys:
        return summarise(table.repartition(num_tasks, key))
    is_hot = F.expr(f"{key} IN ({', '.join(map(str, hot_keys))})")
    return summarise(table.filter(~is_hot).repartition(num_tasks, key)).union(
        summarise(table.filter(is_hot))
    )


def salted_join(
    table: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    row_id: str,
    how: str,
    small_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Inner- or left-join a materialised, possibly skewed table to a lookup table with few rows per key.

    Rows with a hot join key, including null, are salted by `row_id`, and matching lookup rows are replicated per salt.
    """
    num_rows = table.count()
    key_hash = F.xxhash64(*map(quoted, on)).alias("_key")
    hot_keys = (
        find_hot_keys(table.select(key_hash), "_key", num_rows)
        if num_rows > small_rows
        else {}
    )
    if not hot_keys:
        return table.join(lookup_df, on, how)

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        salt_counts_df = create_local_table(
            df.sparkSession, list(hot_keys.items()), "_key bigint, _lanes bigint"
        )
        joined_df = (
            df.select("*", key_hash)
            .join(F.broadcast(salt_counts_df), "_key", "left")
            .fillna({"_lanes": 1})
        )
        return joined_df.selectExpr("*", f"{salt_sql} AS _lane").drop("_key", "_lanes")

    salted_df = with_salt(table, f"pmod(xxhash64({row_id}), _lanes)")
    return salted_df.join(
        with_salt(lookup_df, "explode(sequence(0L, _lanes - 1))"), [*on, "_lane"], how
    ).drop("_lane")


def find_hot_keys(
    table: DataFrame, key: str, rows: int, num_tasks: int = 0
) -> dict[int, int]:
    """Map each key that would fill at least half a shuffle partition to its estimated size in half-partitions.

    This gives at most two hot keys per partition. Sizes are estimated from a sample, so a key near the threshold may
    be classified either way, which does not affect query results.
    """
    num_shares = max(
        MIN_SHARES, 2 * num_tasks, 2 * get_shuffle_partitions(table.sparkSession)
    )
    counts_df = (
        table.select(key)
        .sample(min(1.0, SAMPLES_PER_HOT_KEY * num_shares / rows), seed=0)
        .groupBy(key)
        .count()
    )
    return dict(
        counts_df.selectExpr(key, f"count DIV {SAMPLES_PER_HOT_KEY} AS shares")
        .filter("shares > 0")
        .collect()
    )


def repartition_if_small(table: DataFrame, key: str) -> DataFrame:
    """Repartition a materialised table across all cores before costly per-row work, if it has too few partitions."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table
        if table.rdd.getNumPartitions() >= num_cores
        else table.repartition(num_cores, key)
    )
