"""Seeded splits, folds and fixed-size samples.

Randomness comes from hashing the row's key with the seed, never from `rand()`. Results are therefore independent
of row order and partitioning, and deterministic across task retries.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.ranking import top_n_rows
from holdfast.sources.tables import create_local_table

SEED = 42
# The leading bits of the hash split each stratum into 4,096 equal ranges, which are sorted independently.
# Only the sizes of these ranges are collected and broadcast.
RANGE_BITS = 12


def draw(key: str | Column, seed: int, namespace: str) -> Column:
    """Hash a key to a uniform 64-bit integer. Different namespaces give independent values."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), key)


def uniform_from_key(key: str | Column, seed: int, namespace: str) -> Column:
    """Hash a key to a uniform double in [0, 1)."""
    return F.shiftrightunsigned(draw(key, seed, namespace), 11) / float(2**53)


def with_shuffled_positions(
    df: DataFrame, key: str, stratum_col: str | None = None, seed: int = SEED
) -> DataFrame:
    """Add a random zero-based `position` and `stratum_size`, within each stratum if `stratum_col` is given.

    `key` must be unique, and `stratum_col` must be a class label: a low-cardinality, non-null integer column.
    """
    hashed_df = df.withColumn("_draw", draw(key, seed, "shuffle"))
    hashed_df = hashed_df.selectExpr(
        "*",
        f"int({stratum_col or 0}) AS _stratum",
        f"_draw >> {64 - RANGE_BITS} AS _range",
    )
    counts = sorted(hashed_df.groupBy("_stratum", "_range").count().collect())
    stratum_sizes, offsets = Counter(), []
    for label, range_id, count in counts:
        offsets.append((label, range_id, stratum_sizes[label]))
        stratum_sizes[label] += count
    schema = "_stratum int, _range bigint, _start bigint, stratum_size bigint"
    ranges_df = create_local_table(
        df.sparkSession, [(*row, stratum_sizes[row[0]]) for row in offsets], schema
    )

    local_position = (
        F.row_number().over(
            Window.partitionBy("_stratum", "_range").orderBy("_draw", key)
        )
        - 1
    )
    numbered_df = hashed_df.join(
        F.broadcast(ranges_df), ["_stratum", "_range"]
    ).withColumn("position", F.col("_start") + local_position)
    return numbered_df.drop("_draw", "_stratum", "_range", "_start")


def sample_fixed_size(
    df: DataFrame, key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample `size` random rows, or all rows if there are fewer. `key` must be unique."""
    return df.orderBy(draw(key, seed, "sample"), key).limit(size)


def numbered_sample(
    df: DataFrame, key: str, size: int, row_number_col: str, seed: int = SEED
) -> DataFrame:
    """Return the same rows as `sample_fixed_size`, numbered from 1 in sampling order."""
    return top_n_rows(df, [draw(key, seed, "sample"), F.col(key)], size, row_number_col)


def sample_for_split_points(
    df: DataFrame, key: str, num_rows: int, size: int, seed: int = SEED
) -> DataFrame:
    """Sample at most `size` of the input's `num_rows` rows for choosing split points."""
    candidates_df = df.filter(
        uniform_from_key(key, seed, "pilot") < 1.2 * size / max(num_rows, 1)
    )
    return sample_fixed_size(candidates_df, key, size, seed)
