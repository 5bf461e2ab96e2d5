"""Compute exact quantiles for multiple columns without a full sort.

Spark's exact `percentile` aggregates all distinct values of a column in a single task. Here, each pass only builds a
histogram with a bounded number of ordered buckets, and the next pass refines the buckets that contain a target rank.
Two passes are typically enough for 400,000 rows and three for a billion; duplicate values add no extra work.

The input is scanned multiple times and must be deterministic: materialize it first if it contains floating-point sums.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from math import ceil, floor
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql_text import double_array, aliased_columns
from holdfast.sources.tables import create_local_table

# The range is unknown on the first pass, so use logarithmic buckets: about 1.6% wide, and finite for any double.
FIRST_BUCKET = "floor(signum(value) * log1p(abs(value)) * 64)"
# Later passes split a bucket into this many sub-buckets, or group by exact value if it has at most this many rows.
PARTS = 4096


@dataclass
class OrderStatistics:
    """A column's non-null count and its values at the requested zero-based ranks."""

    count: int = 0
    at: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Return the linearly interpolated value at rank `probability * (count - 1)`, or None if the count is 0."""
        if not self.count:
            return None
        rank = probability * (self.count - 1)
        low = self.at[floor(rank)]
        high = self.at[ceil(rank)]
        fraction = rank % 1
        return low if low == high else low * (1 - fraction) + high * fraction


class _Bucket(NamedTuple):
    column: str
    low: float
    high: float
    rows: int


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
    parts: int = PARTS,
) -> dict[str, OrderStatistics]:
    """Return each column's values at the zero-based ranks given by calling `get_ranks` with its non-null count."""
    statistics = {column: OrderStatistics() for column in columns}
    searches = []
    for index, histogram in _collect_histograms(
        _melt_non_null_values(df, columns), "series", FIRST_BUCKET
    ).items():
        column = columns[index]
        statistics[column].count = int(histogram["rows"].sum())
        searches.append(
            (
                column,
                histogram,
                {rank: rank for rank in get_ranks(statistics[column].count)},
            )
        )

    while searches:
        # For each bucket that needs refining, map the target rank in the column to its offset within the bucket.
        pending: dict[_Bucket, dict[int, int]] = defaultdict(dict)
        for column, histogram, offsets in searches:
            for rank, offset in offsets.items():
                bucket, bucket_offset = _locate_bucket(column, histogram, offset)
                if bucket_offset == 0 or bucket.low == bucket.high:
                    statistics[column].at[rank] = bucket.low
                elif bucket_offset == bucket.rows - 1:
                    statistics[column].at[rank] = bucket.high
                else:
                    pending[bucket][rank] = bucket_offset
        refined = _refine_buckets(df, list(pending), parts) if pending else {}
        searches = [
            (bucket.column, refined[index], offsets)
            for index, (bucket, offsets) in enumerate(pending.items())
        ]
    return statistics


def quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list]:
    """Return exact, linearly interpolated quantiles of each column's non-null values (None if there are none)."""

    def get_ranks(count: int) -> set[int]:
        return {
            round_fn(probability * (count - 1))
            for probability in probabilities
            for round_fn in (floor, ceil)
        }

    statistics = order_statistics(df, columns, get_ranks) if columns else {}
    return {
        column: [statistics[column].quantile(p) for p in probabilities]
        for column in columns
    }


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, averaging the two middle values when the count is even."""
    return {
        column: values[0] for column, values in quantiles(df, columns, [0.5]).items()
    }


def _melt_non_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    melted_df = df.selectExpr(f"posexplode({double_array(columns)}) AS (series, value)")
    return melted_df.where("value IS NOT NULL AND NOT isnan(value)")


def _collect_histograms(
    df: DataFrame, group_col: str, bucket_expr: str
) -> dict[int, pd.DataFrame]:
    agg_exprs = aliased_columns(
        {"rows": "count(*)", "low": "min(value)", "high": "max(value)"}
    )
    counts_df = (
        df.groupBy(group_col, F.expr(bucket_expr))
        .agg(*agg_exprs)
        .select(group_col, "rows", "low", "high")
    )
    return dict(
        list(counts_df.toArrow().to_pandas().sort_values("low").groupby(group_col))
    )


def _locate_bucket(
    column: str, histogram: pd.DataFrame, offset: int
) -> tuple[_Bucket, int]:
    counts = histogram["rows"].to_numpy()
    cumulative_counts = counts.cumsum()
    idx = int(np.searchsorted(cumulative_counts, offset, side="right"))
    bucket = _Bucket(
        column,
        float(histogram["low"].iat[idx]),
        float(histogram["high"].iat[idx]),
        int(counts[idx]),
    )
    return bucket, offset - int(cumulative_counts[idx] - counts[idx])


def _refine_buckets(
    df: DataFrame, buckets: list[_Bucket], parts: int
) -> dict[int, pd.DataFrame]:
    columns = list(dict.fromkeys(bucket.column for bucket in buckets))
    rows = [
        (index, columns.index(b.column), b.low, b.high, b.rows <= parts)
        for index, b in enumerate(buckets)
    ]
    ranges_df = create_local_table(
        df.sparkSession,
        rows,
        "search int, series int, start double, stop double, listed boolean",
    )
    # Safe to broadcast: there is at most one range per target rank, regardless of input size.
    in_range_df = (
        _melt_non_null_values(df, columns)
        .join(F.broadcast(ranges_df), "series")
        .where("value BETWEEN start AND stop")
    )
    return _collect_histograms(
        in_range_df,
        "search",
        f"IF(listed, value, floor((value - start) / (stop - start) * {parts}))",
    )
