"""Global ranks and running totals without a single-partition window."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.sql_text import array, double_array, aliased_columns, quoted
from holdfast.operators.joins import lookup_join
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import checkpoint_table

# Values are split into at least this many equal-frequency ranges. A range's middle rank is then within 0.3% of the
# rank of any value in it.
MIN_RANGES = 200
SKETCH_ACCURACY_PER_RANGE = 20


def with_running_totals(
    df: DataFrame, order_by: Sequence[str | Column], totals: Mapping[str, Column]
) -> DataFrame:
    """Add inclusive running sums of integer values, ordered by `order_by`, which must have no ties.

    Rows are range-partitioned; each partition's running sum is offset by the total of the preceding partitions.
    """
    partitioned_df = checkpoint_table(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    by_range = {row["_range"]: row for row in sums_df.collect()}
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_running_total(name: str) -> Column:
        subtotals = (
            by_range[index][name] if index in by_range else 0
            for index in range(max(by_range, default=0))
        )
        return F.expr(
            _array_lookup_sql(accumulate(subtotals, initial=0), "_range")
        ) + F.sum(totals[name]).over(window)

    return partitioned_df.withColumns(
        {name: build_running_total(name) for name in totals}
    ).drop("_range")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add one-based row numbers ordered by `order_by`, which must have no ties."""
    return with_running_totals(df, order_by, {output_col: F.lit(1)})


def with_positions(
    df: DataFrame, group_col: str, order_by: str, output_col: str
) -> DataFrame:
    """Add zero-based positions within each group, ordered by `order_by`. Groups may be of any size."""
    numbered_df = with_row_numbers(df, [group_col, order_by], "_number")
    offsets_df = numbered_df.groupBy(group_col).agg(F.min("_number").alias("_first"))
    joined_df = lookup_join(numbered_df, offsets_df, [group_col], "_number", "inner")
    return joined_df.selectExpr(*df.columns, f"_number - _first AS {output_col}")


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows by ascending `order_by`, ranked from 1. Negate a sort key for descending order."""
    keyed_df = df.select(
        F.struct(*(value.alias(f"key{i}") for i, value in enumerate(order_by))).alias(
            "_order"
        ),
        "*",
    )
    top_rows_df = (
        keyed_df.orderBy("_order")
        .limit(n)
        .agg(F.collect_list(F.struct("*")).alias("rows"))
    )
    numbered_df = top_rows_df.select(F.posexplode(F.sort_array("rows")))
    return numbered_df.select((F.col("pos") + 1).alias(rank_col), "col.*").drop(
        "_order"
    )


def with_average_ranks(
    df: DataFrame, key: str, rank_cols: Mapping[str, str], exact: bool = True
) -> tuple[DataFrame, int]:
    """Add one-based ranks, giving ties their average rank. Return the ranked DataFrame and its row count.

    `rank_cols` maps each output column to the numeric column it ranks, which must have no nulls. The input should be
    checkpointed.

    A quantile sketch splits each column into ranges, and each split point gets its own range. A frequent value is
    always a split point, so its rank follows from the range sizes and its rows stay distributed by `key`. The other
    ranges are small and are ranked with a window. If `exact` is false, their rows take the range's middle rank
    instead, which avoids shuffling them.
    """
    columns = list(rank_cols.values())
    bucketed_df = _with_range_ids(df, columns)
    melted_df = bucketed_df.selectExpr(
        f"posexplode(arrays_zip({array(f'_range{i}' for i in range(len(columns)))}, {double_array(columns)}))"
    ).selectExpr("pos", "int(col.`0`) AS range", "col.`1` AS value")
    counts = melted_df.groupBy("pos", "range").agg(
        *aliased_columns({"rows": "count(*)", "tied": "min(value) = max(value)"})
    )
    counts = counts.toArrow().to_pandas()

    for index, name in enumerate(rank_cols):
        column_counts = counts[counts["pos"] == index]
        sizes, tied = np.zeros(
            (2, column_counts["range"].to_numpy().max(initial=0) + 1), dtype=np.int64
        )
        sizes[column_counts["range"]], tied[column_counts["range"]] = (
            column_counts["rows"],
            column_counts["tied"],
        )
        range_id = f"int(_range{index})"
        local_rank = f"({_array_lookup_sql(sizes, range_id)} + 1) / 2"
        if exact:
            is_tied = f"{_array_lookup_sql(tied, range_id)} = 1"
            window = f"(PARTITION BY {range_id}, IF({is_tied}, hash({quoted(key)}), 0) ORDER BY _value{index})"
            local_rank = f"IF({is_tied}, {local_rank}, (rank() OVER {window} + count(*) OVER {window}) / 2)"
        bucketed_df = bucketed_df.withColumn(
            name,
            F.expr(
                f"{_array_lookup_sql(sizes.cumsum() - sizes, range_id)} + {local_rank}"
            ),
        )
    return bucketed_df.selectExpr(*map(quoted, [*df.columns, *rank_cols])), int(
        counts["rows"].sum()
    ) // len(columns)


def _with_range_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `_value<i>` and its range ID `_range<i>` for each column."""
    num_ranges = max(MIN_RANGES, get_shuffle_partitions(df.sparkSession))
    value_cols = [f"_value{index}" for index in range(len(columns))]
    # Adding zero turns -0.0 into 0.0, which would otherwise fall into a range of its own.
    df = df.selectExpr(
        "*",
        *(
            f"double({quoted(c)}) + 0D AS {v}"
            for c, v in zip(columns, value_cols, strict=True)
        ),
    )
    probabilities = array(f"{i / num_ranges}D" for i in range(num_ranges + 1))
    accuracy = num_ranges * SKETCH_ACCURACY_PER_RANGE
    sketches = df.selectExpr(
        *(
            f"approx_percentile({v}, {probabilities}, {accuracy}) AS {v}"
            for v in value_cols
        )
    ).first()
    split_points = [np.array([0.0, *(sketch or [])]) for sketch in sketches]
    splits = [
        np.unique([-np.inf, *points, *np.nextafter(points, np.inf), np.inf]).tolist()
        for points in split_points
    ]
    range_cols = [f"_range{index}" for index in range(len(columns))]
    return Bucketizer(
        splitsArray=splits, inputCols=value_cols, outputCols=range_cols
    ).transform(df)


def _array_lookup_sql(integers, index_sql: str) -> str:
    return f"{array(f'{value}L' for value in integers)}[{index_sql}]"
