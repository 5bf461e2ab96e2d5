"""NumPy helpers for processing Arrow batches of points inside Spark tasks."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources.scratch import checkpoint_table

# Distance matrices are computed in chunks of this many elements so that each chunk fits in the CPU cache.
SLICE_CELLS = 1 << 18
# Maximum number of summary values to broadcast at once (32 MB).
MAX_VALUES_PER_PAGE = 1 << 22


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    values = np.asarray(pc.list_flatten(column), dtype=np.float64)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, pa.array(matrix.ravel())
    )


def iter_slices(num_rows: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `chunk_size` rows."""
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances from each chunk of `left` rows to all `right` rows.

    Each chunk is a single matrix product, so rounding error is relative to the points' squared norms rather than
    to the result, which may be slightly negative.
    """
    left = np.column_stack([left, squared_norms(left), np.ones(len(left), left.dtype)])
    right = np.vstack(
        [-2 * right.T, np.ones(len(right), right.dtype), squared_norms(right)]
    )
    return (
        (chunk, left[chunk] @ right)
        for chunk in iter_slices(len(left), ceil(SLICE_CELLS / right.shape[1]))
    )


def sum_over_points(
    points_df: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-length statistic over batches of `point` in one pass. Spark merges the per-task partial sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            statistic(to_matrix(batch["point"])).ravel()
            for batch in batches
            if batch.num_rows
        )
        if np.ndim(total):
            yield pa.record_batch({"slot": np.arange(len(total)), "value": total})

    sums_df = (
        points_df.select("point")
        .mapInArrow(sum_partition, "slot bigint, value double")
        .groupBy("slot")
        .sum("value")
    )
    return sums_df.toArrow().sort_by("slot").column(1).to_numpy()


def fold_over_summaries(
    df: DataFrame,
    summaries_df: DataFrame,
    summary_size: Column,
    update: Callable[[pa.RecordBatch, pa.Table], pa.RecordBatch],
    values_per_page: int = MAX_VALUES_PER_PAGE,
) -> DataFrame:
    """Fold all summaries into every row of `df` using `update`, which must preserve the schema of `df`.

    `summary_size` is the number of values in one summary. The total size is computed first, and the summaries are
    broadcast whole only if they fit in one page; otherwise they are broadcast page by page, with one pass over `df` each.
    """
    summaries_df = checkpoint_table(
        summaries_df.withColumn("_line", F.xxhash64(F.monotonically_increasing_id()))
    )
    num_pages = ceil(
        (summaries_df.agg(F.sum(summary_size)).first()[0] or 0) / values_per_page
    )
    for index in range(num_pages):
        page = df.sparkSession.sparkContext.broadcast(
            summaries_df.filter(F.pmod("_line", num_pages) == index).toArrow()
        )
        df = df.mapInArrow(
            lambda batches, page=page: (update(b, page.value) for b in batches),
            df.schema,
        )
        if index < num_pages - 1:
            df = checkpoint_table(df)
            page.destroy()
    return df


def replace_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: columns.get(name, batch[name]) for name in batch.schema.names}
    )
