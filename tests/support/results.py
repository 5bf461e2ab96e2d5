"""Helpers for collecting job results in tests."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Collect `df` as a pandas DataFrame sorted by `sort_cols` (default: the first column)."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols or df.columns[:1]), ignore_index=True)
    )


class JobResults:
    """Results of jobs run concurrently, which is much faster than running them sequentially on small tables."""

    def __init__(self, spark: SparkSession, source_dir: str, jobs: Iterable[Callable]):
        self.source_dir = source_dir
        with ThreadPoolExecutor(8) as pool:
            self._futures = {
                job: pool.submit(lambda job=job: job(spark, source_dir).toArrow())
                for job in jobs
            }

    def arrow(self, job: Callable) -> pa.Table:
        """Return the job's result as an Arrow table, re-raising its exception if it failed."""
        return self._futures[job].result()

    def __getitem__(self, job: Callable) -> pd.DataFrame:
        """Return the job's result as a pandas DataFrame sorted by the first column."""
        df = self.arrow(job).to_pandas()
        return df.sort_values(df.columns[0], ignore_index=True, kind="stable")
