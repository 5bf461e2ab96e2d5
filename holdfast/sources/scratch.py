"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import get_shuffle_partitions
from holdfast.sources.folders import Folder
from holdfast.sources.workspace import Workspace

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
PARTITIONS_PER_COALESCED_FILE = 32


def get_app_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return this application's folder under `spark.checkpoint.dir`. The setting is optional only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="holdfast-"))
    return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique folder path for this application's temporary files."""
    return get_app_checkpoint_folder(spark) / f"{prefix}-{uuid4().hex[:12]}"


def resolve_output_workspace(
    spark: SparkSession, output_dir: str | None = None
) -> Workspace:
    """Return the workspace at `output_dir`, or a new scratch workspace for a job run only for its returned rows."""
    return Workspace(spark, output_dir or create_scratch_folder(spark, "output").path)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage, so that all downstream actions see the same rows."""
    get_app_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_small_table(df: DataFrame, after_heavy_work: bool = False) -> DataFrame:
    """Like `checkpoint_table`, for ids, counts and other results far smaller than their source.

    Coalesces to about one file per core to avoid thousands of small files. This also limits the parallelism of the
    final stage, so set `after_heavy_work` to repartition instead when that stage is expensive enough to justify a
    shuffle.
    """
    spark = df.sparkSession
    num_files = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // PARTITIONS_PER_COALESCED_FILE,
    )
    return checkpoint_table(
        df.repartition(num_files) if after_heavy_work else df.coalesce(num_files)
    )


def materialise_as_parquet(df: DataFrame) -> DataFrame:
    """Like `checkpoint_table`, but as Parquet, for tables that benefit from column pruning or predicate pushdown."""
    path = create_scratch_folder(df.sparkSession, "table").path
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
