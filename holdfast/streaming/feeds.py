"""Read a landing folder of Parquet files as a stream, and run queries until all available data is processed."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.errors import MissingInputError
from holdfast.session import session_settings
from holdfast.sources.folders import Folder
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.scratch import create_scratch_folder
from holdfast.sources.tables import Source, nan_as_null
from holdfast.sources.workspace import Workspace

# Duplicates can arrive arbitrarily late, so no watermark can bound the state. RocksDB keeps it off-heap,
# and changelog checkpointing persists only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
REPLAY_BATCHES = 3
# Target input size per task, and per state partition, when replaying a table.
MIN_BYTES_PER_TASK = 256 << 10
MAX_BYTES_PER_TASK = 128 << 20


def deduplicate_stream(stream: DataFrame, key: str | None = None) -> DataFrame:
    """Drop duplicates however late they arrive. State is keyed by the row id `key` if given, else by all columns.

    Streaming deduplication has no map-side step, so a heavily duplicated row would overload one task. Each
    Arrow batch is therefore deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [key] if key else stream.columns
    )


@dataclass(frozen=True)
class Feed:
    """A landing folder for one table's files. The number of state partitions is fixed when a query first starts."""

    folder: Folder
    table: str
    files_per_batch: int = 1000
    state_partitions: int | None = None

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        source_dir: str,
        table_name: str,
        num_batches: int = REPLAY_BATCHES,
    ) -> "Feed":
        """Create a feed that replays a stored table in micro-batches, in place unless it has too few files."""
        source = Source(spark, source_dir)
        df = source.table(table_name)
        folder = source.location(table_name)
        num_files = len(df.inputFiles())
        size_bytes = folder.size_in_bytes()
        target_parallelism = min(
            ceil(size_bytes / MIN_BYTES_PER_TASK), spark.sparkContext.defaultParallelism
        )
        num_tasks = max(2, target_parallelism, ceil(size_bytes / MAX_BYTES_PER_TASK))
        if num_files < num_batches:
            folder = create_scratch_folder(spark, f"replay-{table_name}")
            num_files = num_batches * num_tasks
            df.repartition(num_files).write.parquet(folder.path)
        return cls(folder, table_name, num_files // num_batches, num_tasks)

    def stream(self) -> DataFrame:
        """Read the folder as a streaming DataFrame with the table's declared schema."""
        reader = self.folder.spark.readStream.schema(SCHEMAS[self.table])
        return nan_as_null(
            reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
                self.folder.path
            )
        )

    def catch_up(self, writer: DataStreamWriter, checkpoint: Folder) -> None:
        """Process every file that has landed since the last run on this checkpoint, then stop."""
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_settings(self.folder.spark, STATE_STORE_CONF | partition_conf):
            query = (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()

    def keep_current(
        self,
        table: KeyedTable,
        updates: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply `transform` to each available batch of `updates`, upsert it exactly once, and return the table."""
        checkpoint = _resolve_checkpoint(table.workspace, table.name, table.exists())

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.progress() == batch_id:
                # The last run stopped between its upsert and its commit. The batch must still run to persist its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(transform(batch_df), progress=batch_id)

        self.catch_up(
            updates.writeStream.outputMode("update").foreachBatch(upsert_batch),
            checkpoint,
        )
        return table.read()

    def append(
        self, workspace: Workspace, table_name: str, stream: DataFrame
    ) -> DataFrame:
        """Append all available rows exactly once to a Parquet table in the workspace, and return the table."""
        folder = workspace.root / table_name
        checkpoint = _resolve_checkpoint(workspace, table_name, folder.exists())
        self.catch_up(
            stream.writeStream.format("parquet").option("path", folder.path), checkpoint
        )
        return folder.spark.read.schema(stream.schema).parquet(folder.path)


def _resolve_checkpoint(
    workspace: Workspace, table_name: str, table_exists: bool
) -> Folder:
    checkpoint = workspace.root / f"{table_name}_checkpoint"
    if table_exists and not checkpoint.exists():
        # Batch ids would restart at 0, so new batches would be mistaken for ones already applied.
        raise MissingInputError(
            f"Table {table_name} cannot be continued without {checkpoint.path}"
        )
    return checkpoint
