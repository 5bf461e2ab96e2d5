"""A folder on any Spark-accessible file system, with readers and writers for the job output formats."""

import json
from contextlib import closing
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 quoting, with whitespace preserved and microsecond-precision timestamps.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Fields may contain line breaks, so the files are not splittable and each is read by a single task.
CSV_ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class Folder:
    """A Hadoop file system path. Writes fail if the target exists; see `Workspace` for versioned outputs."""

    spark: SparkSession
    path: str

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "Folder":
        """Create a `Folder` from a percent-encoded URI, as returned by `DataFrame.inputFiles`."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within this folder."""
        file_system, path = (self / name)._resolve()
        if not file_system.rename(path, (self / new_name)._resolve()[1]):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")

    def size_in_bytes(self) -> int:
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and read it back, so that downstream steps do not recompute it."""
        path = (self / name).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self / name).path)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files with headers and a per-file row limit. All values round-trip except the empty string."""
        options = CSV_DIALECT | {
            "timestampFormat": CSV_TIMESTAMP_FORMAT,
            "maxRecordsPerFile": CSV_ROWS_PER_FILE,
        }
        df.write.options(**options).csv((self / name).path)

    def write_json_lines(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as JSON Lines and read it back. Nulls are kept, so every object has the same fields."""
        path = (self / name).path
        df.write.json(path, ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(path)

    def write_text(self, name: str, content: str) -> None:
        """Write a single small text file."""
        file_system, path = (self / name)._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content.encode())

    def read_text(self, name: str) -> str:
        file = self / name
        return file.head(file.size_in_bytes()).decode()

    def head(self, num_bytes: int) -> bytes:
        """Read up to `num_bytes` bytes from the start of the file at this path."""
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def write_document(self, name: str, content: Any) -> None:
        """Write settings or a fixed-size report as `<name>.json`."""
        self.write_text(
            f"{name}.json", json.dumps(content, indent=2, ensure_ascii=False)
        )

    def read_document(self, name: str) -> Any:
        return json.loads(self.read_text(f"{name}.json"))

    def _resolve(self) -> tuple[Any, Any]:
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
