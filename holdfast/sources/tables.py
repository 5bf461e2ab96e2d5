"""Read source tables with their declared schemas, and create small DataFrames from local values."""

from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from holdfast.errors import MissingColumnError, MissingInputError
from holdfast.functions.sql_text import quoted
from holdfast.sources.folders import Folder
from holdfast.sources.schemas import (
    EVENTS,
    LATER_EXTRACT_PARTS,
    SCHEMAS,
    TABLE_KEYS,
    columns_of_type,
)
from holdfast.sources.workspace import Workspace

INGESTED_OUTPUT = "tables"


class Source:
    """A folder of `<table>.parquet` files or directories, or the workspace that an extract was ingested into."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Workspace(spark, path).find(INGESTED_OUTPUT) or Folder(
            spark, str(path)
        )
        self._stored_schema = cache(
            lambda part: spark.read.parquet(self.location(part).path).schema
        )

    def parts(self, name: str) -> tuple[str, ...]:
        """Return the names of the physical tables that make up a logical table."""
        return (name,)

    def location(self, name: str) -> Folder:
        """Return the location of a physical table, or raise `MissingInputError` if it does not exist."""
        location = self.folder / f"{name}.parquet"
        if not location.exists():
            raise MissingInputError(f"Table {name} is missing: no {location.path}")
        return location

    def table(self, name: str, extra_fields: Sequence[StructField] = ()) -> DataFrame:
        """Read a table's declared columns, all of which are required, plus `extra_fields`. NaN is read as null."""
        for part in self.parts(name):
            stored_columns = {
                column.lower() for column in self._stored_schema(part).names
            }
            if missing := [
                column for column in SCHEMAS[name].names if column not in stored_columns
            ]:
                raise MissingColumnError(
                    f"Table {part} in {self.folder.path} lacks the columns {', '.join(missing)}"
                )
        paths = [self.location(part).path for part in self.parts(name)]
        return nan_as_null(
            self.spark.read.schema(StructType([*SCHEMAS[name], *extra_fields])).parquet(
                *paths
            )
        )

    def undeclared(self, name: str) -> list[StructField]:
        """Return the stored fields that are not in the table's declared schema."""
        stored_fields = {
            field.name.lower(): field
            for part in self.parts(name)
            for field in self._stored_schema(part)
        }
        return [
            field
            for column, field in stored_fields.items()
            if column not in SCHEMAS[name].names
        ]

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a hash that changes when any file of the tables is added, removed, moved or rewritten."""
        paths = [
            self.location(part).path for name in names for part in self.parts(name)
        ]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        ).first()[0]


class IncrementalSource(Source):
    """A later extract stored alongside the first: a full customer snapshot, new activity and unchanged dimensions."""

    def parts(self, name: str) -> tuple[str, ...]:
        return LATER_EXTRACT_PARTS.get(name, (name,))

    def table(self, name: str, extra_fields: Sequence[StructField] = ()) -> DataFrame:
        df = super().table(name, extra_fields)
        if name != EVENTS:
            return df
        # Aggregations deduplicate events by id, which is only valid within one extract, so replace the id with a
        # row hash. xxhash64 skips nulls, so each column's null indicator is hashed too.
        hash_inputs = ", ".join(
            f"{column} IS NULL, {column}" for column in map(quoted, df.columns)
        )
        return df.withColumn(TABLE_KEYS[name], F.expr(f"xxhash64({hash_inputs})"))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table from a source folder."""
    return Source(spark, source_dir).table(name)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since both represent a missing value."""
    float_cols = set(map(quoted, columns_of_type(df.schema, DoubleType | FloatType)))
    return df.selectExpr(
        *(
            f"nanvl({c}, NULL) AS {c}" if c in float_cols else c
            for c in map(quoted, df.columns)
        )
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a fixed number of rows. Arrow embeds them in the plan, so no Python task has to run."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
