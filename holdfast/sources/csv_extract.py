"""Ingest the CRM CSV extract, which has one `<table>.csv` file or directory for each of the seven tables."""

import csv
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from holdfast.errors import MissingColumnError, MissingInputError
from holdfast.functions.sql_text import aliased_columns, quoted
from holdfast.operators.joins import lookup_join
from holdfast.operators.ranking import with_row_numbers
from holdfast.session import map_concurrently
from holdfast.sources.folders import CSV_DIALECT, Folder
from holdfast.sources.schemas import EXTRACT_TABLES, SCHEMAS, STRING
from holdfast.sources.scratch import checkpoint_table
from holdfast.sources.tables import INGESTED_OUTPUT, Source
from holdfast.sources.workspace import Workspace

MAX_HEADER_BYTES = 1 << 16
# Row position and load time columns. A raw CRM export lacks them, but they can be derived from the source files.
METADATA_COLUMNS = ("source_row", "usage_id", "loaded_at")


def read_csv_table(extract_folder: Folder, table_name: str) -> DataFrame:
    """Read a CSV table with its declared schema, matching columns by name regardless of order or case.

    Extra columns are appended, as doubles if all their values are numeric and as strings otherwise. The job fails if
    a value does not match its declared type or if headers differ between files. Fields may contain line breaks, so
    files are not splittable across tasks: supply large tables as multiple files.
    """
    location = extract_folder / f"{table_name}.csv"
    schema = SCHEMAS[table_name]
    header, line_sep = _read_header(location, table_name)
    missing_columns = [column for column in schema.names if column not in header]
    if missing_required := [
        column for column in missing_columns if column not in METADATA_COLUMNS
    ]:
        raise MissingColumnError(
            f"Table {table_name} in {location.path} lacks the columns {', '.join(missing_required)}"
        )
    fields = [
        schema[column] if column in schema.names else StructField(column, STRING)
        for column in header
    ]
    options = CSV_DIALECT | {
        "lineSep": line_sep,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }
    df = (
        extract_folder.spark.read.schema(StructType(fields))
        .options(**options)
        .csv(location.path)
    )
    extra_columns = [column for column in header if column not in schema.names]
    df = (
        _with_metadata_columns(df, missing_columns) if missing_columns else df
    ).select(*map(quoted, [*schema.names, *extra_columns]))
    return _with_inferred_types(df, extra_columns)


def ingest_extract(spark: SparkSession, extract_dir: str, output_dir: str) -> Source:
    """Load all seven tables into typed Parquet, fully replacing any previous load. The extract is not modified.

    `output_dir` can then be passed to any job as its source directory.
    """
    tables = {
        name: read_csv_table(Folder(spark, extract_dir), name)
        for name in EXTRACT_TABLES
    }
    with Workspace(spark, output_dir).publish(INGESTED_OUTPUT) as folder:
        map_concurrently(
            spark,
            lambda name: folder.write_table(f"{name}.parquet", tables[name]),
            tables,
        )
    return Source(spark, output_dir)


def _with_metadata_columns(df: DataFrame, missing_columns: list[str]) -> DataFrame:
    """Derive missing row numbers from file path and line order, and `loaded_at` from the file modification time.

    Duplicate activity rows share the first row number and earliest timestamp, so they can still be deduplicated.
    """
    # Each file is read by a single task, so monotonically_increasing_id() follows the line order within the file.
    lineage_exprs = {
        "_place": "struct(_metadata.file_path, monotonically_increasing_id())",
        "_arrival": "_metadata.file_modification_time",
    }
    lineage_df = df.select("*", *aliased_columns(lineage_exprs))
    if "source_row" in missing_columns:
        return with_row_numbers(lineage_df, ["_place"], "source_row")
    lineage_df = checkpoint_table(
        lineage_df.withColumn(
            "_content", F.sha2(F.to_json(F.struct(*map(quoted, df.columns))), 256)
        )
    )
    first_seen_df = lineage_df.groupBy("_content").agg(
        *aliased_columns({"_place": "min(_place)", "loaded_at": "min(_arrival)"})
    )
    if "usage_id" in missing_columns:
        first_seen_df = with_row_numbers(first_seen_df, ["_place"], "usage_id")
    return lookup_join(
        lineage_df,
        first_seen_df.select("_content", *missing_columns),
        ["_content"],
        "_place",
        "inner",
    )


def _with_inferred_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast each of the given string columns to double if all its non-null values are numeric."""
    numeric_checks = [
        f"every({c} IS NULL OR try_cast({c} AS double) IS NOT NULL)"
        for c in map(quoted, columns)
    ]
    numeric_columns = (
        compress(columns, df.selectExpr(*numeric_checks).first()) if columns else ()
    )
    return df.withColumns(
        {column: F.col(quoted(column)).cast("double") for column in numeric_columns}
    )


def _read_header(location: Folder, table_name: str) -> tuple[list[str], str]:
    """Return the lowercase column names and the line separator of a table's first file."""
    files = (
        location.spark.read.text(location.path).inputFiles()
        if location.exists()
        else []
    )
    if not files:
        raise MissingInputError(
            f"Table {table_name} is missing: no file at {location.path}"
        )
    line = (
        Folder.from_uri(location.spark, min(files))
        .head(MAX_HEADER_BYTES)
        .split(b"\n")[0]
        .decode("utf-8-sig")
    )
    return [column.lower() for column in next(csv.reader([line]), [])], (
        "\r\n" if line.endswith("\r") else "\n"
    )
