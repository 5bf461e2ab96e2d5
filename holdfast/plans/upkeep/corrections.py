"""Parse late-arriving CSV files of corrected and back-dated postings and upsert them into the transaction table."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from holdfast.functions.calendar import parse_strict_date
from holdfast.functions.sql_text import aliased_columns
from holdfast.operators.dedupe import first_per_key
from holdfast.operators.partitioning import repartition_if_small
from holdfast.session import run_concurrently
from holdfast.sources.folders import Folder
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    POSTING_FIELDS,
    POSTING_LINES,
    TRANSACTIONS,
)
from holdfast.sources.scratch import resolve_output_workspace, checkpoint_table
from holdfast.sources.tables import Source, read_table
from holdfast.sources.workspace import Workspace

ID_COLUMN = "transaction_id"
HEADER_PREFIX = f"{ID_COLUMN},"
BOM_OR_TRAILING_CR_PATTERN = r"\A\x{FEFF}|\r\z"

# Spark's CSV reader silently repairs stray quotes, which would let malformed lines pass validation. A valid field
# either contains no quotes or is fully quoted with embedded quotes doubled.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_LINE_PATTERN = (
    rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(POSTING_FIELDS) - 1}}}\z"
)
VALUE_PATTERNS = {BIGINT: r"\A[0-9]{1,18}\z", DOUBLE: r"\A-?[0-9]+(\.[0-9]+)?\z"}

IS_VALID = "status = 'ok'"


def parse_postings(lines_df: DataFrame) -> DataFrame:
    """Add `status` (ok, bad_shape or bad_value) and typed fields for valid lines. Skip headers and blank lines."""
    line = F.col("_line")
    records_df = lines_df.withColumn(
        "_line", F.regexp_replace("raw_line", BOM_OR_TRAILING_CR_PATTERN, "")
    )
    records_df = records_df.filter((line != "") & ~line.startswith(HEADER_PREFIX))
    fields = F.transform(
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),")
        ),
        _unquote_field,
    )
    records_df = records_df.withColumn(
        "_fields", F.when(line.rlike(CSV_LINE_PATTERN), fields)
    )

    raw_values = {
        name: F.col("_fields")[position] for position, name in enumerate(POSTING_FIELDS)
    }
    records_df = records_df.withColumns(
        {
            name: _try_cast_field(raw_values[name], data_type)
            for name, data_type in POSTING_FIELDS.items()
        }
    )
    all_fields_valid = reduce(
        and_,
        (
            raw_values[name].isNull() | F.col(name).isNotNull()
            for name in POSTING_FIELDS
        ),
    )
    status = F.when(F.col("_fields").isNull(), "bad_shape").when(
        all_fields_valid & F.col(ID_COLUMN).isNotNull(), "ok"
    )
    records_df = records_df.withColumn("status", status.otherwise("bad_value"))
    return records_df.selectExpr(
        *lines_df.columns,
        "status",
        *(f"IF({IS_VALID}, {name}, NULL) AS {name}" for name in POSTING_FIELDS),
    )


def ingest_postings(lines_df: DataFrame, folder: Folder) -> DataFrame:
    """Parse CSV lines, write valid records to a typed table, quarantine invalid ones, and return all records."""
    parsed_df = checkpoint_table(
        parse_postings(repartition_if_small(lines_df, "line_id"))
    )
    invalid_df = parsed_df.filter(f"NOT {IS_VALID}").selectExpr(
        *lines_df.columns, "status AS reason"
    )
    run_concurrently(
        folder.spark,
        lambda: folder.write_table(
            "postings", parsed_df.filter(IS_VALID).drop("raw_line", "status")
        ),
        lambda: folder.write_table("quarantine", invalid_df),
    )
    return parsed_df


class TransactionLedger:
    """The stored transaction table. Corrected rows keep their source `line_id`, so files can be merged in any order."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.table = KeyedTable(workspace, "transactions", [ID_COLUMN])

    def start(self, transactions_df: DataFrame) -> None:
        """Initialise the table with the deduplicated transactions if it does not exist."""
        initial_df = transactions_df.distinct().selectExpr(
            "*", "'kept' AS merge_action", "bigint(NULL) AS line_id"
        )
        if not self.table.exists():
            self.table.upsert(initial_df)

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert the latest valid line per transaction from one or more files. Ignore stale or already merged lines."""
        with self.workspace.publish("deliveries") as batch_folder:
            valid_df = ingest_postings(lines_df, batch_folder).filter(IS_VALID)
        changes_df = first_per_key(
            valid_df, [ID_COLUMN], [F.desc("received_at"), F.desc("line_id")]
        )
        merge_state_exprs = {
            "known": "any(merge_action != 'inserted')",
            "merged": "max(struct(loaded_at AS received_at, line_id)) FILTER (WHERE line_id IS NOT NULL)",
        }
        merge_state_df = (
            self.table.lookup(valid_df)
            .groupBy(ID_COLUMN)
            .agg(*aliased_columns(merge_state_exprs))
        )
        new_changes_df = changes_df.join(merge_state_df, ID_COLUMN, "left").filter(
            "merged IS NULL OR struct(received_at, line_id) > merged"
        )
        action_expr = "IF(known, 'updated', 'inserted') AS merge_action"
        upserts_df = new_changes_df.selectExpr(
            *POSTING_FIELDS, "received_at AS loaded_at", action_expr, "line_id"
        )
        self.table.upsert(upserts_df, progress=batch_folder.name)

    def read(self) -> DataFrame:
        """Return the current transactions with their `merge_action` (kept, updated or inserted)."""
        return self.table.read().drop("line_id")


def parse_transaction_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each posting line with its parse status and typed values. Invalid lines do not fail the job."""
    with resolve_output_workspace(spark, output_dir).publish(
        "deliveries"
    ) as batch_folder:
        parsed_df = ingest_postings(
            read_table(spark, source_dir, POSTING_LINES), batch_folder
        )
    return parsed_df.select("line_id", "status", *POSTING_FIELDS)


def merge_transaction_corrections(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all posting files and return the transactions with their `merge_action` (kept, updated or inserted)."""
    source = Source(spark, source_dir)
    ledger = TransactionLedger(resolve_output_workspace(spark, output_dir))
    ledger.start(source.table(TRANSACTIONS))
    ledger.merge(source.table(POSTING_LINES))
    return ledger.read()


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def _try_cast_field(value: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it does not match the format required for that type."""
    if data_type in VALUE_PATTERNS:
        return F.when(value.rlike(VALUE_PATTERNS[data_type]), value.try_cast(data_type))
    return parse_strict_date(value) if data_type == DATE else value
