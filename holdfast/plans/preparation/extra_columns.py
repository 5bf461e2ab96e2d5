"""Report extract columns that are not in the declared schema, and join them to the accounts."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from holdfast.errors import MissingColumnError
from holdfast.functions.sql_text import quoted
from holdfast.operators.joins import enrich
from holdfast.plans.preparation.accounts import (
    KEY,
    deduplicate_by_key,
    materialise_account_table,
)
from holdfast.plans.preparation.features import DATE_INPUTS
from holdfast.sources.schemas import (
    CUSTOMERS,
    DIMENSION_TABLES,
    EXTRACT_TABLES,
    TABLE_KEYS,
)
from holdfast.sources.tables import Source


class ExtraColumn(NamedTuple):
    """The source table and column name of an undeclared column."""

    table: str
    column: str


def find_extra_feature_columns(
    source: Source, reserved_names: Iterable[str]
) -> dict[str, ExtraColumn]:
    """Return undeclared numeric, string and boolean customer and dimension columns, keyed by feature name.

    The feature name is the column name, prefixed with `extra_` if it collides with `reserved_names`.
    """
    reserved_names, extra_columns = {
        name.lower() for name in (*reserved_names, *DATE_INPUTS, "as_of")
    }, {}
    for table in (CUSTOMERS, *DIMENSION_TABLES):
        for field in source.undeclared(table):
            if isinstance(field.dataType, NumericType | StringType | BooleanType):
                name = field.name
                while name.lower() in reserved_names:
                    name = f"extra_{name}"
                reserved_names.add(name.lower())
                extra_columns[name] = ExtraColumn(table, field.name)
    return extra_columns


def with_extra_columns(
    accounts_df: DataFrame, source: Source, extra_columns: Mapping[str, ExtraColumn]
) -> DataFrame:
    """Join the extra columns to the materialised accounts, cast to double or string.

    Raises `MissingColumnError` if the extract lacks any of them.
    """
    for table in dict.fromkeys(origin.table for origin in extra_columns.values()):
        aliases = {
            origin.column: name
            for name, origin in extra_columns.items()
            if origin.table == table
        }
        fields = [field for field in source.undeclared(table) if field.name in aliases]
        if missing_columns := aliases.keys() - {field.name for field in fields}:
            raise MissingColumnError(
                f"Table {table} lacks the adopted columns {', '.join(sorted(missing_columns))}"
            )
        dtypes = {
            field.name: (
                "double" if isinstance(field.dataType, NumericType) else "string"
            )
            for field in fields
        }
        columns = (
            F.col(quoted(column)).cast(dtype).alias(aliases[column])
            for column, dtype in dtypes.items()
        )
        attributes_df = deduplicate_by_key(source, table, fields).select(
            TABLE_KEYS[table], *columns
        )
        accounts_df = materialise_account_table(
            enrich(accounts_df, attributes_df, TABLE_KEYS[table], KEY),
            source,
            f"Joining {table}",
        )
    return accounts_df


def describe_undeclared_columns(
    source: Source, extra_columns: Mapping[str, ExtraColumn]
) -> list[dict]:
    """List each table's undeclared columns with their data type and feature name (None if ignored)."""
    feature_names = {origin: name for name, origin in extra_columns.items()}
    return [
        {
            "table": table,
            "column": f.name,
            "type": f.dataType.simpleString(),
            "adopted_as": feature_names.get((table, f.name)),
        }
        for table in EXTRACT_TABLES
        for f in source.undeclared(table)
    ]
