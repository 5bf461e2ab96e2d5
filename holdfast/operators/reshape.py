"""Column validation and wide-to-long reshaping."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from holdfast.errors import MissingColumnError
from holdfast.functions.sql_text import array, double_array, quoted, text
from holdfast.sources.schemas import columns_of_type


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Raise `MissingColumnError` listing any required columns that are missing."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnError(
            f"The table lacks columns needed for {purpose}: {', '.join(missing)}"
        )


def melt_numeric_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str = "feature",
) -> DataFrame:
    """Unpivot numeric columns into rows of `id_cols`, the column name in `name_col`, and its `value` as a double."""
    return _melt(
        df,
        id_cols,
        {name_col: array(map(text, columns)), "value": double_array(columns)},
    )


def melt_string_columns(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot string columns into rows of `id_cols`, `source_column` and `category`."""
    return _melt(
        df,
        id_cols,
        {
            "source_column": array(map(text, columns)),
            "category": array(map(quoted, columns)),
        },
    )


def melt_cells(df: DataFrame, key: str) -> DataFrame:
    """Unpivot a table of numbers and strings into rows of `key`, `column_name`, and `value_number` or `value_text`."""
    string_cols = set(columns_of_type(df.schema, StringType))
    columns = [column for column in df.columns if column != key]
    arrays = {
        "column_name": array(map(text, columns)),
        "value_number": array(
            "double(NULL)" if c in string_cols else f"double({quoted(c)})"
            for c in columns
        ),
        "value_text": array(
            quoted(c) if c in string_cols else "string(NULL)" for c in columns
        ),
    }
    return _melt(df, [key], arrays)


def _melt(df: DataFrame, id_cols: Sequence[str], arrays: dict[str, str]) -> DataFrame:
    # `unpivot` would generate one projection per column, which is slow to compile for wide tables.
    return df.selectExpr(
        *id_cols,
        f"inline(arrays_zip({', '.join(arrays.values())})) AS ({', '.join(arrays)})",
    )
