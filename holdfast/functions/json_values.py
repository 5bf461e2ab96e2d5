"""Strictly typed JSON parsing using Spark's VARIANT type.

`from_json` would coerce numbers to strings and drop a whole object because of one invalid field. Here a value of the
wrong JSON type becomes null without affecting the other fields.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from holdfast.functions.sql_text import text

OBJECT_START = r"\A[ \t\r\n]*\{"
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
UNSIGNED_NUMBER_TOKEN = r"[0-9][0-9.eE+-]*"


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into the variant `output_col`, or null unless it is exactly one complete JSON object.

    For duplicate keys, the last value is kept. Spark only exposes this as a session config, which this function sets.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after the first value. To detect it, wrap the text in an array with its
    # checksum as the second element. Each `explode` prevents downstream filters from re-parsing the JSON.
    wrapped_sql = (
        f"try_parse_json(concat('[', {input_col}, ',', crc32({input_col}), ']'))"
    )
    is_valid = f"{input_col} RLIKE {text(OBJECT_START)} AND try_variant_get(_wrapped, '$[1]', 'bigint') = crc32({input_col})"
    parsed_sql = f"IF({is_valid}, try_variant_get(_wrapped, '$[0]'), NULL)"
    df = df.selectExpr("*", f"explode(array({wrapped_sql})) AS _wrapped")
    return df.selectExpr("*", f"explode(array({parsed_sql})) AS {output_col}").drop(
        "_wrapped"
    )


def variant_member_sql(variant: str, *path: str) -> str:
    """Build SQL that extracts a nested field as a variant."""
    return f"try_variant_get({variant}, '$.{'.'.join(path)}')"


def typed_value_sql(variant: str, dtype: DataType) -> str:
    """Build SQL that casts a variant to `dtype`, yielding null if its JSON type does not match."""
    if isinstance(dtype, StructType):
        return f"struct({', '.join(f'{typed_value_sql(variant_member_sql(variant, f.name), f.dataType)} AS {f.name}' for f in dtype)})"
    if isinstance(dtype, ArrayType):
        return f"transform(try_cast({variant} AS array<variant>), item -> {typed_value_sql('item', dtype.elementType)})"
    if isinstance(dtype, StringType):
        return f"IF(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"
    is_number = f"schema_of_variant({variant}) NOT IN ('STRING', 'BOOLEAN')"
    if not isinstance(dtype, DoubleType):
        is_number += f" AND try_cast({variant} AS double) % 1 = 0"
    return f"IF({is_number}, try_cast({variant} AS {dtype.simpleString()}), NULL)"


def has_members_sql(variant: str) -> str:
    """Build SQL that checks whether a variant is a non-empty object or array. The result is never null."""
    return f"coalesce(to_json({variant}) RLIKE {text(r'\A[\[{][^\]}]')}, false)"


def absolute_numbers_sql(column: str) -> str:
    """Build SQL that extracts the absolute value of every number, at any depth, from a valid JSON string."""
    without_strings = f"regexp_replace({column}, {text(STRING_TOKEN)}, '')"
    return f"try_cast(regexp_extract_all({without_strings}, {text(UNSIGNED_NUMBER_TOKEN)}, 0) AS array<double>)"
