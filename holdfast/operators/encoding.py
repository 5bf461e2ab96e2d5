"""Categorical encoding: one-hot encoding for low-cardinality columns, label encoding in sorted order otherwise."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql_text import array, quoted, text
from holdfast.operators.dedupe import top_n_per_key
from holdfast.operators.joins import lookup_join
from holdfast.operators.ranking import with_positions
from holdfast.operators.reshape import melt_string_columns
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import checkpoint_table
from holdfast.sources.tables import create_local_table

# Columns with a cardinality in this range are one-hot encoded.
ONE_HOT_CARDINALITIES = range(3, 13)
# Above this cardinality, categories are joined from a lookup table instead of being inlined in the query plan.
MAX_LISTED_CATEGORIES = 256

# Characters that are not allowed in encoded column names.
BRACKETS = re.compile(r"[\[\]<>]")
OTHER_CHARACTERS = re.compile(r"[^0-9A-Za-z_]+")


class EncodedFeature(NamedTuple):
    """Metadata for an encoded column. `category` is only set for one-hot indicators."""

    feature: str
    source_column: str
    encoding: str
    category: str | None
    cardinality: int


@dataclass(frozen=True)
class CategoryEncoder:
    """Fitted encoder holding each column's categories in code point order. Unseen categories get code -1."""

    cardinalities: dict[str, int]
    listed: dict[str, list[str]]
    unlisted_codes: DataFrame | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_listed: int = MAX_LISTED_CATEGORIES,
    ) -> "CategoryEncoder":
        """Learn the categories of the given string columns, which must not contain nulls."""
        max_listed = max(max_listed, ONE_HOT_CARDINALITIES[-1])
        categories_df = melt_string_columns(df, [], columns).distinct()
        first_categories = {column: [] for column in columns}
        for row in top_n_per_key(
            categories_df, ["source_column"], ["category"], max_listed + 1
        ).collect():
            first_categories[row.source_column].append(row.category)
        listed = {
            column: sorted(values)
            for column, values in first_categories.items()
            if len(values) <= max_listed
        }
        cardinalities = {
            column: len(values) for column, values in first_categories.items()
        }
        lookup_cols = [column for column in columns if column not in listed]
        if not lookup_cols:
            return cls(cardinalities, listed, None)
        codes_df = with_positions(
            melt_string_columns(df, [], lookup_cols).distinct(),
            "source_column",
            "category",
            "code",
        )
        codes_df = checkpoint_table(
            codes_df.withColumn("code", F.col("code").cast("int"))
        )
        return cls(
            cardinalities | dict(codes_df.groupBy("source_column").count().collect()),
            listed,
            codes_df,
        )

    @property
    def one_hot_columns(self) -> list[str]:
        return [
            column
            for column, size in self.cardinalities.items()
            if size in ONE_HOT_CARDINALITIES
        ]

    @property
    def label_columns(self) -> list[str]:
        return [
            column
            for column, size in self.cardinalities.items()
            if size not in ONE_HOT_CARDINALITIES
        ]

    def plan(self, other_columns: Iterable[str] = ()) -> list[EncodedFeature]:
        """List the encoded columns. Names are case-insensitively unique and do not collide with `other_columns`."""
        label_features = [
            EncodedFeature(c, c, "label", None, self.cardinalities[c])
            for c in self.label_columns
        ]
        indicators = [
            (column, category)
            for column in self.one_hot_columns
            for category in self.listed[column][1:]
        ]
        base_names = [
            sanitise_column_name(f"{column}_{category}")
            for column, category in indicators
        ]
        names = _make_unique_names(base_names, [*other_columns, *self.label_columns])
        return label_features + [
            EncodedFeature(
                name, column, "one_hot", category, self.cardinalities[column]
            )
            for name, (column, category) in zip(names, indicators, strict=True)
        ]

    def with_codes(self, df: DataFrame, prefix: str) -> DataFrame:
        """Add the code of each label-encoded column as `<prefix><column>`."""
        code_exprs = {}
        for column in self.label_columns:
            output_col = prefix + column
            if column in self.listed:
                categories_expr = (
                    f"CAST({array(map(text, self.listed[column]))} AS array<string>)"
                )
                code_exprs[output_col] = F.expr(
                    f"int(array_position({categories_expr}, {quoted(column)})) - 1"
                )
            else:
                lookup_df = self.unlisted_codes.filter(F.col("source_column") == column)
                lookup_df = lookup_df.select(
                    F.col("category").alias("_category"),
                    F.col("code").alias(output_col),
                )
                # Nulls were imputed with the mode, so that category is likely to be a hot join key.
                keyed_df = checkpoint_table(
                    df.withColumn("_category", F.col(quoted(column)))
                )
                df = lookup_join(keyed_df, lookup_df, ["_category"], "*", "left").drop(
                    "_category"
                )
                code_exprs[output_col] = F.expr(f"coalesce({quoted(output_col)}, -1)")
        return df.withColumns(code_exprs)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with their encoded columns."""
        other_cols = [
            column for column in df.columns if column not in self.cardinalities
        ]

        def build_expr(spec: EncodedFeature) -> str:
            if spec.encoding == "label":
                return (
                    f"{quoted('_code_' + spec.source_column)} AS {quoted(spec.feature)}"
                )
            return f"int({quoted(spec.source_column)} = {text(spec.category)}) AS {quoted(spec.feature)}"

        return self.with_codes(df, "_code_").selectExpr(
            *map(quoted, other_cols), *map(build_expr, self.plan(other_cols))
        )

    def unseen(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return a row of `key_col`, `source_column` and `category` for each value not seen during fitting."""
        melted_df = melt_string_columns(df, [key_col], list(self.cardinalities))
        listed_rows = [
            (column, category)
            for column, categories in self.listed.items()
            for category in categories
        ]
        known_df = create_local_table(
            df.sparkSession, listed_rows, "source_column string, category string"
        )
        if self.unlisted_codes is not None:
            known_df = known_df.union(self.unlisted_codes.select(known_df.columns))
        joined_df = lookup_join(
            melted_df,
            known_df.withColumn("seen", F.lit(True)),
            known_df.columns,
            key_col,
            "left",
        )
        return joined_df.filter("seen IS NULL").select(melted_df.columns)

    def save(self, folder: Folder) -> None:
        folder.write_document(
            "categories", {"cardinalities": self.cardinalities, "listed": self.listed}
        )
        if self.unlisted_codes is not None:
            folder.write_table("category_codes", self.unlisted_codes)

    @classmethod
    def load(cls, folder: Folder) -> "CategoryEncoder":
        saved = folder.read_document("categories")
        all_listed = len(saved["listed"]) == len(saved["cardinalities"])
        return cls(
            saved["cardinalities"],
            saved["listed"],
            None if all_listed else folder.read_table("category_codes"),
        )


def sanitise_column_name(name: str) -> str:
    """Restrict a name to ASCII letters, digits and inner underscores.

    Brackets are removed, and each run of other invalid characters is replaced with an underscore.
    """
    return OTHER_CHARACTERS.sub("_", BRACKETS.sub("", name)).strip("_")


def _make_unique_names(base_names: Sequence[str], reserved: Iterable[str]) -> list[str]:
    """Suffix duplicate or reserved names with _2, _3 and so on, ignoring case as Spark's name resolution does."""
    used = {name.lower() for name in reserved}
    requested = {base_name.lower() for base_name in base_names}
    names = []
    for base_name in base_names:
        name = base_name
        if name.lower() in used:
            name = next(
                f"{base_name}_{n}"
                for n in count(2)
                if f"{base_name}_{n}".lower() not in used | requested
            )
        used.add(name.lower())
        names.append(name)
    return names
