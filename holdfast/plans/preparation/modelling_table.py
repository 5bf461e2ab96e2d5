"""The preparation stage: aggregate, join, impute, derive features, encode, and save the fitted recipe for reuse."""

from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from holdfast.operators.encoding import CategoryEncoder
from holdfast.operators.imputation import FillValues, fill_nulls
from holdfast.operators.quantiles import medians
from holdfast.operators.reshape import melt_numeric_columns
from holdfast.plans.preparation.accounts import CONTEXT_COLUMNS, KEY
from holdfast.plans.preparation.audit import count_null_cells, count_duplicate_keys
from holdfast.plans.preparation.customer_table import (
    IDENTIFIER_COLUMNS,
    get_imputable_columns,
    build_wide_table,
)
from holdfast.plans.preparation.extra_columns import (
    ExtraColumn,
    find_extra_feature_columns,
    describe_undeclared_columns,
    with_extra_columns,
)
from holdfast.plans.preparation.features import DERIVED_FEATURES, InputStatistics
from holdfast.session import run_concurrently
from holdfast.sources.folders import Folder
from holdfast.sources.schemas import EXTRACT_TABLES, columns_of_type
from holdfast.sources.scratch import get_app_checkpoint_folder
from holdfast.sources.tables import Source
from holdfast.sources.workspace import Workspace

PREPARED = "prepared"


@dataclass(frozen=True)
class Recipe:
    """Fitted preprocessing state. Applying it to other accounts produces the same output schema.

    `adopted` maps extra feature names to their undeclared source columns, and `tag` uniquely identifies the fit.
    """

    inputs: InputStatistics
    feature_fill_values: FillValues
    encoder: CategoryEncoder
    adopted: dict[str, ExtraColumn]
    tag: str

    @classmethod
    def fit(
        cls, wide_df: DataFrame, extra_columns: dict[str, ExtraColumn] | None = None
    ) -> "Recipe":
        """Fit the recipe on the full wide table or a training split."""
        input_stats = InputStatistics.fit(wide_df, get_imputable_columns(wide_df))
        features_df = input_stats.derive(wide_df, list(DERIVED_FEATURES)).drop(
            *IDENTIFIER_COLUMNS
        )
        feature_fill_values, encoder = run_concurrently(
            wide_df.sparkSession,
            lambda: medians(features_df, list(DERIVED_FEATURES)),
            lambda: CategoryEncoder.fit(
                features_df, columns_of_type(features_df.schema, StringType)
            ),
        )
        return cls(
            input_stats, feature_fill_values, encoder, extra_columns or {}, uuid4().hex
        )

    def transform(self, wide_df: DataFrame) -> DataFrame:
        """Transform wide table rows into modelling table rows."""
        features_df = self.inputs.derive(wide_df, list(DERIVED_FEATURES)).drop(
            *IDENTIFIER_COLUMNS
        )
        return self.encoder.transform(fill_nulls(features_df, self.feature_fill_values))

    def unseen_categories(self, wide_df: DataFrame) -> DataFrame:
        """Return one row per account and column whose value, after imputation, was not seen during fitting."""
        return self.encoder.unseen(fill_nulls(wide_df, self.inputs.fill_values), KEY)

    def save(self, folder: Folder) -> None:
        state = {"inputs": asdict(self.inputs), "features": self.feature_fill_values}
        folder.write_document(
            "fill_values", state | {"adopted": self.adopted, "tag": self.tag}
        )
        self.encoder.save(folder)

    @classmethod
    def load(cls, folder: Folder) -> "Recipe":
        state = folder.read_document("fill_values")
        encoder = CategoryEncoder.load(folder)
        extra_columns = {
            name: ExtraColumn(*origin) for name, origin in state["adopted"].items()
        }
        return cls(
            InputStatistics(**state["inputs"]),
            state["features"],
            encoder,
            extra_columns,
            state["tag"],
        )


def prepare(
    source: Source,
    workspace: Workspace,
    recipe: Recipe | None = None,
    include_extra_columns: bool = False,
    output_name: str = PREPARED,
    joined_df: DataFrame | None = None,
) -> Folder:
    """Write the modelling table, business context, recipe and data quality report.

    Pass the `recipe` from an earlier run to prepare a newer extract for already trained models. Only its reference
    date is updated, and unseen categories are also written. Without a recipe, `include_extra_columns` adds
    undeclared customer and dimension columns as features. Undeclared columns are always reported. Pass `joined_df`
    to reuse an existing result of `build_wide_table(source)`.
    """
    spark = source.spark
    wide_df, duplicate_counts, fingerprint = run_concurrently(
        spark,
        lambda: build_wide_table(source) if joined_df is None else joined_df,
        lambda: count_duplicate_keys(source),
        lambda: source.fingerprint(EXTRACT_TABLES),
    )
    extra_columns = (
        recipe.adopted
        if recipe
        else (
            find_extra_feature_columns(source, [*wide_df.columns, *DERIVED_FEATURES])
            if include_extra_columns
            else {}
        )
    )
    wide_df = with_extra_columns(wide_df, source, extra_columns)
    report = {
        "dropped_duplicate_keys": duplicate_counts,
        "undeclared_columns": describe_undeclared_columns(source, extra_columns),
    }
    with workspace.publish(output_name, [fingerprint]) as folder:

        def write_modelling_table() -> DataFrame:
            fitted_recipe = (
                replace(recipe, inputs=recipe.inputs.dated_by(wide_df))
                if recipe
                else Recipe.fit(wide_df, extra_columns)
            )
            fitted_recipe.save(folder)
            return folder.write_table(
                "modelling_table", fitted_recipe.transform(wide_df)
            )

        context_df = wide_df.selectExpr(KEY, *CONTEXT_COLUMNS)
        modelling_df, _ = run_concurrently(
            spark,
            write_modelling_table,
            lambda: folder.write_table("business_context", context_df),
        )
        if recipe:
            unseen_df = folder.write_table(
                "unseen_categories", recipe.unseen_categories(wide_df)
            )
            report["accounts_with_unseen_categories"] = dict(
                sorted(unseen_df.groupBy("source_column").count().collect())
            )
        folder.write_document(
            "report",
            report | {"missing_cells_after_filling": count_null_cells(modelling_df)},
        )
    return folder


def read_modelling_table(workspace: Workspace) -> DataFrame:
    return workspace.latest(PREPARED).read_table("modelling_table")


def get_workspace(source: Source, output_dir: str | None = None) -> Workspace:
    """Return the workspace at `output_dir`, defaulting to this Spark application's workspace for the extract.

    A job always recomputes its own output, but reuses inputs from the workspace if they exist and are up to date.
    """
    default_folder = (
        get_app_checkpoint_folder(source.spark)
        / f"workspace-{source.fingerprint(EXTRACT_TABLES)}"
    )
    return Workspace(source.spark, output_dir or default_folder.path)


def get_prepared_workspace(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    recipe_of: str | None = None,
) -> Workspace:
    """Return the source's workspace, first building the modelling table if it is missing or stale.

    If the workspace contains the output named by `recipe_of`, the table uses the recipe saved in that output.
    """
    source = Source(spark, source_dir)
    workspace = get_workspace(source, output_dir)
    prepared_folder = workspace.up_to_date(
        PREPARED, [source.fingerprint(EXTRACT_TABLES)]
    )
    recipe_folder = workspace.find(recipe_of) if recipe_of else None
    recipe = Recipe.load(recipe_folder) if recipe_folder else None
    if not prepared_folder or recipe and recipe.tag != Recipe.load(prepared_folder).tag:
        prepare(source, workspace, recipe)
    return workspace


def to_long_format(df: DataFrame) -> DataFrame:
    """Unpivot a modelling table to one row per account and feature."""
    return melt_numeric_columns(
        df, [KEY], [column for column in df.columns if column != KEY]
    )


def build_modelling_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run preparation and return the written modelling table, one row per account and feature."""
    source = Source(spark, source_dir)
    return to_long_format(
        prepare(source, get_workspace(source, output_dir)).read_table("modelling_table")
    )
